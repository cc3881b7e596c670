"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
but the last return the `documents` columns and drop any others. Null texts are treated as empty.
Null or duplicate ids, ties and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import mixing, packing, quality, simhash, suffix_dedup, tokenization
from ledgerflow.llm.corpus import WORD_PATTERN, read_corpus, write_order_key
from ledgerflow.scratch import written

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their perplexity range."""
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long duplicate byte or word spans, and drop documents left with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    deduped = suffix_dedup.remove_repeats(docs, min_words=suffix_dedup.MIN_REPEAT_WORDS)
    is_unchanged = F.col("n_removed") == 0
    text = F.col("kept_text")
    updated_doc = (
        F.col("document").withField("text", text).withField("n_chars", F.length(text))
    )
    document = F.when(is_unchanged, F.col("document")).otherwise(updated_doc)
    retained = deduped.filter(is_unchanged | text.rlike(WORD_PATTERN))
    return retained.select(document.alias("result")).select("result.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in training order, repeated per the mixing plan, with their original ids."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    plan = mixing.plan_mix(docs, mixing.build_round_robin_schedules(docs))
    return mixing.mix_documents(docs, plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token `ids`, `sequence_id` and `offset`.

    Sequence ids follow the storage order of `docs`, so reading by id preserves the curriculum.
    """
    chunks = tokenization.tokenize_documents(docs, order=write_order_key())
    packed = packing.pack_sequences_in_order(chunks, "order").drop("order")
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
