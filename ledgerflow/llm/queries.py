"""Predefined corpus queries: functions of (spark, data_dir) that use standard parameters.

Each query applies one operator to a full table and summarizes the output, replacing texts with
digests.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    fingerprints,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    tokenization,
    toxicity,
    url_filter,
    warc,
)
from ledgerflow.llm.corpus import WORD_PATTERN, read_corpus
from ledgerflow.scratch import new_scratch_path

# Pages have no timestamp, and a fixed one keeps the WARC records deterministic.
CAPTURE_TIME = datetime(2025, 1, 1)

TOXICITY_THRESHOLD = 0.7

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarize the removals per document.

    A 50-word passage can be shorter than 400 bytes. The `_with_words` columns report the removals,
    still in bytes, when every repeated 50-word sequence is removed as well.
    """
    docs = read_corpus(spark, data_dir)
    return suffix_dedup.remove_repeats(
        docs, min_words=suffix_dedup.MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        F.col("n_removed_by_bytes").alias("n_removed"),
        F.size("spans_by_bytes").cast("bigint").alias("n_spans"),
        F.sha2("kept_by_bytes", 256).alias("kept_sha256"),
        F.col("n_removed").alias("n_removed_with_words"),
        F.size("spans").cast("bigint").alias("n_spans_with_words"),
        F.sha2("kept_bytes", 256).alias("kept_sha256_with_words"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first position in the training order."""
    docs = read_corpus(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.build_round_robin_schedules(docs))
    samples_by_entry = mixing.compute_training_order(plan).groupBy("entry")
    usage = samples_by_entry.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    plan_with_usage = plan.join(usage, "entry", "left").fillna(0, ["taken"])
    return plan_with_usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.ToxicityModel.fit(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read back and summarize each record via the index."""
    archive = warc.WarcArchive(spark, out_dir or new_scratch_path(spark, "warc"))
    archive.write(read_corpus(spark, data_dir, "pages"), CAPTURE_TIME)
    return archive.read_pages(archive.index()).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces = tokenization.tokenize_documents(read_corpus(spark, data_dir))
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexities and quality filter result."""
    score_columns = ["perplexity", "lower", "upper", "word_perplexity", "word_upper"]
    return quality.evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *quality.STATISTIC_COLUMNS, "base_failed", "kept", *score_columns
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and summarize removals per document."""
    return substring_dedup.remove_repeated_passages(
        read_corpus(spark, data_dir)
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


PASSAGE_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    return url_filter.filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and its estimated number of distinct shingles."""
    docs = read_corpus(spark, data_dir)
    sketch = F.col("sketch")
    return docs.withColumn("sketch", fingerprints.sketch("text")).select(
        "doc_id",
        fingerprints.sketch_to_hex(sketch).alias("fingerprint"),
        fingerprints.distinct_shingles(sketch).alias("distinct_shingles"),
    )


ALL_QUERIES = {
    query.__name__: query
    for query in (
        suffix_array_dedup,
        curriculum_mix,
        toxicity_scores,
        warc_round_trip,
        simhash_groups,
        packed_pieces,
        quality_verdicts,
        passage_dedup,
        url_verdicts,
        document_fingerprints,
    )
}
