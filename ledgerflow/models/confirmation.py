"""Classify whether a page confirms a return, using human verdicts as labels.

Fixed phrase matching misclassifies 'No pickup scheduled' as a success and misses confirmations
with different wording or in other languages. A unigram and bigram model can handle these cases.
"""

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.models.logistic import (
    MAX_ITERATIONS,
    fit_and_score,
    assign_train_test_split,
)
from ledgerflow.operators.bloom import bloom_prefilter

# Feature hashing avoids building a vocabulary and keeps the model size fixed.
NUM_HASH_BUCKETS = 2**15
REG_PARAM = 0.001
# Unicode letters and combining marks. Digits are excluded because IDs and amounts carry no signal.
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def score_confirmations(
    observations: DataFrame, verdicts: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each page's probability of being a confirmation, along with its data split.

    `data_split` is 'train', 'test' or 'unlabelled'. Only the verdicts of 'train' pages are used.
    """
    pages = observations.filter(F.isnotnull("page_text")).select("obs_id", "page_text")
    splits = verdicts.withColumn("data_split", assign_train_test_split("obs_id"))
    labels = splits.filter(F.col("data_split") == "train").select(
        "obs_id", F.col("confirmed").alias("label"), F.lit(1).alias("weight")
    )

    # Hash and score pages within their partitions, so only features and scores are shuffled.
    candidates = _with_features(bloom_prefilter(pages, labels.select("obs_id")))
    deduplicated = candidates.select("obs_id", "features").dropDuplicates(["obs_id"])
    train_df = deduplicated.join(labels, "obs_id")
    scored = fit_and_score(
        train_df,
        _with_features(pages),
        REG_PARAM,
        standardize=False,
        max_iterations=max_iterations,
    )
    scores = scored.groupBy("obs_id").agg(F.max("score").alias("score"))
    return scores.join(splits, "obs_id", "left").select(
        "obs_id",
        F.coalesce("data_split", F.lit("unlabelled")).alias("data_split"),
        "score",
        (F.col("score") >= 0.5).alias("predicted"),
    )


def _with_features(pages: DataFrame) -> DataFrame:
    tokenized = pages.withColumn(
        "words", F.regexp_extract_all(F.lower("page_text"), F.lit(_WORD_PATTERN), 0)
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    return hasher.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
