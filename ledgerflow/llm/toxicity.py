"""Toxic span tagging and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word labels. If only document labels are available, `build_labelled_snippets`
derives weak word labels from them. A *cue* is a word feature that is far more frequent in toxic
documents than in clean ones, and a word with a cue is labelled toxic only when it occurs in a toxic
document. Document scores come from a logistic regression on word marginals and document length,
fitted to the document labels.

Training uses a bounded sample; see `TrainingLimits`. Scoring uses every word of every text, depends
only on the text and requires no shuffle. Null or blank text scores 0. Labels with a null value or
id are ignored, and the maximum is used when an id has several labels. Every row is scored
regardless of its id. If there are no toxic training examples, no text is flagged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import TokenizedBlock, iter_blocks, find_run_starts
from ledgerflow.llm.corpus import limit_arrow_batch_size, null_to_empty, share
from ledgerflow.llm.crf import SpanTagger, minimise_lbfgs, hash_word_features
from ledgerflow.llm.fingerprints import sketch
from ledgerflow.operators.bloom import join_few
from ledgerflow.scratch import checkpoint_reliably, written

SPAN_THRESHOLD = 0.5

_SNIPPET_WORDS = 12
# Ignore marginals below this threshold, which would otherwise accumulate over very long clean text.
_BACKGROUND_RATE = 0.05
# Minimum lift (toxic rate over clean rate) and log-likelihood ratio for a feature to be a cue.
# Each occurrence counts as one vote, capped per document.
_MIN_CUE_LIFT = 8.0
_MIN_CUE_EVIDENCE = 15.0
_MAX_VOTES = 4
_CALIBRATION_PENALTY = 0.01
# With few labels, scores stay near this prior, so nothing is flagged without evidence.
_PRIOR_LOG_ODDS = -3.0


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum numbers of labelled documents, cues and labelled snippets used for training.

    Sampling is hash-based and therefore deterministic. The cues, the snippets and four numbers per
    document are collected to the driver.
    """

    documents: int = 20_000
    cues: int = 50_000
    snippets: int = 40_000


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        snippets: DataFrame | None = None,
        limits: TrainingLimits = TrainingLimits(),
    ) -> "ToxicityModel":
        """Train on `labels` (`doc_id`, `toxic`) and optional annotated `snippets` (`words`, `tags`)."""
        sample = written(
            _sample_labelled_texts(docs, labels, limits.documents), "toxicity-sample"
        )
        if snippets is None:
            snippets = build_labelled_snippets(sample, limits)
        train_snippets = (
            snippets.orderBy(F.xxhash64("words", "tags"))
            .limit(limits.snippets)
            .toArrow()
        )
        tagger = SpanTagger.fit(
            train_snippets["words"].combine_chunks(),
            train_snippets["tags"].combine_chunks(),
        )

        tagged = tag_toxic_spans(sample, tagger).join(
            sample.select("doc_id", "toxic"), "doc_id"
        )
        train_df = tagged.filter(F.col("n_words") > 0).select(
            F.col("toxic").cast("int"), *_document_feature_columns()
        )
        train_matrix = np.array(sorted(train_df.collect()), float).reshape(
            -1, len(train_df.columns)
        )
        return cls(
            tagger,
            tuple(_fit_logistic(train_matrix[:, 1:], train_matrix[:, 0]).tolist()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the output of `tag_toxic_spans` with an added `score` between 0 and 1."""
        terms = (
            weight * value
            for weight, value in zip(self.coefficients, _document_feature_columns())
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(_PRIOR_LOG_ODDS))))
        tagged = tag_toxic_spans(docs, self.tagger)
        return tagged.withColumn(
            "score", F.when(F.col("n_words") > 0, score).otherwise(0.0)
        )


def tag_toxic_spans(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Tag the toxic spans in each document.

    Returns `doc_id`, `n_words`, `toxic_words` (the expected count), `peak` (the highest marginal)
    and `spans`. A span is a run of words that are more likely toxic than not. It covers the code
    points [`start`, `end`), and its `probability` is the mean of its words' marginals.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(_tag_batches, tagger=broadcast_tagger),
        "doc_id bigint, n_words bigint, toxic_words double, peak double, "
        "spans array<struct<start: bigint, end: bigint, probability: double>>",
    )


def build_labelled_snippets(
    sample: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Build (`words`, `tags`) snippets from (`text`, `toxic`) rows.

    Snippets with and without a cue are each capped at half of `limits.snippets`.
    """
    extract_snippets = partial(_extract_snippets, cues=_find_cues(sample, limits.cues))
    snippets = sample.mapInArrow(
        extract_snippets, "words array<string>, tags array<boolean>, has_cue boolean"
    )
    with_cue, without_cue = (
        snippets.filter(condition)
        .orderBy(F.xxhash64("words", "tags"))
        .limit(limits.snippets // 2)
        for condition in (F.col("has_cue"), ~F.col("has_cue"))
    )
    return with_cue.union(without_cue).drop("has_cue")


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts, dropping near-duplicates whose rare words would be mistaken for cues."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = checkpoint_reliably(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = join_few(docs.select("doc_id"), doc_labels, ["doc_id"], "inner")
    candidates = checkpoint_reliably(labelled.distinct())
    # Prefilter so that each partition does not send `sample_size` rows to the final partition.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    sampled_labels = (
        candidates.filter(sample_key * candidates.count() < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max(null_to_empty("text")).alias("text")
    )
    duplicate_groups = texts.groupBy(
        sketch("text", k=1).alias("lowest_shingle"), "toxic"
    )
    return duplicate_groups.agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    ).select("first.*", "toxic")


def _find_cues(sample: DataFrame, limit: int) -> np.ndarray:
    votes = limit_arrow_batch_size(sample).mapInArrow(
        _count_feature_votes, "feature bigint, toxic bigint, clean bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = written(votes.groupBy("feature").agg(*sums), "cue-votes")
    total_toxic, total_clean = counts.agg(*sums).first()
    if not (total_toxic and total_clean):
        return np.zeros(0, np.int64)
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    log_likelihood_ratio = llr_term(toxic, total_toxic) + llr_term(clean, total_clean)
    has_min_lift = toxic / total_toxic >= _MIN_CUE_LIFT * clean / total_clean
    cues = counts.filter(
        has_min_lift
        & (log_likelihood_ratio >= _MIN_CUE_EVIDENCE)
        & (toxic > 2 * _MAX_VOTES)
    )
    return (
        cues.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
    )


def _document_feature_columns() -> list[Column]:
    """Return the feature columns for the document-level logistic regression."""
    return [F.lit(1.0), F.log1p("toxic_words"), F.log1p("n_words"), F.col("peak")]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _PRIOR_LOG_ODDS + features @ weights
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        gradient = ((1 + np.tanh(log_odds / 2)) / 2 - labels) @ features
        l2_gradient = _CALIBRATION_PENALTY * weights
        return loss + l2_gradient @ weights / 2, gradient + l2_gradient

    return minimise_lbfgs(
        loss_and_gradient, np.zeros(features.shape[1]), tolerance=1e-9
    )


def _count_feature_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words = TokenizedBlock(block["text"])
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        for hashes in hash_word_features(words.spellings):
            features, feature_ids = np.unique(hashes, return_inverse=True)
            feature_doc_keys = feature_ids[words.ids] * len(block) + words.rows
            unique_keys, occurrences = np.unique(feature_doc_keys, return_counts=True)
            feature_indices, doc_indices = np.divmod(unique_keys, len(block))
            bins = 2 * feature_indices + is_toxic[doc_indices]
            votes = np.minimum(occurrences, _MAX_VOTES)
            vote_counts = np.bincount(bins, votes, 2 * len(features)).astype(np.int64)
            columns = {
                "feature": features,
                "toxic": vote_counts[1::2],
                "clean": vote_counts[::2],
            }
            yield pa.record_batch(columns).filter(features != 0)


def _extract_snippets(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words = TokenizedBlock(block["text"])
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        has_cue = np.isin(hash_word_features(words.spellings), cues).any(axis=0)[
            words.ids
        ]
        word_positions = np.arange(len(words.ids)) - words.firsts[words.rows]
        snippet_starts = np.flatnonzero(word_positions % _SNIPPET_WORDS == 0)
        offsets = pa.array(np.append(snippet_starts, len(word_positions)), pa.int32())
        word_strings = words.spellings.take(words.ids).cast(pa.string())
        yield pa.record_batch(
            {
                "words": pa.ListArray.from_arrays(offsets, word_strings),
                "tags": pa.ListArray.from_arrays(
                    offsets, has_cue & is_toxic[words.rows]
                ),
                "has_cue": np.logical_or.reduceat(has_cue, snippet_starts),
            }
        )


def _tag_batches(
    batches: Iterator[pa.RecordBatch], tagger: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words = TokenizedBlock(block["text"])
        marginals = tagger.value.marginals(words.spellings, words.ids, words.rows)
        max_marginals = np.zeros(len(block))
        np.maximum.at(max_marginals, words.rows, marginals)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "toxic_words": words.total(marginals * (marginals > _BACKGROUND_RATE)),
                "peak": max_marginals,
                "spans": _extract_toxic_spans(words, marginals),
            }
        )


def _extract_toxic_spans(words: TokenizedBlock, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > SPAN_THRESHOLD)
    run_starts = find_run_starts(
        toxic_indices - np.arange(len(toxic_indices)), words.rows[toxic_indices]
    )
    run_lengths = np.diff(run_starts, append=len(toxic_indices))
    first_words = toxic_indices[run_starts]
    row_indices = words.rows[first_words]
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.bounds[row_indices])
    fields = [
        to_code_point_offsets(words.starts[first_words]) - text_starts,
        to_code_point_offsets(words.ends[first_words + run_lengths - 1]) - text_starts,
        np.add.reduceat(marginals[toxic_indices], run_starts) / run_lengths,
    ]
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(words.bounds))), pa.int32()
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return pa.ListArray.from_arrays(offsets, spans)
