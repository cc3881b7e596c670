"""Vocabularies for the n-gram models: one for lexical content and one for surface form.

The open vocabulary maps every word, however rare, to its 64-bit hash. It grows with the corpus
and is never enumerated or collected.

The form vocabulary keeps each language's function words and maps all other words to word shapes
(length, case, digits and symbols). It is sensitive to lists and markup, but not to passages
duplicated across texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import integer_divide
from ledgerflow.llm.blocks import (
    TokenizedBlock,
    iter_blocks,
    partial_sum_by_key,
    translate_bytes,
)
from ledgerflow.operators.joins import join_lookup
from ledgerflow.scratch import checkpoint_reliably, written

MIN_WORD_SHARE = 1e-3
OPEN_VOCABULARY_SIZE = 2.0**64

# Fixed-point scale for a text's `weight`. Integer sums do not depend on aggregation order.
FULL_WEIGHT = 2**16

# A common word must also reach this share of the whole corpus, which caps the vocabulary at one
# million entries regardless of the number of languages.
_MIN_CORPUS_SHARE = 1e-6

# A word shape has one bit per character class, with the length bucket in the higher bits.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "".join(char for char in string.punctuation if char not in ".,;:!?"),
)
_LENGTH_BUCKET_BOUNDS = (5, 9, 17)
NUM_WORD_SHAPES = (len(_LENGTH_BUCKET_BOUNDS) + 1) << len(_CHARACTER_CLASSES)
TEXT_START = NUM_WORD_SHAPES
TEXT_END = NUM_WORD_SHAPES + 1
FIRST_WORD = NUM_WORD_SHAPES + 2


@dataclass(frozen=True)
class OpenVocabulary:
    """Maps every word to its hash."""

    def tokens(self, words: TokenizedBlock, languages: np.ndarray) -> np.ndarray:
        """Return the token ID of each word, independent of language."""
        return words.hashes.view(np.int64)

    def outcomes(self) -> Column:
        """Return the vocabulary size. Any hash can occur, so unseen words get a low probability."""
        return F.lit(OPEN_VOCABULARY_SIZE)


@dataclass(frozen=True)
class FormVocabulary:
    """Holds the sorted hashes of common words, each combined with its language's hash."""

    hashes: np.ndarray

    def tokens(self, words: TokenizedBlock, languages: np.ndarray) -> np.ndarray:
        """Return the token ID of each word, given the language of each text."""
        indices = pc.index_in(
            pa.array(_compute_word_keys(words, languages)), pa.array(self.hashes)
        )
        token_ids = FIRST_WORD + indices.fill_null(-FIRST_WORD).to_numpy()
        return np.maximum(token_ids, _compute_word_shapes(words))

    def outcomes(self) -> Column:
        """Return the vocabulary size as an aggregate over a language's distinct tokens `w0`."""
        return F.count_if(F.col("w0") >= NUM_WORD_SHAPES) + NUM_WORD_SHAPES


Vocabulary = OpenVocabulary | FormVocabulary


def fit_vocabulary(
    texts: DataFrame, min_share: float = MIN_WORD_SHARE
) -> FormVocabulary:
    """Fit a vocabulary of words whose relative frequency in their language is at least `min_share`.

    `texts` must have the columns `language`, `text` and `weight`.
    """
    return build_form_vocabulary(count_words(texts), min_share)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the weighted count `n` and raw count `uses` per `language` and `word` hash."""
    schema = "language bigint, word bigint, weight bigint, uses bigint"
    grouped = texts.mapInArrow(_count_words_in_batches, schema).groupBy(
        "language", "word"
    )
    return written(grouped.agg(weighted_count(), F.sum("uses").alias("uses")), "words")


def build_form_vocabulary(
    counts: DataFrame, min_share: float = MIN_WORD_SHARE
) -> FormVocabulary:
    """Select words with at least `min_share` of their language from `count_words` output."""
    totals = checkpoint_reliably(
        counts.groupBy("language").agg(F.sum("n").alias("total"))
    )
    min_count = _MIN_CORPUS_SHARE * (totals.agg(F.sum("total")).first()[0] or 0)
    candidates = join_lookup(
        counts.filter(F.col("n") >= min_count), totals, ["language"]
    )
    common = (
        candidates.filter(F.col("n") >= min_share * F.col("total"))
        .select("word")
        .toArrow()
    )
    return FormVocabulary(np.sort(common["word"].to_numpy()))


def weighted_count() -> Column:
    """Aggregate `weight` into the count `n`, rounding up so that rare items are still counted."""
    return integer_divide(
        F.sum("weight") + (FULL_WEIGHT - 1), F.lit(FULL_WEIGHT)
    ).alias("n")


def _compute_word_keys(words: TokenizedBlock, languages: np.ndarray) -> np.ndarray:
    return words.hashes.view(np.int64) ^ np.repeat(languages, words.counts)


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def explode_words(block: pa.RecordBatch) -> list[np.ndarray]:
        words = TokenizedBlock(block["text"])
        languages = block["language"].to_numpy()
        keys = _compute_word_keys(words, languages)
        weights = np.repeat(block["weight"].to_numpy(), words.counts)
        return [np.repeat(languages, words.counts), keys, weights, np.ones_like(keys)]

    for columns in partial_sum_by_key(
        map(explode_words, iter_blocks(batches, "text")), keys=2
    ):
        yield pa.record_batch(columns, ["language", "word", "weight", "uses"])


def _compute_word_shapes(words: TokenizedBlock) -> np.ndarray:
    byte_to_mask = np.zeros(256, np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_mask[list(characters.encode())] = 1 << bit
    # Each segment includes the whitespace before the next word, which sets no class bits.
    masks = np.bitwise_or.reduceat(
        translate_bytes(words.data, byte_to_mask), words.starts
    )
    buckets = np.digitize(
        np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), _LENGTH_BUCKET_BOUNDS
    )
    return masks + (buckets << len(_CHARACTER_CLASSES)).take(
        words.ends - words.starts, mode="clip"
    )
