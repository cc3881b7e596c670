from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import lengths_to_offsets
from ledgerflow.llm.held_out import compute_held_out_perplexities
from ledgerflow.llm.kneser_ney import NgramModel
from ledgerflow.llm.packed import encode_varints, decode_varints
from ledgerflow.llm.quality import to_model_input
from ledgerflow.llm.trigram_shards import NumberedCorpus
from ledgerflow.llm.vocabulary import OpenVocabulary, count_words
from tests.llm.corpora import documents, generate_text

BOUNDARY_VALUES = [
    boundary + delta
    for boundary in (128, 96 << 8, 31 << 16, 2**64 - 1)
    for delta in (-1, 0)
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 2**64 - 1)),
        max_size=5,
    )
)
def test_varints_round_trip_for_full_table_and_single_rows(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    encoded = pa.table(
        encode_varints(values, lengths_to_offsets([len(row) for row in rows]))
    )
    assert decode_varints(encoded)[0].tolist() == values.tolist()
    assert [
        decode_varints(encoded.slice(i, 1))[0].tolist() for i in range(len(rows))
    ] == rows


def test_perplexities_match_stored_model_regardless_of_sharding(spark):
    rows = [
        (
            i,
            f"{generate_text(i, i % 70)} {'of the ' * (i % 5)}{generate_text(i % 9, 12)}",
            ["en", None][i % 3 > 1],
        )
        for i in range(200)
    ]
    rows += [(200, None, "en"), (201, "of", "en"), (202, "alone", "xx"), rows[7]]
    texts_df = to_model_input(documents(spark, [(*row, "web") for row in rows]))
    texts_df = texts_df.withColumn(
        "weight", F.floor(F.col("weight") / (1 + F.col("doc_id") % 4))
    )

    def xor_language_with_fold(df, fold):
        return df.withColumn("language", F.col("language").bitwiseXOR(fold))

    doc_fold = F.pmod("text_hash", F.lit(2))
    model = NgramModel.fit(
        xor_language_with_fold(texts_df, doc_fold), vocabulary=OpenVocabulary()
    )
    expected_df = xor_language_with_fold(
        model.perplexities(xor_language_with_fold(texts_df, 1 - doc_fold)), 1 - doc_fold
    )
    expected = {row[:2]: row[2] for row in expected_df.collect()}
    (unscored_key,) = [
        key for key, perplexity in expected.items() if perplexity is None
    ]
    del expected[unscored_key]

    word_counts = count_words(texts_df)
    for shard_tokens, ranked_words in ((10**6, 0), (200, 300)):
        scores = compute_held_out_perplexities(
            texts_df, word_counts, shard_tokens, ranked_words
        ).collect()
        actual = {row[:2]: row[2] for row in scores}
        assert actual.pop(unscored_key) is None
        assert actual == pytest.approx(expected, rel=1e-5)


def test_frequent_bigram_does_not_skew_shards(spark):
    rows = [
        (i, " of the ".join(f"w{i}x{position}" for position in range(50)))
        for i in range(200)
    ]
    texts_df = to_model_input(documents(spark, rows))
    corpus = NumberedCorpus.of(texts_df, count_words(texts_df), 500, 100)
    shard_sizes = Counter()
    for slice_index in range(corpus.slices):
        for row in corpus.trigrams(slice_index).collect():
            shard_sizes[row.shard] += len(row.heads) // 4
    assert corpus.slices > 1
    assert shard_sizes.total() == 200 * 149
    assert max(shard_sizes.values()) < 2 * 500
