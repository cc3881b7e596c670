import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import packing, queries, tokenization
from ledgerflow.llm.corpus import read_corpus
from ledgerflow.llm.packing_plan import plan_packing, round_up_lengths
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(tokenization.get_default_tokenizer_path())
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return tokenization.WordEncoder(
        Path(tokenization.get_default_tokenizer_path()).read_text("utf-8")
    )


def expected_pieces(tokenizer, rows):
    for row in rows:
        token_ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield row[0], piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count.

    `placements` are (sequence_id, offset, length) tuples.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def expand_placements(plan):
    for slots in plan:
        for index in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(index, slots.per_sequence)
            yield slots.first_sequence + sequence_index, slots.offset + slot_index * slots.length, slots.length


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0 　'sta1.é语") | st.text(), min_size=1))
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_cache_reset_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_WORDS", 100)
    for text in (generate_text(seed, 10 * seed) for seed in range(30)):
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.sampled_from([1, 4, 128]),
)
def test_plan_assigns_one_valid_placement_per_piece(histogram, num_groups):
    placements = list(expand_placements(plan_packing(histogram, 60, num_groups)))
    count_valid_sequences(placements, 60)
    assert Counter(length for *_, length in placements) == histogram


def test_lengths_round_up_within_groups_of_equal_cardinality():
    assert round_up_lengths({9: 1, 8: 3, 7: 1, 6: 3, 5: 1}, groups=3) == {
        9: 3,
        8: 3,
        6: 3,
    }


def test_configuration_packing_beats_best_fit_on_its_worst_case():
    histogram = {1034: 600, 532: 600, 522: 600, 492: 1200}
    planned_count = count_valid_sequences(
        expand_placements(plan_packing(histogram, 2048, 100, 0.2)), 2048
    )
    best_fit_count = count_valid_sequences(
        expand_placements(plan_packing(histogram, 2048, 100, 1.0)), 2048
    )
    assert planned_count <= 902 and best_fit_count == 1100


def test_plan_stays_small_for_a_trillion_pieces():
    assert len(plan_packing(dict.fromkeys(range(1, 2049), 500_000_000), 2048)) < 20_000


def test_plan_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_packing({11: 1}, 10)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, without_broadcasts
):
    packed_df = packing.pack_sequences(
        tokenization.tokenize_documents(documents(spark, make_edge_case_rows()))
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(pieces, expected_pieces(tokenizer, make_edge_case_rows()))
    count_valid_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )


def test_query_packs_sample_data_with_minimal_padding(spark, tokenizer, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(tokenizer, read_corpus(spark, sample_dir).collect())
    assert_same_rows(
        [row[:5] for row in rows],
        [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected],
    )
    num_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert num_sequences <= 1.005 * sum(row.length for row in rows) / 2048
