from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.blocks import (
    TokenizedBlock,
    distinct,
    hash_strings,
    partial_sum_by_key,
)
from tests.llm.corpora import make_edge_case_rows, words_in


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_keeps_values_differing_only_in_low_bits(values):
    ranks, first_indices = distinct(np.array(values, np.uint64))
    expected = sorted(set(values))
    assert ranks.tolist() == [expected.index(value) for value in values]
    assert first_indices.tolist() == [values.index(value) for value in expected]


def test_word_hashes_match_string_hashes():
    for texts in ([""], [" ", "\n"], [row[1] or "" for row in make_edge_case_rows()]):
        block = TokenizedBlock(pa.array(texts))
        expected = [word for text in texts for word in words_in(text)]
        assert block.spellings.take(block.ids).to_pylist() == expected
        assert (
            block.hashes.tolist()
            == hash_strings(pa.array(expected, pa.string())).tolist()
        )


def test_partial_sums_are_flushed_when_buffer_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.blocks._WAITING_ROWS", 25)
    batches = [
        [np.arange(size) % 10, np.full(size, 2)] for size in (0, 30, 30, 30, 0, 30, 30)
    ]
    totals = Counter()
    partial_sums = list(partial_sum_by_key(batches, keys=1))
    for keys, sums in partial_sums:
        totals.update(dict(zip(keys.tolist(), sums.tolist())))
    assert len(partial_sums) == 2
    assert totals == dict.fromkeys(range(10), 30)
