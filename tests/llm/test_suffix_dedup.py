import hashlib
import os
import re
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries
from ledgerflow.llm.corpus import WORD_PATTERN, read_corpus
from ledgerflow.llm.induced_sort import (
    SuffixQueue,
    Workspace,
    build_suffix_and_lcp_arrays,
)
from ledgerflow.llm.suffix_dedup import remove_repeats
from ledgerflow.llm.units import WordUnit
from ledgerflow.scratch import written
from ledgerflow.sources.tables import table_path
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


def brute_force(rows, length):
    """Yield (doc_id, n_bytes, n_removed, removed spans, kept segments) for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(t[pos : pos + length]) for t in texts for pos in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                is_removed[pos : pos + length] = True
        runs = [
            (removed, list(run))
            for removed, run in groupby(range(len(text)), is_removed.item)
        ]
        spans = [(run[0], run[-1] + 1) for removed, run in runs if removed]
        segments = [text[run[0] : run[-1] + 1] for removed, run in runs if not removed]
        yield row[0], len(text), int(is_removed.sum()), spans, segments


def expected_removal_stats(rows):
    """Yield the expected query row for each document.

    Each row has stats for removing 400-byte repeats, then for 400-byte or 50-word repeats.
    """

    def word_windows(text):
        words = re.findall(WORD_PATTERN.encode(), text)
        return (b" ".join(words[pos : pos + 50]) for pos in range(len(words) - 49))

    def find_duplicate_word_spans(text):
        starts = [
            pos
            for pos, window in enumerate(word_windows(text))
            if window_counts[window] > 1
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(50)}
        words = list(re.finditer(WORD_PATTERN.encode(), text))
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if removed
        ]
        return [(words[run[0]].start(), words[run[-1]].end()) for run in runs]

    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(window for text in texts for window in word_windows(text))
    for text, (*stats, spans, segments) in zip(texts, brute_force(rows, 400)):
        is_removed = np.zeros(len(text), bool)
        for start, end in spans + find_duplicate_word_spans(text):
            is_removed[start:end] = True
        yield (
            *stats,
            len(spans),
            hashlib.sha256(b"".join(segments)).hexdigest(),
            int(is_removed.sum()),
            sum(removed for removed, _ in groupby(is_removed.tolist())),
            hashlib.sha256(np.frombuffer(text, np.uint8)[~is_removed]).hexdigest(),
        )


def assert_matches_brute_force(spark, rows, length, **options):
    expected = [
        (
            *stats,
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments),
        )
        for *stats, segments in brute_force(rows, length)
    ]
    result_df = remove_repeats(documents(spark, rows), length, **options).drop(
        "document"
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 300), max_size=40),
    st.integers(1, 6),
    st.sampled_from([1, 2, 7, 400]),
    st.sampled_from([1, 5, 1000]),
)
def test_induced_sort_builds_suffix_and_lcp_arrays(
    symbols, repeats, max_lcp, block_size
):
    text = [*symbols * repeats, 0]
    suffix_array, lcp_array = build_suffix_and_lcp_arrays(
        np.array(text), max_lcp, Workspace(block=block_size)
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths)]


def test_external_sort_uses_less_memory_than_input_size(tmp_path):
    text = np.frombuffer(
        (generate_text(1, 60_000) * 2).encode() + b"\0", np.uint8
    ).astype(np.uint16)
    in_memory = build_suffix_and_lcp_arrays(text, 400, Workspace())
    tracemalloc.start()
    on_disk = build_suffix_and_lcp_arrays(
        text, 400, Workspace(str(tmp_path), memory_bytes=4096, block=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(map(np.array_equal, in_memory, on_disk))
    assert peak_bytes < text.nbytes / 2
    assert not list(tmp_path.iterdir())


def test_sorting_distinct_words_needs_few_queue_pushes(monkeypatch):
    push_sizes, original_push = [], SuffixQueue.push

    def push_spy(queue, priorities, *args):
        push_sizes.append(len(priorities))
        original_push(queue, priorities, *args)

    monkeypatch.setattr(SuffixQueue, "push", push_spy)
    words = [f"w{i}" for i in range(20_000)]
    symbols, _ = WordUnit().alphabet()(pa.array([" ".join(words)]))
    build_suffix_and_lcp_arrays(np.append(symbols + 1, 0), 50, Workspace())
    assert sorted(symbols) == list(range(len(words)))
    assert len(push_sizes) < len(words) / 10


def test_edge_cases_match_brute_force(spark, without_broadcasts):
    assert_matches_brute_force(spark, make_edge_case_rows(), 400)


def test_repartitioning_skewed_group_matches_brute_force(spark, tmp_path):
    short = generate_text(1, 20)[:45]
    long = generate_text(2, 20)[:70]
    rows = [
        (i, f"{generate_text(i, 9)} {short} {generate_text(i + 900, 9)}{long}{i % 7}")
        for i in range(10, 200)
    ]
    workspace = Workspace(str(tmp_path), memory_bytes=1024, block=500)
    assert_matches_brute_force(spark, rows, 50, shard_bytes=4000, space=workspace)


def test_repartitioning_frequent_passage_writes_few_rows_per_document(
    spark, monkeypatch
):
    row_counts = Counter()

    def written_spy(df, label):
        materialized_df = written(df, label)
        row_counts[label] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr("ledgerflow.llm.suffix_dedup.written", written_spy)
    passage = generate_text(1, 150)
    rows = [
        (i, f"{generate_text(i % 390 + 10, 60)} {passage} {generate_text(i + 900, 60)}")
        for i in range(400)
    ]
    assert_matches_brute_force(spark, rows, 400, shard_bytes=180_000)
    assert row_counts["crowded"] > 0
    assert row_counts["passages"] < 20 * len(rows)


def test_removes_both_word_level_and_byte_level_repeats(spark, without_broadcasts):
    skewed_rows = [
        (1000 + i, f"{generate_text(i, 9)} {generate_text(50, 9 + i % 6)} {i % 40} {i}")
        for i in range(150)
    ]
    rows = [*make_edge_case_rows(), *skewed_rows]
    length = 12

    def word_windows(text):
        words = list(re.finditer(WORD_PATTERN.encode(), (text or "").encode()))
        for window in zip(*(words[offset:] for offset in range(length))):
            yield tuple(word[0] for word in window), window[0].start(), window[-1].end()

    window_counts = Counter(
        window for row in rows for window, _, _ in word_windows(row[1])
    )
    expected = []
    for (doc_id, text, *_), (*_, spans, _) in zip(rows, brute_force(rows, 400)):
        spans += [
            (start, end)
            for window, start, end in word_windows(text)
            if window_counts[window] > 1
        ]
        removed_positions = {pos for start, end in spans for pos in range(start, end)}
        kept_bytes = bytes(
            byte
            for pos, byte in enumerate((text or "").encode())
            if pos not in removed_positions
        )
        expected.append((doc_id, len(removed_positions), kept_bytes))
    result_df = remove_repeats(
        documents(spark, rows), shard_bytes=8000, min_words=length
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_removed", "kept_bytes"), expected
    )


def test_long_periodic_texts_are_fully_removed(spark):
    rows = [(1, "ab " * 900_000), (2, "ab " * 800_000 + "end"), (3, "a" * 3_000_000)]
    result_df = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == [
        (1, ""),
        (2, "end"),
        (3, ""),
    ]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).collect()
    expected = list(expected_removal_stats(rows))
    assert_same_rows(
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)), expected
    )


def test_query_reports_duplicate_passage_meeting_only_word_threshold(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(50))
    too_short = " ".join(f"s{i}" for i in range(49))
    texts = [f"a {passage} b", f"c {passage} d", f"e {too_short} f", f"g {too_short} h"]
    rows = [*enumerate(texts, 1000), *make_edge_case_rows()]
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    removed_counts = collect_sorted_rows(
        result_df.filter("doc_id >= 1000"),
        "doc_id",
        "n_removed",
        "n_removed_with_words",
    )
    passage_size = len(passage.encode())
    assert_same_rows(
        removed_counts,
        [(1000, 0, passage_size), (1001, 0, passage_size), (1002, 0, 0), (1003, 0, 0)],
    )
    assert_same_rows(collect_sorted_rows(result_df), list(expected_removal_stats(rows)))
