import pytest

from ledgerflow.llm.substring_dedup import remove_repeated_passages, find_repeated_paths
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, words_in


def brute_force(rows, k):
    tokenized_docs = [(row[0], words_in(row[1])) for row in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - k + 1):
            min_doc_ids.setdefault(tuple(words[start : start + k]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - k + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if min_doc_ids[tuple(words[start : start + k])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(k)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


@pytest.mark.parametrize("k", [50, 3])
def test_edge_cases_match_brute_force(spark, without_broadcasts, k):
    result_df = remove_repeated_passages(documents(spark, make_edge_case_rows()), k)
    actual = collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_same_rows(actual, brute_force(make_edge_case_rows(), k))


def test_repeated_passage_compacts_into_one_path_until_graph_branches(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [["intro", *words], ["other", "start", *words], [*words[:200], "fork"]]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    assert collect_sorted_rows(
        find_repeated_paths(docs_df, 4), "doc_id", "start", "end", "source"
    ) == [
        (1, 2, 202, (0, 1)),
        (1, 199, 302, (0, 198)),
        (2, 0, 200, (0, 1)),
    ]
