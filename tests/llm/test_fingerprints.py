import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints
from ledgerflow.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns, words_in


def shingles(text):
    words = words_in(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def jaccard(left, right):
    union = shingles(left) | shingles(right)
    return len(shingles(left) & shingles(right)) / len(union) if union else 1.0


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_estimates_are_exact_when_sketch_holds_all_shingles(spark):
    texts = [row[1] for row in make_edge_case_rows()]
    rows = [
        (text, next_text, text and text[9:])
        for text, next_text in zip(texts, texts[1:] + texts[:1])
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "text string, others string, sketches string"
        )
    )
    comparisons = fingerprints.compare_texts(
        docs_df, "text", ["others", "sketches"], k=10**6
    ).collect()
    assert_same_rows([row.document[:3] for row in comparisons], rows)
    for row in comparisons:
        doc_shingles = shingles(row.document.text)
        assert row.distinct_shingles == len(doc_shingles)
        for column, scores in row.others.asDict().items():
            other_text = row.document[column]
            assert scores.resemblance == jaccard(row.document.text, other_text)
            assert scores.containment == (
                len(doc_shingles & shingles(other_text)) / len(doc_shingles)
                if doc_shingles
                else 1.0
            )
    assert not fingerprints.compare_texts(
        docs_df.limit(0), "text", ["others"]
    ).collect()


def test_estimates_are_within_tolerance_of_exact_values(spark):
    pair_df = create_small_dataframe(
        spark,
        [(make_numbered_words(0, 6004), make_numbered_words(3000, 15004))],
        "a string, b string",
    )
    k, a, b = 1024, F.col("a"), F.col("b")
    sketches_df = pair_df.select(
        *(fingerprints.sketch(column, k).alias(column) for column in "ab")
    )
    estimates_df = sketches_df.select(
        fingerprints.resemblance(a, b, k),
        fingerprints.containment(a, b, k),
        fingerprints.containment(b, a, k),
        fingerprints.distinct_shingles(fingerprints.merge(a, b, k), k),
    )
    assert tuple(estimates_df.first()) == pytest.approx(
        (0.2, 0.5, 0.25, 15_000), rel=0.15
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    chunks = [
        ("parts", make_numbered_words(start, start + 1004))
        for start in range(0, 9000, 1000)
    ]
    rows = [*chunks, ("whole", make_numbered_words(0, 9004)), ("none", None)]
    texts_df = create_small_dataframe(spark, rows, "name string, text string")
    sketches_df = texts_df.withColumn("sketch", fingerprints.sketch("text"))
    merged = dict(fingerprints.merge_sketches_by_group(sketches_df, ["name"]).collect())
    assert merged["parts"] == merged["whole"] and merged["none"] == []
    assert len(merged["whole"]) == fingerprints.SKETCH_SIZE
