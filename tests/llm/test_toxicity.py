import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.corpus import read_corpus
from ledgerflow.llm.crf import SpanTagger, forward_backward
from ledgerflow.llm.toxicity import ToxicityModel, TrainingLimits
from ledgerflow.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, generate_text

# Made-up insults used as synthetic test data.
INSULTS = ["grumbfish", "snarkwit", "blørgh"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.mark.parametrize("cohesion", [-3.0, 0.0, 1.5, 9.0])
def test_forward_backward_matches_exhaustive_enumeration(cohesion):
    emission_scores = np.random.default_rng(0).normal(-2, 3, 9)
    row_ids = np.array([0, 0, 0, 0, 0, 1, 3, 3, 3])
    tags = np.array(list(product([0, 1], repeat=9)))
    pair_counts = (tags[:, 1:] * tags[:, :-1] * (row_ids[1:] == row_ids[:-1])).sum(
        axis=1
    )
    weights = np.exp(tags @ emission_scores + cohesion * pair_counts)
    posterior = forward_backward(emission_scores, row_ids, cohesion)
    assert posterior.marginals == pytest.approx(weights @ tags / weights.sum())
    assert posterior.expected_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_tagger_uses_neighbouring_word_as_context():
    words = [
        ["you", "snarkwit", "face", "there"],
        ["your", "kind", "face", "there"],
    ] * 100
    tags = [[False, True, True, False], [False] * 4] * 100
    tagger = SpanTagger.fit(pa.array(words), pa.array(tags))
    marginals = tagger.marginals(
        pa.array(words[0] + words[1]), np.arange(8), np.repeat([0, 1], 4)
    )
    assert (marginals > 0.5).tolist() == tags[0] + tags[1]


def test_learns_spans_and_scores_from_document_labels(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 60))
        for i in range(1000, 1300)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows] + [
        (None, 1),
        (1001, None),
        (1000, 0),
        (-6, 1),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )

    text = f"é😀 {generate_text(1, 20)} Blørgh, snarkwit! {generate_text(2, 20)}\ngrumbfish"
    unseen_rows = [(777, text), (778, "unheard " * 500_000)]
    scored_rows = model.score(
        documents(spark, unseen_rows + make_edge_case_rows())
    ).collect()
    [flagged_row] = [row for row in scored_rows if row.score >= 0.7]
    toxic_spans = [text[span.start : span.end] for span in flagged_row.spans]
    assert toxic_spans == ["Blørgh, snarkwit!", "grumbfish"]
    assert len(scored_rows) == len(unseen_rows + make_edge_case_rows())
    assert {row.score for row in scored_rows if not row.n_words} == {0.0}


@pytest.mark.parametrize("labels", [[], [(15, 0), (18, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    scored_rows = (
        ToxicityModel.fit(docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert all(row.score < 0.5 and not row.spans for row in scored_rows)


def test_learns_from_word_level_tags_with_small_training_limits(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 60))
        for i in range(200)
    ]
    tagged_rows = [
        (text.split(), [word in INSULTS for word in text.split()]) for _, text in rows
    ]
    snippets_df = create_small_dataframe(
        spark, tagged_rows, "words array<string>, tags array<boolean>"
    )
    docs_df = documents(spark, rows)
    labels_df = create_small_dataframe(
        spark, [(i, i % 2) for i, _ in rows], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        docs_df, labels_df, snippets_df, TrainingLimits(documents=30, snippets=40)
    )
    assert all(
        (row.score >= 0.7) == row.doc_id % 2 for row in model.score(docs_df).collect()
    )


def test_query_has_high_recall_and_precision_on_held_out_labels(
    spark, large_sample_dir
):
    labels_df = read_corpus(spark, large_sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    read_corpus(spark, sample_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_expr = (
        "if(crc32(cast(doc_id AS string)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df = read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        collect_sorted_rows(queries.toxicity_scores(spark, str(data_dir)))
        for data_dir in (sample_dir, tmp_path)
    ]
    assert scores[0] == scores[1]
