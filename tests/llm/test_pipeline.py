from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import packing
from ledgerflow.llm.corpus import SCHEMAS
from ledgerflow.llm.tokenization import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    get_default_tokenizer_path,
)
from ledgerflow.scratch import written
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_rows()), ""
    )
    assert result_df.collect()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (
            result_df.dtypes == spark.createDataFrame([], SCHEMAS["documents"]).dtypes
        )


def test_pipeline_applies_every_stage_end_to_end(spark):
    passage = generate_text(1, 100)
    clean_texts = {i: generate_text(i, 150) for i in range(10, 130)}
    rows = [
        *((i, text, "en", "abc"[i % 3]) for i, text in clean_texts.items()),
        (200, "too short", "en", "c"),
        (201, clean_texts[10].replace(" ", "\n"), "en", "c"),
        (202, f"{generate_text(2, 100)} 1{passage}", "en", "c"),
        (203, f"{generate_text(3, 100)} 2{passage}", "en", "c"),
    ]
    docs_df = documents(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = written(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, without_repeats, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == {*clean_texts, 201, 202, 203}
    assert {row.doc_id for row in deduplicated} == {*clean_texts, 202, 203}
    expected_texts = clean_texts | {
        202: f"{generate_text(2, 100)} 1",
        203: f"{generate_text(3, 100)} 2",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in without_repeats} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"a": 20, "b": 40, "c": 61}, abs=1.5)
    decode = Tokenizer.from_file(get_default_tokenizer_path()).decode
    decoded = [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()))
        for row in packed
    ]
    assert Counter(decoded) == Counter((row.doc_id, row.text) for row in mixed)


def test_removes_repeated_passage_of_many_short_words(spark):
    passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(num_words))
        for prefix, num_words in (("é", 51), ("b", 49))
    )
    wrapped_passage = passage.replace(" ", "\n", 7)
    assert len(passage.encode()) < 400
    rows = [
        (1, f"ça {passage} va"),
        (2, f"{wrapped_passage}\nend"),
        (3, passage),
        (4, short_passage),
        (5, short_passage),
    ]
    result_rows = corpus_pipeline.remove_repeats(
        spark, documents(spark, rows), ""
    ).collect()
    assert {row.doc_id: row.text for row in result_rows} == {
        1: "ça  va",
        2: "\nend",
        4: short_passage,
        5: short_passage,
    }
    assert all(row.n_chars == len(row.text) for row in result_rows)


def test_sequence_ids_follow_stored_order_without_extra_sequences(spark):
    rows = [(-i, " a" * (300 + 100 * (i * i % 23))) for i in range(1500)]
    docs_df = documents(spark, rows).repartitionByRange(5, F.desc("doc_id"))
    docs_df = written(docs_df.sortWithinPartitions(F.desc("doc_id")), "mix")
    packed_pdf = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").drop("ids").toPandas()
    )
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])

    baseline_count = (
        packing.pack_sequences(tokenize_documents(docs_df))
        .select("sequence_id")
        .distinct()
        .count()
    )
    assert set(packed_pdf.sequence_id) == set(range(baseline_count))
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == end_offsets - packed_pdf.length
    ).all() and end_offsets.max() <= SEQUENCE_TOKENS
    assert packed_pdf.groupby("length").doc_id.is_monotonic_decreasing.all()
    assert (
        packed_pdf.sequence_id / baseline_count + packed_pdf.doc_id / len(rows)
    ).abs().max() < 0.1
