from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import kneser_ney, quality, vocabulary
from ledgerflow.llm.kneser_ney import NgramModel
from tests.llm.corpora import documents, generate_text

TEXTS, WORDS_PER_TEXT = 300, 1000


@pytest.fixture(scope="module")
def stored_files(spark, tmp_path_factory) -> list[Path]:
    """Return the intermediate Parquet files from evaluating prose with a pre-fitted word-shape model."""
    rows = [(i, generate_text(i, WORDS_PER_TEXT)) for i in range(TEXTS)]
    shape_model = NgramModel.fit(quality.to_model_input(documents(spark, rows[:10])))
    scratch_dir = tmp_path_factory.mktemp("shared")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgerflow.scratch.shared_folder", lambda _: str(scratch_dir))
        evaluated_df = quality.evaluate_quality(
            documents(spark, rows), model=shape_model
        )
        assert evaluated_df.filter("word_perplexity > 1").count() == TEXTS
    return list(scratch_dir.rglob("*.parquet"))


def test_word_perplexity_does_not_materialize_a_row_per_trigram(stored_files):
    row_count = sum(pq.read_metadata(path).num_rows for path in stored_files)
    assert 0 < row_count < TEXTS * WORDS_PER_TEXT / 4


def test_task_pre_aggregates_word_and_trigram_counts_across_blocks(monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.blocks.BLOCK_BYTES", 1000)
    text, copies = generate_text(1, 300), 20
    batch = pa.RecordBatch.from_pylist(
        [{"language": 7, "text": text, "weight": 3}] * copies
    )

    word_counts = pa.Table.from_batches(vocabulary._count_words_in_batches([batch]))
    expected = sorted(copies * count for count in Counter(text.split()).values())
    assert sorted(word_counts["uses"].to_pylist()) == expected
    trigram_counts = pa.Table.from_batches(
        kneser_ney._count([batch], vocabulary.OpenVocabulary(), 3)
    )
    assert len(trigram_counts) <= 301
    assert sum(trigram_counts["weight"].to_pylist()) == 3 * copies * 301


def test_word_perplexity_materializes_few_bytes_per_word(stored_files):
    assert (
        0
        < sum(path.stat().st_size for path in stored_files)
        < 6 * TEXTS * WORDS_PER_TEXT
    )
