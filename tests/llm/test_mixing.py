from collections import Counter

import pytest
from pyspark.errors import PySparkException

from ledgerflow.llm import mixing, queries
from ledgerflow.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, words_in

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    """Assert that each source's sampled word count is within half its largest document of target.

    `rows` are (source, size, target, taken) tuples.
    """
    source_sizes, sampled_words = Counter(), Counter()
    for source, size, _, word_count in rows:
        source_sizes[source] += size
        sampled_words[source] += word_count
        assert word_count in (0, size, 2 * size, 3 * size)
    targets = expected_targets(source_sizes)
    assert {row[0]: row[2] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(row[1] for row in rows if row[0] == source) / 2
        )


def test_curriculum_mix_meets_targets_on_sample_data(spark, sample_dir):
    result_df = queries.curriculum_mix(spark, sample_dir)
    assert_meets_targets(
        collect_sorted_rows(result_df, "source", "size", "target", "taken")
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, configure):
    mixes = []
    for num_partitions in (2, 5):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        docs_df = documents(spark, make_edge_case_rows(), num_partitions)
        plan_df = mixing.plan_mix(docs_df, mixing.build_round_robin_schedules(docs_df))
        mixes.append(mixing.mix_documents(docs_df, plan_df).collect())
    rows = [
        (row.source, row.size, row.target, row.size * len(row.due))
        for row in plan_df.collect()
    ]
    assert len(rows) == len(make_edge_case_rows())
    assert_meets_targets(rows)
    assert mixes[0] == mixes[1]
    assert [row.position for row in mixes[0]] == list(range(1, len(mixes[0]) + 1))
    assert sum(len(words_in(row.document.text)) for row in mixes[0]) == sum(
        row[3] for row in rows
    )


def test_training_order_follows_schedules(spark, without_broadcasts):
    sources = ["early", "late", "unlisted"]
    docs_df = documents(
        spark, [(i, "one two", "en", sources[i % 3]) for i in range(1200)]
    )
    schedules = [("early", [2.0, 0.0, 0.0]), ("late", [0.0, 2.0, 2.0])]
    plan_df = mixing.plan_mix(
        docs_df, create_small_dataframe(spark, schedules, SCHEDULE_SCHEMA)
    )
    source_order = [
        source
        for _, source in collect_sorted_rows(
            mixing.compute_training_order(plan_df), "position", "source"
        )
    ]
    assert Counter(source_order) == {"early": 300, "late": 900}
    early_counts_by_quarter = [
        source_order[start : start + 300].count("early")
        for start in range(0, 1200, 300)
    ]
    assert early_counts_by_quarter == [225, 75, 0, 0]


def test_plan_mix_rejects_negative_weight(spark):
    schedules_df = create_small_dataframe(
        spark, [("web", [1.0, -1.0])], SCHEDULE_SCHEMA
    )
    with pytest.raises(PySparkException, match="not negative"):
        mixing.plan_mix(documents(spark, [(1, "word")]), schedules_df)
