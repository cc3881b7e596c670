import time
from contextlib import suppress
from pathlib import Path

from pyspark import SparkFiles

from ledgerflow.scratch import SHUFFLE_CLEANUP_SETTING, freeing_shuffles, written


def test_removes_shuffle_files_after_write_and_restores_config(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS digest")
    num_partitions = 37

    def list_shuffle_index_files() -> set[Path]:
        index_files = set()
        for path in local_dir.glob("blockmgr-*/*/shuffle_*.index"):
            with suppress(FileNotFoundError):
                if path.stat().st_size == 8 * (num_partitions + 1):
                    index_files.add(path)
        return index_files

    initial_files = list_shuffle_index_files()
    retained_df = df.repartition(num_partitions)
    retained_df.collect()
    baseline_files = list_shuffle_index_files()
    assert baseline_files - initial_files

    with freeing_shuffles(spark):
        materialized_df = written(df.repartition(num_partitions), "digests")
    deadline = time.monotonic() + 10
    while list_shuffle_index_files() - baseline_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_index_files() - baseline_files
    assert materialized_df.count() == 20_000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
