"""Read input tables as streams with an explicit schema."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.files import file_stream_reader
from ledgerflow.sources.snapshots import Store
from ledgerflow.sources.tables import SCHEMAS, read_table, table_path

# Batch size limit. A backfill uses more batches than requested rather than exceed it.
MAX_BATCH_BYTES = 64 * 1024**3


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the schema of `table`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(str(folder))
    )


def backfill(
    store: Store, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a table's existing rows in about `num_batches` micro-batches, then any new files.

    This lets a streaming job catch up on history. The table is always streamed in place. However,
    Spark cannot split a file across batches, so a file holding most of the table on the first run
    is read from a copy split into smaller files. The job's store keeps the copy and the file name.
    """
    spark = store.spark
    progress_key = f"backfill:{table}"
    path = table_path(data_dir, table)
    stats = _get_file_stats(spark, path)
    file_name = F.col("_metadata.file_name")
    if progress_key not in store.latest().progress:
        with store.commit() as txn:
            txn.progress[progress_key] = None
            if stats.number and 2 * stats.largest > stats.total:
                copy_path = f"backfill/{table}-{txn.token}"
                rows = read_table(spark, data_dir, table).filter(
                    file_name == stats.largest_name
                )
                writer = rows.write.option(
                    "maxRecordsPerFile", math.ceil(rows.count() / num_batches)
                )
                writer.parquet(store.folder.resolve(copy_path))
                txn.progress[progress_key] = {
                    "file": stats.largest_name,
                    "copy": copy_path,
                }

    # A glob pattern lets the path match either a single file or a folder.
    glob_path = table_path(data_dir, f"{{{table}}}")
    source_stream = read_parquet_stream(
        spark, glob_path, table, _files_per_batch(stats, num_batches)
    )
    if not (split_info := store.latest().progress[progress_key]):
        return source_stream
    copy_path = store.folder.resolve(split_info["copy"])
    copy_stream = read_parquet_stream(
        spark,
        copy_path,
        table,
        _files_per_batch(_get_file_stats(spark, copy_path), num_batches),
    )
    return source_stream.filter(file_name != split_info["file"]).unionByName(
        copy_stream
    )


def _get_file_stats(spark: SparkSession, path: str) -> Row:
    """Return the count and size statistics of a table's files without opening them."""
    aggregations = (
        F.count("*").alias("number"),
        F.sum("length").alias("total"),
        F.max("length").alias("largest"),
        F.max_by("_metadata.file_name", "length").alias("largest_name"),
    )
    return spark.read.load(path, "binaryFile").agg(*aggregations).first()


def _files_per_batch(stats: Row, num_batches: int) -> int:
    return max(
        1,
        min(
            math.ceil(stats.number / num_batches),
            MAX_BATCH_BYTES // (stats.largest or 1),
        ),
    )
