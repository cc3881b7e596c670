"""Read XLSX workbooks into a single DataFrame of sheet rows.

`workbooks` is any batch or streaming DataFrame of (source_file, file_bytes). Work is parallelized
by file: the format limits a sheet to about a million rows, and decoding needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.sources import xlsx
from ledgerflow.sources.files import Folder, file_stream_reader
from ledgerflow.sources.tables import (
    ROW_KEY,
    SCHEMAS,
    TASK_COLUMNS,
    create_small_dataframe,
)

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_XLSX_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class UploadFolder:
    """A landing folder for workbooks, with a `stream` of the files visible to Spark."""

    root: Folder
    stream: DataFrame

    def overlooked(self) -> DataFrame:
        """Return the workbooks currently in the folder that the stream skips (empty or hidden)."""
        spark = self.stream.sparkSession
        return _find_skipped_files(
            self.root, spark.read.load(self.root.uri, **_XLSX_READ_OPTIONS)
        )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per XLSX file. The extension is case-insensitive.

    `source_file` is relative to the folder, so row keys are stable if the folder moves. Spark
    cannot open hidden files; their bytes are null, and loading reports them as unreadable.
    """
    root = Folder(spark, folder)
    files = spark.read.load(root.uri, **_XLSX_READ_OPTIONS)
    return _to_workbook_rows(files, root.uri).unionByName(
        _find_skipped_files(root, files)
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> UploadFolder:
    """Streaming equivalent of `read_workbook_folder`."""
    root = Folder(spark, folder)
    files = file_stream_reader(spark, files_per_batch).load(
        root.uri, **_XLSX_READ_OPTIONS
    )
    return UploadFolder(root, _to_workbook_rows(files, root.uri))


def scan_sheet(workbooks: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Decode the named sheet of every workbook, or the active sheet if `sheet_name` is None.

    The result has one record per file and one per row; split them with `extract_file_metadata` and
    `data_rows`. Checkpoint it if both are needed. A corrupt file never fails the job.
    """
    return decode_sheet(repartition_files(workbooks), sheet_name)


def repartition_files(workbooks: DataFrame) -> DataFrame:
    """Spread files across all cores. Spark partitions input by size, and zipped sheets are small."""
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    if workbooks.isStreaming or workbooks.rdd.getNumPartitions() >= parallelism:
        return workbooks
    return workbooks.repartition(parallelism, "source_file")


def decode_sheet(workbooks: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Decode like `scan_sheet`, for input that is already well partitioned."""
    decode = partial(xlsx.decode_files, sheet_name=sheet_name)
    files = workbooks.select("source_file", "file_bytes")
    return files.mapInArrow(decode, from_arrow_schema(xlsx.RECORD_SCHEMA))


def extract_file_metadata(scan: DataFrame) -> DataFrame:
    """Return each file's column count, or its `problem`: 'unreadable' or 'missing_sheet'."""
    return scan.where(F.isnull("sheet_row")).select(
        "source_file", "n_cols", "problem", "detail"
    )


def data_rows(scan: DataFrame) -> DataFrame:
    """Return the non-empty rows below the header, with `cells` padded to the sheet's width."""
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("n_cols") - F.size("cells")
    )
    non_header_rows = scan.where(F.col("sheet_row") > 1)
    return non_header_rows.select(
        *ROW_KEY, "n_cols", F.concat("cells", padding).alias("cells")
    )


def extract_task_rows(scan: DataFrame) -> DataFrame:
    """Return the data rows as a task table, mapping columns by position and ignoring the header."""
    task_columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(TASK_COLUMNS)
    ]
    return data_rows(scan).select(*ROW_KEY, "n_cols", *task_columns)


def sheet_extras(scan: DataFrame) -> DataFrame:
    """Return the `cells` that `extract_task_rows` omits: the header and any beyond column P."""
    is_header = F.col("sheet_row") == 1
    num_task_columns = len(TASK_COLUMNS)
    extra_cells = F.slice("cells", num_task_columns + 1, F.size("cells"))
    cells = F.when(is_header, F.col("cells")).otherwise(extra_cells).alias("cells")
    return scan.where(is_header | (F.size("cells") > num_task_columns)).select(
        *ROW_KEY, cells
    )


def _find_skipped_files(root: Folder, files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but skips, and hidden files, which it never lists."""
    spark = files.sparkSession
    listed_files = create_small_dataframe(
        spark, zip(root.relative_paths(files.inputFiles())), "source_file string"
    )
    empty_files = listed_files.join(
        _to_workbook_rows(files, root.uri), "source_file", "left_anti"
    )
    hidden_rows = [
        (name, None) for name in root.hidden_files() if name.lower().endswith(".xlsx")
    ]
    hidden_files = create_small_dataframe(spark, hidden_rows, SCHEMAS["task_workbooks"])
    return empty_files.withColumn("file_bytes", F.lit(b"")).unionByName(hidden_files)


def _to_workbook_rows(files: DataFrame, root_uri: str) -> DataFrame:
    relative_path = F.substr("path", F.lit(len(root_uri.rstrip("/")) + 2))
    return files.select(
        relative_path.alias("source_file"), F.col("content").alias("file_bytes")
    )
