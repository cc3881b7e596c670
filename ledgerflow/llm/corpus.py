"""Corpus table schemas, and column expressions shared by the operators."""

import math
import pickle
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for attaching per-text results to documents. It also works for null and duplicate ids.
TEXT_KEY = ["doc_id", "text_hash"]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024**2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_order_key() -> Column:
    """Return a sort key, evaluated at read time, that restores the order Spark wrote the rows in.

    Files are ordered by part number, and a longer file name implies a higher number. Rows that are
    not read from a file are ordered by partition.
    """
    file_name = F.input_file_name()
    return F.struct(
        F.length(file_name).alias("name_length"),
        file_name.alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so the result does not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used in a per-element lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Return the `TEXT_KEY` columns, with the original row nested in a `document` struct."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
        F.struct("*").alias("document"),
    )


def document_text() -> Column:
    """Return the text of a `with_text_key` row, or an empty string if it is null."""
    return null_to_empty("document.text")


def estimate_num_tasks(
    df: DataFrame, total_work: int | None, work_per_task: int
) -> int:
    """Estimate a task count, at least one per core, when data size is a poor proxy for the work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil((total_work or 0) / work_per_task))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured, and return `df`.

    Each batch is copied several times off-heap. At Spark's default of 64 MiB, text batches would
    use hundreds of megabytes per executor.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
    return df


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition. Each worker unpickles it once."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
