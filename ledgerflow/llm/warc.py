"""WARC 1.1 archives with index-based random access.

Each record is a separate gzip member, and the writer stores its file, offset, length, URL and
digest in a Parquet index. Readers first select index rows using any DataFrame operation. The
byte ranges are then sorted, nearby ranges are coalesced, and only those bytes are fetched.

Spark formats and parses the headers; Python only handles compression and I/O. I/O goes through
pyarrow, so the folder must be on a filesystem that pyarrow can access. Each task attempt writes
its own files and only successful attempts are indexed, so files left by a lost executor are
never read.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.corpus import (
    limit_arrow_batch_size,
    bind_once,
    null_to_empty,
    estimate_num_tasks,
)
from ledgerflow.operators.bloom import join_sparse
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.files import Folder

TARGET_FILE_BYTES = 1024**3
# Ranges at most MAX_GAP_BYTES apart are coalesced into a single read of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * 1024**2

_BYTES_PER_TASK = 64 * 1024**2
_INDEX_ROWS_PER_BATCH = 10_000
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the format used by WARC headers and indexes."""

    def hex_to_base32(hex_str: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_str, start, 10), 16, 32)
            for start in range(1, 41, 10)
        )
        joined = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        return F.translate(
            joined,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind_once(F.sha1(payload), hex_to_base32)


class WarcArchive:
    """A folder of `.warc.gz` files and their index."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row. The folder must be empty.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of
        at least `min_revisit_bytes` are deduplicated: the row with the smallest ID (nulls last)
        becomes a response record and the rest become revisit records. Rows tied for that ID are
        all responses. A null URL is written as `about:blank`, and line breaks and spaces in a URL
        are percent-encoded; the index keeps the original URL. A naive `captured_at` is treated
        as UTC.
        """
        if self._folder.names():
            raise FileExistsError(f"{self._folder.uri} is not empty")
        records = _serialize_records(
            _deduplicate_payloads(pages, min_revisit_bytes), captured_at
        )
        write = partial(
            _write_files, folder_uri=self._folder.encoded_uri, file_bytes=file_bytes
        )
        index = limit_arrow_batch_size(records).mapInArrow(
            write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(self._folder.resolve("index"))

    def index(self) -> DataFrame:
        """Return one row per record, with its metadata, `file`, `offset` and `length`."""
        reader = self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        return reader.parquet(self._folder.resolve("index"))

    def read_records(self, index_df: DataFrame) -> DataFrame:
        """Read the records for the given index rows. Revisit records have an empty payload."""
        ranges = index_df.select("file", "offset", "length")
        num_tasks = estimate_num_tasks(
            ranges, ranges.agg(F.sum("length")).first()[0], _BYTES_PER_TASK
        )
        partitioned = ranges.repartitionByRange(num_tasks, "file", "offset")
        records = partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            partial(_read_ranges, folder_uri=self._folder.encoded_uri),
            "header string, payload binary",
        )

        def extract_header(name: str) -> Column:
            return F.nullif(
                F.regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1), F.lit("")
            )

        return records.select(
            extract_header("Page-ID").cast("bigint").alias("page_id"),
            extract_header("WARC-Target-URI").alias("url"),
            extract_header("WARC-Type").alias("record_type"),
            extract_header("WARC-Record-ID").alias("record_id"),
            extract_header("WARC-Refers-To").alias("original_record"),
            extract_header("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
            "payload",
        )

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Like `read_records`, but resolve each revisit to the payload of its original response.

        The response does not have to be in `index_df`.
        """
        is_revisit = F.col("record_type") == "revisit"
        revisits = checkpoint_reliably(
            self.read_records(index_df.where(is_revisit)).drop("payload")
        )
        original_ids = revisits.select(
            F.col("original_record").alias("record_id")
        ).distinct()
        entries = (
            self.index().join(original_ids, "record_id").dropDuplicates(["record_id"])
        )
        payloads = self.read_records(checkpoint_reliably(entries)).select(
            F.col("record_id").alias("original_record"), "payload"
        )
        # Force a sort-merge join: size estimates based on the index do not reflect payload sizes,
        # so a broadcast would be unsafe.
        resolved = revisits.join(payloads.hint("merge"), "original_record")
        return self.read_records(index_df.where(~is_revisit)).unionByName(resolved)


def coalesce_ranges(
    ranges: Iterable[dict], max_gap: int = MAX_GAP_BYTES, max_read: int = MAX_READ_BYTES
) -> Iterator[list[dict]]:
    """Group sorted (`file`, `offset`, `length`) ranges so that each group takes a single read."""
    group: list[dict] = []
    for entry in ranges:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicated payloads, the `original` page."""
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        # SHA-1 has known collisions, so compare payloads by SHA-256.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    original = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    grouped = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = grouped.agg(
        original.alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    return join_sparse(
        hashed, checkpoint_reliably(duplicates.drop("pages")), ["content"], "left"
    )


def _serialize_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Return each serialized `record` with the index columns that are known before writing."""
    captured_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = F.lit(captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(F.col("page_id"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    with_metadata = pages.withColumns(
        {
            "payload_digest": payload_digest("payload"),
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "record_id": _record_id(F.col("page_id"), F.col("url")),
            "block": F.concat(_format_header("HTTP/1.1 200 OK", http_fields), body),
        }
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original.page_id, original.url),
        "WARC-Refers-To-Target-URI": _target_uri(original.url),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original.page_id,
    }
    warc_fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "Page-ID": F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields), "block", F.lit(b"\r\n\r\n")
    )
    return with_metadata.select(
        "page_id",
        "url",
        "payload_digest",
        "record_type",
        "record_id",
        record.alias("record"),
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name = F.to_json(F.struct(page_id.alias("page"), url.alias("url"), "content"))
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    rows = _iter_rows(batches)
    for first_row in rows:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        with fs.open_output_stream(
            f"{folder}/{filename}", None, MAX_READ_BYTES
        ) as file:
            for row in chain([first_row], rows):
                length = file.write(
                    zlib.compress(row.pop("record"), _GZIP_LEVEL, _GZIP_WBITS)
                )
                entries.append(
                    row | {"file": filename, "offset": offset, "length": length}
                )
                offset += length
                if offset >= file_bytes:
                    break
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read and decompress byte ranges. A corrupt record fails its gzip checksum and the job."""
    fs, folder = FileSystem.from_uri(folder_uri)
    for group in coalesce_ranges(_iter_rows(batches)):
        start = group[0]["offset"]
        with fs.open_input_file(f"{folder}/{group[0]['file']}") as file:
            data = file.read_at(_end_offset(group[-1]) - start, start)
        members = (
            data[entry["offset"] - start : _end_offset(entry) - start]
            for entry in group
        )
        records = [
            zlib.decompress(member, _GZIP_WBITS).split(b"\r\n\r\n", 2)
            for member in members
        ]
        headers = [header.decode() for header, _, _ in records]
        payloads = [body.removesuffix(b"\r\n\r\n") for _, _, body in records]
        yield pa.record_batch({"header": headers, "payload": payloads})
