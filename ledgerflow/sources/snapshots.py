"""Versioned snapshots of job output, committed atomically so readers never see partial results.

    <root>/v000002-<token>/<table>/    regular Spark output
    <root>/_snapshots/000002.json      manifest listing each table's directories in version 2

A snapshot is committed by writing its JSON manifest, which happens last. A failed or killed job
therefore leaves the previous snapshot current. A rerun supersedes earlier output with a new
version: nothing is overwritten or deleted, and older versions stay readable. Use one writer per
store.

Keyed tables also store a hash bucket of the key and are sorted by it. Lookups filter on that
column, so Parquet reads only the pages that contain the requested buckets.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.bloom import join_few
from ledgerflow.sources.files import Folder

# Options that make the text formats round-trip losslessly.
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _MICROSECONDS,
    "csv": {
        **_MICROSECONDS,
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# CSV stores null as an empty field and '' in quotes. Spark reads both as null unless nullValue is
# set to a sentinel.
_READ_OPTIONS = FORMAT_OPTIONS | {"csv": {**FORMAT_OPTIONS["csv"], "nullValue": "\0"}}

# At this many appended or upserted directories, compact the newest to bound read amplification.
MAX_CHANGE_SETS = 16

_BUCKETS = 2**16
_ROWS_PER_PAGE = 1000
# A longer IN list of buckets would prune too little data to justify its planning cost.
_MOST_LISTED_BUCKETS = 2048

_DRAFT_FOLDER = re.compile(r"v([0-9]+)-[0-9a-f]+")


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: base `parts`, plus `changes` that upsert rows by `key`."""

    schema: dict
    parts: list[str]
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    is_clustered: bool = False


@dataclass
class Snapshot:
    """The tables of one version. `progress` holds the checkpoint state of resumable jobs."""

    store: "Store"
    version: int
    tables: dict[str, TableFiles]
    progress: dict

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, merging change sets on read."""
        files = self._files(name)
        base_df = self._load(files, files.parts)
        if not files.changes:
            return base_df
        changes_df = _union_layers_with_age(
            [self._load(files, [path]) for path in files.changes]
        )
        unchanged_df = join_few(
            base_df, changes_df.select(*files.key), files.key, "left_anti"
        )
        return unchanged_df.unionByName(_keep_latest_by_key(changes_df, files.key))

    def look_up(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized `keys`. Only clustered data can be pruned."""
        files = self._files(name)
        files = replace(files, key=files.key or keys.columns)
        buckets = keys.select(_bucket(files)).distinct().take(_MOST_LISTED_BUCKETS + 1)
        predicate = "true"
        if len(buckets) <= _MOST_LISTED_BUCKETS:
            in_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
            predicate = f"_bucket IN ({in_list}) OR _bucket IS NULL"
        layers = [files.parts, *([path] for path in files.changes)]
        versions_df = _union_layers_with_age(
            [self._load(files, paths, predicate) for paths in layers]
        )
        return _keep_latest_by_key(
            join_few(versions_df, keys, files.key, "left_semi"), files.key
        )

    def _files(self, name: str) -> TableFiles:
        if name not in self.tables:
            raise LookupError(
                f"no table '{name}' in version {self.version} of {self.store.root}"
            )
        return self.tables[name]

    def _load(
        self, files: TableFiles, paths: list[str], bucket_filter: str | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(files.schema)
        df = self.store.spark.read.load(
            [self.store.folder.resolve(path) for path in paths],
            format=files.file_format,
            schema=schema.add("_bucket", "integer") if bucket_filter else schema,
            **_READ_OPTIONS[files.file_format],
        )
        return df.filter(bucket_filter).drop("_bucket") if bucket_filter else df


@dataclass
class SnapshotTransaction(Snapshot):
    """The next snapshot before it is committed. Unmodified tables are carried over.

    Each table can be written once per transaction. Methods that write rows return those rows read
    back from their files, so downstream steps do not recompute them.
    """

    token: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or replace the table with `rows`."""
        files = TableFiles(rows.schema.jsonValue(), [], file_format)
        self.tables[name] = replace(files, parts=[self._save(name, rows, files)])
        return self.read(name)

    def hide_column(self, name: str, column: str) -> None:
        """Drop a writer-only column from a Parquet table's schema. The data files keep it."""
        schema = self.read(name).drop(column).schema
        self.tables[name] = replace(self.tables[name], schema=schema.jsonValue())

    def adopt(self, name: str, path: str, schema: str) -> None:
        """Register an existing Parquet dataset as the whole table, without copying it."""
        location = Folder(self.store.spark, path).uri
        self.tables[name] = TableFiles(
            StructType.fromDDL(schema).jsonValue(), [location]
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows that are new to the table, without rewriting the whole table."""
        if name not in self.tables:
            return self.write(name, rows)
        files = self._files_for(name, rows)
        if len(files.parts) >= MAX_CHANGE_SETS:
            merge_start = self._first_to_merge([[path] for path in files.parts])
            merged_df = self._load(files, files.parts[merge_start:])
            path = self._save(f"{name}.merged", merged_df, files, gather=True)
            files = replace(files, parts=[*files.parts[:merge_start], path])
        path = self._save(name, rows, files)
        self.tables[name] = replace(files, parts=[*files.parts, path])
        return self._load(files, [path])

    def upsert(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Upsert `rows` by `key`, which must be unique within them. Key matching is null-safe."""
        if name not in self.tables:
            files = TableFiles(rows.schema.jsonValue(), [], key=key, is_clustered=True)
            self.tables[name] = replace(
                files, parts=[self._save(name, rows, files, gather=True)]
            )
            return self.read(name)
        if len(self._files_for(name, rows).changes) >= MAX_CHANGE_SETS:
            self._merge_changes(name)
        files = replace(self.tables[name], key=key)
        path = self._save(name, rows, files)
        self.tables[name] = replace(files, changes=[*files.changes, path])
        return self._load(files, [path])

    def cluster(self, name: str, key: list[str]) -> None:
        """Cluster a table by the hash bucket of `key` for fast lookups, if not yet clustered."""
        if not self._files(name).is_clustered:
            self.rewrite(name, key)

    def rewrite(self, name: str, key: list[str]) -> None:
        """Rewrite the table into a single directory, clustered by `key` if it is non-empty."""
        files = replace(self._files(name), key=key, changes=[], is_clustered=bool(key))
        path = self._save(f"{name}.whole", self.read(name), files, gather=True)
        self.tables[name] = replace(files, parts=[path])

    def _merge_changes(self, name: str) -> None:
        files = self.tables[name]
        merge_start = (
            self._first_to_merge([files.parts, *([path] for path in files.changes)]) - 1
        )
        if merge_start < 0:
            self.rewrite(name, files.key)
            return
        changes_df = _union_layers_with_age(
            [self._load(files, [path]) for path in files.changes[merge_start:]]
        )
        path = self._save(
            f"{name}.merged",
            _keep_latest_by_key(changes_df, files.key),
            files,
            gather=True,
        )
        self.tables[name] = replace(files, changes=[*files.changes[:merge_start], path])

    def _first_to_merge(self, layers: list[list[str]]) -> int:
        """Return the index of the oldest layer to include in a size-tiered compaction.

        The merge extends back from the newest layers until it reaches one that is over twice their
        combined size. Rows are thus rewritten only into much larger layers, which limits write
        amplification.
        """
        sizes = [sum(map(self.store.folder.size_of, paths)) for paths in layers]
        merge_start = max(len(sizes) - 2, 0)
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        return merge_start

    def _files_for(self, name: str, rows: DataFrame) -> TableFiles:
        """Validate the schema of `rows` against the table and return the table's files.

        Without this check, a missing column would silently read as null.
        """
        files = self.tables[name]
        table_schema = StructType.fromJson(files.schema)
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in table_schema
        }:
            raise ValueError(
                f"rows for '{name}' must have the columns {table_schema.simpleString()}"
            )
        return files

    def _save(
        self, name: str, rows: DataFrame, files: TableFiles, gather: bool = False
    ) -> str:
        """Write a data directory. With `gather`, repartition so each bucket is in one file."""
        if files.file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"the file format must be one of {', '.join(FORMAT_OPTIONS)}"
            )
        options = FORMAT_OPTIONS[files.file_format]
        if files.key and files.file_format == "parquet":
            rows = rows.withColumn("_bucket", _bucket(files))
            rows = (
                rows.repartition("_bucket") if gather else rows
            ).sortWithinPartitions("_bucket")
            options = options | {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        path = f"v{self.version:06d}-{self.token}/{name}"
        rows.write.save(self.store.folder.resolve(path), files.file_format, **options)
        return path


class Store:
    """A store of versioned snapshots under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.uri
        self._index = Folder(spark, self.folder.resolve("_snapshots"))
        self._last_seen = max(self.versions(), default=0)

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        manifest_names = (
            name for name in self._index.names() if name.endswith(".json")
        )
        return sorted(int(name.removesuffix(".json")) for name in manifest_names)

    def at(self, version: int) -> Snapshot:
        """Return the snapshot of a committed version. Version 0 is the empty store."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._index.read_text(_manifest_filename(version)))
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["progress"])

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        while self._index.has(_manifest_filename(self._last_seen + 1)):
            self._last_seen += 1
        return self.at(self._last_seen)

    @contextmanager
    def commit(self) -> Iterator[SnapshotTransaction]:
        """Open a transaction for the next snapshot, committing it only if the block succeeds."""
        base = self.latest()
        transaction = SnapshotTransaction(
            self, base.version + 1, base.tables, base.progress
        )
        yield transaction
        tables = {name: asdict(files) for name, files in transaction.tables.items()}
        manifest_json = json.dumps({"tables": tables, "progress": transaction.progress})
        self._index.publish_text(_manifest_filename(transaction.version), manifest_json)

    def compact(self, name: str) -> Snapshot:
        """Compact a table built by appends and upserts into one directory with the same rows."""
        with self.commit() as transaction:
            transaction.rewrite(
                name, transaction.tables[name].key if name in transaction.tables else []
            )
        return transaction

    def unneeded_folders(self, keep: int) -> list[str]:
        """List data directories not referenced by the last `keep` snapshots, for a retention job.

        A directory that a running job may still be writing is never listed.
        """
        if keep < 1:
            raise ValueError("the current snapshot must be kept")
        retained_versions = self.versions()[-keep:]
        tables = [
            files
            for version in retained_versions
            for files in self.at(version).tables.values()
        ]
        referenced_dirs = {
            path.split("/")[0]
            for files in tables
            for path in files.parts + files.changes
        }
        dir_matches = filter(None, map(_DRAFT_FOLDER.fullmatch, self.folder.names()))
        candidate_dirs = {
            match[0]
            for match in dir_matches
            if int(match[1]) <= max(retained_versions, default=0)
        }
        return [
            self.folder.resolve(name)
            for name in sorted(candidate_dirs - referenced_dirs)
        ]


def _bucket(files: TableFiles) -> Column:
    schema = StructType.fromJson(files.schema)
    key_cols = (F.col(name).cast(schema[name].dataType) for name in files.key)
    return F.pmod(F.xxhash64(*key_cols), F.lit(_BUCKETS)).cast("int")


def _union_layers_with_age(layers: list[DataFrame]) -> DataFrame:
    """Union `layers`, given oldest first, adding an `_age` column that is 0 for the newest."""
    layers_with_age = (
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(reversed(layers))
    )
    return reduce(DataFrame.unionByName, layers_with_age)


def _keep_latest_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    recency_rank = F.row_number().over(Window.partitionBy(*key).orderBy("_age"))
    return df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")


def _manifest_filename(version: int) -> str:
    return f"{version:06d}.json"
