"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores a new file whose modification time is more than a week old.
_MAX_FILE_AGE = "365000d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that reads each new file exactly once, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Folder:
    """A Hadoop FileSystem wrapper for one directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()
        self.encoded_uri: str = self._path.toUri().toASCIIString()

    def resolve(self, path: str) -> str:
        """Return the full URI of `path`, resolving a relative path against this directory."""
        return self._child(path).toString()

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def relative_paths(self, uris: Iterable[str]) -> list[str]:
        """Convert percent-encoded URIs under this directory to decoded relative paths."""
        prefix = self._path.toUri().getPath().rstrip("/") + "/"
        return [unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris]

    def hidden_files(self) -> list[str]:
        """List the relative paths Spark skips because a component starts with `_` or `.`."""
        return self.relative_paths(set(self._hidden_uris()))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        path = self._child(name)
        return (
            path.getFileSystem(self._fs.getConf()).getContentSummary(path).getLength()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._child(name)
        temp_path = self._child(f"_{uuid.uuid4().hex}.partial")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(
                f"another writer has already created {target.toString()}"
            )

    def _hidden_uris(self) -> Iterator[str]:
        """Yield hidden file URIs, globbing level by level so that other names stay in the JVM."""
        glob_prefix = ""
        while len(self._fs.globStatus(self._child(f"{glob_prefix}*"))):
            for entry in self._fs.globStatus(self._child(f"{glob_prefix}[_.]*")):
                files = self._fs.listFiles(entry.getPath(), True)
                while files.hasNext():
                    yield files.next().getPath().toUri().toString()
            glob_prefix += "*/"

    def _child(self, path: str):
        return self._hadoop_path(self._path, path)
