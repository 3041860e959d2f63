"""Utilities for listing and renaming files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()


class StorageEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    n_bytes: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[1]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism for readers opened in this block to avoid one task per directory."""
    with _LISTING_LOCK:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_parallelism), 4 * spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._gateway = spark.sparkContext._gateway
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[StorageEntry]:
        """Return the files and directories matching a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [
            StorageEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            for status in statuses
        ]

    def paths(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, fetched from the JVM in a single batch."""
        statuses = self._files.globStatus(self._path(pattern))
        jvm = self._gateway.jvm
        if not statuses:
            return []
        # Py4J cannot pass a Path[] where an Object[] is expected.
        object_array = self._gateway.new_array(jvm.Object, len(statuses))
        path_array = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        jvm.System.arraycopy(path_array, 0, object_array, 0, len(statuses))
        return jvm.org.apache.commons.lang3.StringUtils.join(object_array, "\0").split(
            "\0"
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. The destination must not already exist."""
        if path.startswith("file:/") and new_path.startswith("file:/"):
            _rename_mounted_file(
                Path(path.removeprefix("file:")), Path(new_path.removeprefix("file:"))
            )
        elif not self._files.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")


def _rename_mounted_file(path: Path, new_path: Path) -> None:
    """Rename a local file and its Hadoop checksum file without the overhead of JVM calls."""
    if new_path.exists():
        raise OSError(f"Could not rename {path} to {new_path}")
    path.rename(new_path)
    with suppress(FileNotFoundError):
        path.with_name(f".{path.name}.crc").rename(
            new_path.with_name(f".{new_path.name}.crc")
        )
