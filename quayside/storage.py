"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and host, so that it resolves identically on every node."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def strip_scheme_and_host(uri: str) -> str:
    """Return a qualified path without its scheme and host."""
    return _URI.fullmatch(uri)["path"]


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_disjoint_paths(spark: SparkSession, path_a: str, path_b: str) -> None:
    """Raise if either path contains the other, as writes could overwrite or pollute its data."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (path_a, path_b)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"{path_a} and {path_b} must not contain each other")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def resolve_arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path.

    Unlike their Hadoop equivalents, these can be serialized and sent to executors.
    """
    scheme, host, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


class StagingFolder:
    """A new directory owned by this run. It is the only thing the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self._filesystem, self._hadoop_path = _get_hadoop_fs_and_path(spark, path)
        if self._filesystem.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._hadoop_path)
        self.path = path

    def discard(self) -> None:
        self._filesystem.delete(self._hadoop_path, True)
