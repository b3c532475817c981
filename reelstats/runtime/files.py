"""File system helpers that use the Hadoop API so they work with any storage backend."""

import hashlib
import posixpath
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(directory, *parts)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(posixpath.basename(path) for path in joined.split("\0") if path)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return a 64-bit hash of the path, size and mtime of each file or directory entry."""
    entries = []
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        entries += [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in fs.listStatus(hadoop_path)
        ]
    digest = hashlib.blake2b(repr(sorted(entries)).encode(), digest_size=8)
    return int(digest.hexdigest(), 16)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
