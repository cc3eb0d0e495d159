"""Hadoop ``FileSystem`` helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hadoop's tools add this suffix to a file while it is being copied.
IN_PROGRESS_SUFFIX = "._COPYING_"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. File system errors propagate to the caller."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_matching_files(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether ``path`` exists and has a direct child matching the glob ``pattern``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.exists(hadoop_path) and bool(fs.listStatus(hadoop_path, glob_filter))


def find_hidden_paths(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the non-empty files and directories at or below ``path`` that Spark's readers skip."""
    fs, glob_path = resolve_hadoop_path(spark, path)
    statuses = list(fs.globStatus(glob_path) or [])
    # Glob one directory level at a time, so ordinary files are never fetched into Python.
    while fs.globStatus(glob_path.suffix("/*")):
        for pattern in ("/[_.]*", f"/[^_.]*{IN_PROGRESS_SUFFIX}"):
            statuses += fs.globStatus(glob_path.suffix(pattern))
        glob_path = glob_path.suffix("/[^_.]*")
    for hadoop_path in (status.getPath() for status in statuses):
        name = hadoop_path.getName()
        is_hidden = name.startswith(".") or name.startswith("_") and "=" not in name
        if (is_hidden or name.endswith(IN_PROGRESS_SUFFIX)) and not name.endswith(
            ".crc"
        ):
            if fs.getContentSummary(hadoop_path).getLength():
                yield hadoop_path.toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Could not rename {source} to {target}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, since the output could overwrite the input."""
    paths = [
        resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (source, target)
    ]
    shorter_path, longer_path = sorted(paths, key=len)
    if longer_path.startswith(shorter_path):
        raise ValueError(f"The output {target} must be apart from the input {source}")
