"""Versioned storage in which each run supersedes the previous one without deleting data.

Every write goes to a new version directory under its path, and readers use the latest committed
version. As a result, a failed run leaves the previous output intact, a job can read the table it
is about to replace, and a mistyped path cannot cause data loss. Cleanup of old versions is left
to the file system's retention policy.
"""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory, such as a saved model, to an unused path."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI for non-Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the ``<prefix><number>`` directories under a path, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}[0-9]*")
    suffixes = (
        status.getPath().getName().removeprefix(prefix)
        for status in fs.listStatus(hadoop_path, glob_filter)
    )
    return sorted(int(suffix) for suffix in suffixes if re.fullmatch("[0-9]+", suffix))


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version directory not used by any run, committed or not.

    Also enables ``_SUCCESS`` markers on the session, since readers use them to detect committed versions.
    """
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return _version_path(path, max(list_dir_numbers(spark, path, "v"), default=0) + 1)


def current_version_path(
    spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> str | None:
    """Return the latest committed version directory, ``path`` itself if unversioned, or None if there is neither."""
    versions = list_dir_numbers(spark, path, "v")
    if not versions:
        return path if exists(spark, path) else None
    version_dirs_desc = (_version_path(path, version) for version in reversed(versions))
    return next(
        (
            version_dir
            for version_dir in version_dirs_desc
            if exists(spark, f"{version_dir}/{marker}")
        ),
        None,
    )


def require_version_path(
    spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> str:
    version_dir = current_version_path(spark, path, marker)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been completely written to {path}.")
    return version_dir


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint from the current version's path, modification time and size."""
    version_dir = require_version_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, version_dir)
    return f"{version_dir} {fs.getFileStatus(hadoop_path).getModificationTime()} {size_in_bytes(spark, version_dir)}"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, for uniform access to HDFS, object stores and local disks."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:06d}"
