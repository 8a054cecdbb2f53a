"""File-system helpers over Hadoop's FileSystem API, so they work on HDFS, S3 and local disk
alike. Only metadata passes through the driver here, never table data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def glob_status(spark: SparkSession, pattern: str) -> list[tuple[str, datetime, int]]:
    """(path, modification time in UTC, length) for every file matching ``pattern``.

    Unlike Spark's file sources, this lists zero-byte files too.
    """
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    out = []
    for st in statuses:
        if st.isFile():
            when = datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc)
            out.append((st.getPath().toString(), when, int(st.getLen())))
    return out


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs_and_path(spark, source)
    jvm = spark.sparkContext._jvm
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as listings report it."""
    fs_, hpath = _fs_and_path(spark, path)
    return fs_.makeQualified(hpath).toString().rstrip("/")
