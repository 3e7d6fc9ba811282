"""Files shared by the jobs: headed CSV, small text files and folder listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# A header line, quotes escaped by doubling, spaces and line breaks kept.  NULL
# is written as nothing and empty text as two quotes, so both come back as they were.
CSV_OPTIONS = {"header": "true", "escape": '"', "emptyValue": '""', "nullValue": "", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark's reader takes any value equal to ``nullValue`` for NULL, empty text too unless another
# value stands for NULL.  Only a text of one NUL character alone reads as NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\0", "enforceSchema": "false"}


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV (an empty frame gives a header-only file)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right below ``path``; none if it doesn't exist."""
    files, where = _file_system(spark, path)
    return [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Size of all files below the paths that match a pattern."""
    files, where = _file_system(spark, pattern)
    return sum(files.getContentSummary(s.getPath()).getLength() for s in files.globStatus(where) or [])


def empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, dt.datetime]]:
    """Path and time of the zero-byte files that match a path pattern."""
    files, where = _file_system(spark, pattern)
    return [(s.getPath().toString(), dt.datetime.fromtimestamp(s.getModificationTime() / 1000))
            for s in files.globStatus(where) or [] if s.getLen() == 0 and s.isFile()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all, and never replaces another."""
    files, where = _file_system(spark, path)
    _, draft = _file_system(spark, f"{path}.draft")
    out = files.create(draft, True)
    out.write(text.encode("utf-8"))
    out.close()
    if files.exists(where) or not files.rename(draft, where):
        raise FileExistsError(f"{path} was written by another run")
