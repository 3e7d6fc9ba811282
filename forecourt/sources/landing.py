"""The landing area: CSV files as they arrived, stored one row per file.

``landing_files`` holds ``path`` (``landing/YYYY_MM/batch_NNNNNN/<name>``),
``modified_at``, ``size_bytes`` and the whole UTF-8 ``content``;
``read_folder`` gives the same columns for files on disk.  Parsing happens in
two steps:

1. ``split_records`` cuts each file into RFC 4180 records with Python's
   ``csv`` module inside ``mapInPandas`` (quoted commas, doubled quotes,
   quoted line breaks, LF or CRLF).  This is the only Python step; it sees
   one file at a time and emits one row per record, so files of any number
   are spread over the cluster like any other rows.
2. ``typed_records`` binds fields to the schema *by header name* and types
   them with built-in expressions: ids must be optionally signed ASCII
   digits (with optional surrounding spaces) that fit 64 bits, dates must be
   real ``yyyy-MM-dd`` days, text is kept as is.  An empty field is NULL.  A
   record with any non-empty value that is invalid for its column is
   rejected as a whole.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schemas import RAW_COLUMNS, RAW_TYPES, TABLES
from forecourt.sources.files import empty_files

KNOWN_FILES = {f"{table}.csv": table for table in TABLES}

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("record_number", T.LongType(), False),
    T.StructField("header", T.ArrayType(T.StringType()), True),
    T.StructField("fields", T.ArrayType(T.StringType()), True),
    T.StructField("raw", T.StringType(), True),
])

RECORDS_AT_ONCE = 5_000  # parsed records that a task holds, however many files it reads

ID_TEXT = r"\A *[+-]?[0-9]+ *\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def file_name(path: Column) -> Column:
    """Base name of a landed file."""
    return F.element_at(F.split(path, "/"), -1)


def batch_folder(path: Column) -> Column:
    """The batch folder of a landed file, ``landing/YYYY_MM/batch_NNNNNN``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def path_month(path: Column) -> Column:
    """The ``YYYY_MM`` label in a landed path."""
    return F.regexp_extract(path, r"^landing/([0-9]{4}_[0-9]{2})/", 1)


def previous_month_label(as_of: dt.date | str) -> str:
    """``YYYY_MM`` of the calendar month before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first = as_of.replace(day=1)
    prev = first - dt.timedelta(days=1)
    return f"{prev.year:04d}_{prev.month:02d}"


def month_scan(files: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Files landed under the folder of the month before ``as_of``.

    Fails when that month has no folder.  The check reads one row at most.
    """
    label = previous_month_label(as_of)
    prefix = f"landing/{label}/"
    scanned = files.filter(F.col("path").startswith(prefix))
    if not scanned.select("path").limit(1).collect():
        raise FileNotFoundError(f"no landed folder for month {label}")
    return scanned


def _records(content: str) -> Iterator[tuple[list[str], str]]:
    """Each record of a file with the text it was parsed from, without its line end."""
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(content, newline=""):
            taken.append(line)
            yield line

    for record in csv.reader(lines()):
        text = "".join(taken)
        taken.clear()
        if record:
            yield record, text.removesuffix("\n").removesuffix("\r")


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            records = _records(content or "")
            header, _ = next(records, (None, None))
            for number, (fields, raw) in enumerate(records, 1):
                rows.append((path, number, header, fields, raw))
                if len(rows) == RECORDS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=RECORD_SCHEMA.names)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=RECORD_SCHEMA.names)


def split_records(files: DataFrame) -> DataFrame:
    """One row per data record of each file (header excluded, numbered from 1).

    Blank lines are not records.  Every data row repeats its file's header
    so binding by name needs no join.
    """
    return files.select("path", "content").mapInPandas(_split, RECORD_SCHEMA)


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name))
    value = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
    return F.when(value != F.lit(""), value)


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, valid flag) of one field's text."""
    if isinstance(data_type, T.LongType):
        value = F.trim(text).try_cast("bigint")
        ok = text.isNull() | (text.rlike(ID_TEXT) & value.isNotNull())
        return value, ok
    if isinstance(data_type, T.DateType):
        value = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        return value, text.isNull() | value.isNotNull()
    return text, F.lit(True)


def typed_records(records: DataFrame, table: str) -> DataFrame:
    """Records of one table bound by header name and typed, with a validity flag."""
    typed = {name: _typed(_field(name), RAW_TYPES[table][name]) for name in RAW_COLUMNS[table]}
    return records.select("path", "record_number", "raw",
                          *[value.alias(name) for name, (value, _) in typed.items()],
                          _is_valid(table).alias("_valid"))


def _is_valid(table: str) -> Column:
    """True for a record without a value that its column in ``table`` can't hold."""
    checks = [_typed(_field(name), RAW_TYPES[table][name])[1] for name in RAW_COLUMNS[table]]
    return reduce(and_, checks, F.col("fields").isNotNull())


def known_files(files: DataFrame) -> DataFrame:
    """The files whose name is that of a table."""
    return files.filter(file_name(F.col("path")).isin(list(KNOWN_FILES)))


def accepted_rows(records: DataFrame, table: str) -> DataFrame:
    """Valid, typed rows of ``<table>.csv`` with their ``source_path``."""
    own = records.filter(file_name(F.col("path")) == F.lit(f"{table}.csv"))
    return typed_records(own, table).filter("_valid").select(
        F.col("path").alias("source_path"), *RAW_COLUMNS[table])


def judged_records(records: DataFrame) -> DataFrame:
    """Records of all known files with their table and a validity flag, in one pass."""
    table = F.regexp_replace(file_name(F.col("path")), r"\.csv$", "")
    valid = F.coalesce(*[F.when(F.col("table_name") == F.lit(t), _is_valid(t)) for t in TABLES])
    return records.withColumn("table_name", table).withColumn("_valid", valid)


def csv_ingest(files: DataFrame, table: str = "orders") -> DataFrame:
    """Accepted, typed records of every ``<table>.csv`` with their file path."""
    own = files.filter(file_name(F.col("path")) == F.lit(f"{table}.csv"))
    return accepted_rows(split_records(own), table)


def source_lineage(files: DataFrame) -> DataFrame:
    """Accepted customer records with the base name and full path of their file."""
    accepted = csv_ingest(files, "customers")
    return accepted.select(*RAW_COLUMNS["customers"],
                           file_name(F.col("source_path")).alias("source_file"),
                           "source_path")


def ingest_report(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per landed file: status, record counts and the numbers of rejected records.

    ``records`` are those of ``split_records`` over the known files, if they
    are at hand.
    """
    records = split_records(known_files(files)) if records is None else records
    counts = judged_records(records).groupBy("path").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("_valid").alias("loaded"),
        F.sort_array(F.collect_list(F.when(~F.col("_valid"), F.col("record_number")))).alias("numbers"))
    # Judged before the join, so that no file content is shuffled.
    kind = (F.when(~file_name(F.col("path")).isin(list(KNOWN_FILES)), F.lit("unknown"))
            .when((F.col("size_bytes") == 0) | (F.col("content") == ""), F.lit("empty")))
    total, loaded = (F.coalesce(F.col(c), F.lit(0)) for c in ("total", "loaded"))
    return files.select("path", kind.alias("kind")).join(counts, "path", "left").select(
        "path",
        F.coalesce("kind", F.when(total == 0, F.lit("header_only")).otherwise(F.lit("loaded"))).alias("status"),
        total.alias("total_records"), loaded.alias("loaded_records"),
        (total - loaded).alias("rejected_records"),
        F.coalesce("numbers", F.array().cast("array<bigint>")).alias("rejected_record_numbers"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records with their file, number, original text and table."""
    return judged_records(records).filter(~F.col("_valid")).select(
        F.col("path").alias("source_path"), "record_number", "raw", "table_name")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files under ``folder``, a landing area with ``YYYY_MM/batch_NNNNNN/<name>`` below it.

    Paths are given as ``landing/YYYY_MM/...``, whatever the folder is called.
    A file that isn't valid UTF-8 has the replacement character where it is broken.
    Spark's reader leaves out files of zero bytes, so these are listed apart.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    some = found.select("path", "modificationTime", "length",
                        F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    none = spark.createDataFrame([(path, at, 0, "") for path, at in empty_files(spark, f"{folder.rstrip('/')}/*/*/*")],
                                 some.schema)
    inner = F.regexp_extract("path", r"([0-9]{4}_[0-9]{2}/[^/]+/[^/]+)$", 1)
    return some.union(none).filter(inner != "").select(
        F.concat(F.lit("landing/"), inner).alias("path"),
        F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"), "content")
