"""Readers for the five raw tables of the monthly drops.

Each raw table is one Parquet dataset ``<data_dir>/raw_<table>.parquet`` with
the exported columns plus ``drop_month``.  Readers select the schema's
columns by name (so unrelated columns are pruned at the scan) and can
restrict the months read; that filter is pushed down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import RAW_COLUMNS, RAW_TYPES, TABLES
from forecourt.session import make_room
from forecourt.sources.files import stored_bytes


@dataclass(frozen=True)
class Drop:
    """The five tables of one or more drops.

    ``scope`` names the column that isolates drops from each other: rows of
    different scope values never meet.  For the exported tables it is
    ``drop_month``; for landed CSV folders it is the folder.  ``drop_month``
    is always present because it fixes each drop's run date.
    """

    customers: DataFrame
    fuel: DataFrame
    trailers: DataFrame
    products: DataFrame
    orders: DataFrame
    scope: str = "drop_month"

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Drop":
        return replace(self, **tables)


def raw_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/raw_{table}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, table: str,
                   months: list[str] | None = None) -> DataFrame:
    """One raw table with typed columns in schema order, plus ``drop_month``."""
    path = raw_table_path(data_dir, table)
    make_room(spark, stored_bytes(spark, path))
    df = spark.read.parquet(path)
    cols = [F.col(c).cast(RAW_TYPES[table][c]).alias(c) for c in RAW_COLUMNS[table]]
    df = df.select(*cols, F.col("drop_month").cast("string").alias("drop_month"))
    if months is not None:
        df = df.filter(F.col("drop_month").isin(list(months)))
    return df


def read_drop(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> Drop:
    """All five raw tables, optionally restricted to some drop months."""
    return Drop(**{t: read_raw_table(spark, data_dir, t, months) for t in TABLES})


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing-area table: one row per landed file with its whole text."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/landing_files.parquet").select(
        "path", "modified_at", "size_bytes", "content")
