"""Column profiles of raw drops, to see a broken or unusual export before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schemas import RAW_COLUMNS, RAW_TYPES, TABLES
from forecourt.sources.tables import Drop


def _value(column: str, kind: T.DataType) -> Column:
    """A column's name, a number that orders its values (null for texts), and the value as text."""
    value = F.col(column)
    number = F.lit(None) if kind == T.StringType() else F.unix_date(value) if kind == T.DateType() else value
    return F.struct(F.lit(column).alias("column_name"), number.cast("bigint").alias("number"),
                    value.cast("string").alias("text"))


def table_profile(rows: DataFrame, table: str, scope: str = "drop_month") -> DataFrame:
    """Rows, nulls, distinct values, smallest and largest value of each column in each drop.

    The table is read once.  Equal values are counted together before the
    shuffle, and the second step sees each distinct value once.
    """
    cells = rows.select(scope, F.inline(F.array(*[_value(c, RAW_TYPES[table][c]) for c in RAW_COLUMNS[table]])))
    counts = cells.groupBy(scope, "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("text").isNotNull()
    order = F.when(known, F.struct("number", "text"))
    return counts.groupBy(F.lit(f"raw_{table}").alias("table_name"), scope, "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count("text").alias("distinct_count"),
        F.min(order)["text"].alias("min_value"), F.max(order)["text"].alias("max_value"))


def drop_profile(drop: Drop) -> DataFrame:
    """``table_profile`` of all five raw tables."""
    return reduce(DataFrame.unionByName, [table_profile(drop.table(t), t, drop.scope) for t in TABLES])


# --- DuckDB SQL stating the same result (used by the tests) -----------------

DROP_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT 'raw_{table}' AS table_name, drop_month, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({column}) AS null_count, COUNT(DISTINCT {column}) AS distinct_count,
       CAST(MIN({column}) AS VARCHAR) AS min_value, CAST(MAX({column}) AS VARCHAR) AS max_value
FROM raw_{table} GROUP BY drop_month""" for table in TABLES for column in RAW_COLUMNS[table])
