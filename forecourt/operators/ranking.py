"""Top-k with ties in one pass over the input.

A ranking window followed by a filter on the rank is evaluated as a limit
within each partition first (``WindowGroupLimit``), so only rows that can
still be among the first ``k`` move to the task of their group.  Every tie is
kept and rows without a value are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top(df: DataFrame, groups: list[str], value: str, k: int, rank: Column,
         rank_column: str) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return df.filter(F.col(value).isNotNull()).withColumn(rank_column, rank.over(w)) \
        .filter(F.col(rank_column) <= k) \
        .withColumn(rank_column, F.col(rank_column).cast("bigint"))


def top_dense_ranked(df: DataFrame, groups: list[str], value: str, k: int,
                     rank_column: str = "rnk") -> DataFrame:
    """Rows of ``df`` whose ``value`` has dense rank <= k (highest first) in its group."""
    return _top(df, groups, value, k, F.dense_rank(), rank_column)


def top_ranked(df: DataFrame, groups: list[str], value: str, k: int,
               rank_column: str = "rnk") -> DataFrame:
    """Rows of ``df`` whose ``value`` has rank <= k (highest first, gaps after ties)."""
    return _top(df, groups, value, k, F.rank(), rank_column)
