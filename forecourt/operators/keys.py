"""Surrogate keys for dimension rows.

A key is the place of a row's natural id among the ids of its drop, behind a
prefix that names the drop:

    prefix(drop) | 1 + number of smaller ids in the drop

It follows from the ids alone.  A dimension and a fact that are built apart, on
other partitions or in another session, therefore agree on every key, and a
month that is built again keeps its keys.  Keys of different drops never
collide.

Places come from one distributed sort by drop and id; a small table with the
first place of every drop in every partition makes them complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import month_ordinal
from forecourt.session import checkpoint_dir

MONTH_BITS = 48   # where the month starts; below it, a month has room for 2^48 rows
BATCH_BITS = 28   # a landed folder has its batch number here, and room for 2^28 rows


def key_prefix(scope: str) -> tuple[Column, int]:
    """The drop's part of a key, and how many rows fit behind it."""
    if scope == "drop_month":
        return F.shiftleft(month_ordinal(F.col(scope)).cast("bigint"), MONTH_BITS), 1 << MONTH_BITS
    month = F.regexp_extract(scope, r"([0-9]{4}_[0-9]{2})/batch_[0-9]+$", 1)
    batch = F.regexp_extract(scope, r"batch_([0-9]+)$", 1).cast("bigint")
    return (F.shiftleft(month_ordinal(month).cast("bigint"), MONTH_BITS)
            + F.shiftleft(batch, BATCH_BITS)), 1 << BATCH_BITS


def with_surrogate_key(df: DataFrame, key_column: str, id_column: str,
                       scope: str = "drop_month", taken: DataFrame | None = None) -> DataFrame:
    """``df`` with a positive bigint ``key_column`` that no two rows share.

    ``id_column`` is unique in each value of ``scope``; rows without an id get
    keys of their own too, which nothing refers to.  Rows that come late to a drop
    get the places after those of ``taken``, whose rows keep their keys.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(scope, id_column).withColumn("_part", F.spark_partition_id()) \
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    earlier = Window.partitionBy(scope).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and one more per drop that starts inside one, so the broadcast is bounded.
    starts = placed.groupBy("_part", scope).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")) \
        .select("_part", scope, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    prefix, room = key_prefix(scope)
    if taken is not None:  # one row per drop
        last = taken.groupBy(scope).agg(F.max(key_column).alias("_last")).select(scope, (F.col("_last") - prefix).alias("_last"))
        starts = starts.join(last, scope, "left").select(
            "_part", scope, (F.col("_shift") + F.coalesce("_last", F.lit(0))).alias("_shift"))
    place = F.col("_place") + F.col("_shift")
    full = F.raise_error(F.concat(F.lit("too many rows for the keys of "), F.col(scope)))
    return placed.join(F.broadcast(starts), ["_part", scope]) \
        .withColumn(key_column, prefix + F.when(place < room, place).otherwise(full.cast("bigint"))) \
        .select(key_column, *df.columns)
