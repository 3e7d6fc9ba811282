"""Lookup joins of order lines to their parent tables.

Orders are the large table; parents (customers, fuel, trailers, products)
are looked up by ``(scope, id)``.  Two properties of the data shape the
join:

* Many order lines carry a NULL parent id (most lines have no trailer, a
  third have no product).  A left join hash-partitions NULL keys together,
  so every NULL-keyed line would land in one task.  ``lookup`` adds a
  spread column to the join key: 0 for a real id, and for a NULL id a
  hash of the line.  NULL never equals anything, so
  results are unchanged while those lines spread over all partitions.
* One customer per month (the fleet account) holds about a tenth of all
  lines.  Parents are unique per key, so the hot key is a many-to-one
  lookup; adaptive execution splits the oversized partition of the order
  side (``spark.sql.adaptive.skewJoin.enabled``).

A parent id that occurs twice in one scope would silently multiply order
lines, so such an id fails the job with a clear error instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.session import checkpoint_dir


def null_spread(key: Column, *salt: Column) -> Column:
    """0 for a non-NULL key; a 64-bit hash of ``salt`` for a NULL key."""
    return F.when(key.isNull(), F.xxhash64(*salt)).otherwise(F.lit(0).cast("bigint"))


def unique_parent(parent: DataFrame, scope: str, key: str, columns: list[str],
                  what: str) -> DataFrame:
    """``parent`` restricted to (scope, key, columns); a repeated key fails the job.

    Repeats are found by counting keys alone (a hash aggregate over two
    columns), reduced to at most one offending key per scope, and joined
    back onto the parent rows as a broadcast of that small table; the
    parent rows themselves are not regrouped.
    """
    repeated = parent.groupBy(scope, key).agg(F.count(F.lit(1)).alias("_copies")) \
        .filter(F.col("_copies") > 1) \
        .groupBy(scope).agg(F.min(key).alias("_repeated"))
    # At most one row per scope (month), so the broadcast is bounded.
    checked = parent.select(scope, key, *columns).join(F.broadcast(repeated), scope, "left")
    guarded = F.when(F.col("_repeated").isNotNull(),
                     F.raise_error(F.concat(F.lit(f"duplicate {what} id "),
                                            F.col("_repeated").cast("string"),
                                            F.lit(" in "), F.col(scope).cast("string")))
                     ).otherwise(F.col(key))
    return checked.select(F.col(scope), guarded.cast("bigint").alias(key), *columns)


def lookup(left: DataFrame, parent: DataFrame, scope: str, left_key: str,
           parent_key: str, columns: list[str], matched: str, what: str,
           salt: list[str], broadcast_parent: bool = False) -> DataFrame:
    """Left-join ``columns`` of ``parent`` to ``left`` on (scope, id).

    Adds the boolean ``matched`` (false when the id is NULL or unknown).
    ``broadcast_parent`` is only for parents with a size bound that does not
    grow with the data (such as the fixed product catalogue per month).
    """
    p = unique_parent(parent, scope, parent_key, columns, what)
    p = p.select(F.col(scope).alias("_p_scope"), F.col(parent_key).alias("_p_key"),
                 null_spread(F.col(parent_key), F.col(scope)).alias("_p_spread"), F.lit(True).alias(matched), *columns)
    if broadcast_parent:
        p = F.broadcast(p)
        joined = left.join(p, (left[scope] == p["_p_scope"]) & (left[left_key] == p["_p_key"]),
                           "left")
    else:
        spread = null_spread(F.col(left_key), *[F.col(c) for c in salt])
        left = left.withColumn("_spread", spread)
        joined = left.join(p, (left[scope] == p["_p_scope"]) & (left[left_key] == p["_p_key"])
                           & (left["_spread"] == p["_p_spread"]), "left")
    out = joined.drop("_p_scope", "_p_key", "_p_spread", "_spread")
    return out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))


def lookup_named(left: DataFrame, parent: DataFrame, scope: str, key: str, columns: list[str],
                 matched: str, what: str, salt: list[str]) -> DataFrame:
    """``lookup`` for a parent that few lines name: only these are shuffled.

    The others pass by with nulls.  ``left`` is read twice, so this comes first,
    right behind the scan.
    """
    found = lookup(left.filter(F.col(key).isNotNull()), parent, scope, key, key, columns, matched, what, salt)
    types = parent.schema
    rest = left.filter(F.col(key).isNull()).select(
        "*", F.lit(False).alias(matched), *[F.lit(None).cast(types[c].dataType).alias(c) for c in columns])
    return found.unionByName(rest)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` written once, and marked for broadcast if it has at most ``rows`` rows."""
    checkpoint_dir(df.sparkSession)
    written = df.checkpoint()
    return F.broadcast(written) if written.count() <= rows else written


def scopes_present(df: DataFrame, scope: str, flag: str) -> DataFrame:
    """Distinct scope values of ``df`` with a true ``flag`` column.

    One row per drop (month), so its size is bounded by the number of drops,
    not by the data volume.
    """
    return df.select(scope).distinct().withColumn(flag, F.lit(True))


def attach_scope_flag(left: DataFrame, present: DataFrame, scope: str, flag: str) -> DataFrame:
    """Left-join a per-scope flag (false where the scope is absent)."""
    joined = left.join(F.broadcast(present), scope, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
