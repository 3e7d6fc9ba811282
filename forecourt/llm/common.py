"""Helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import checkpoint_dir

# Runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps reread them.

    Lost executors cost no recomputation beyond that copy, and values that
    depend on the order of rows stay the same for every reader.  The shuffle
    files behind the copy are removed at once, as nothing reads them again.
    """
    conf = df.sparkSession.conf
    checkpoint_dir(df.sparkSession)
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.unset(CLEAN_UP) if before is None else conf.set(CLEAN_UP, before)


def small_enough(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A settled table marked for broadcast if it has at most ``rows`` rows; others are joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def word_count(text: str = "text"):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has columns ``a`` and ``b``.  Returns ``node``, ``component``, one
    row per node of a link.  Each round, every node takes the smallest label
    among its neighbours, then the label of that label, so that long chains
    shorten fast.  All steps are joins and minimum aggregates.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                     .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        moved = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        ends = labels.select(F.col("node").alias("via"), F.col("component").alias("end"))
        moved = settled(moved.join(ends, "via").select(
            "node", "old", F.least("via", "end").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
