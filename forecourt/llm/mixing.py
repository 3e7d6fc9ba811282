"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are put in random order by
a hash of their key, and the mix takes them from the front until the budget is
used up, starting over for another epoch when the source is smaller than its
budget.  Everything is DataFrame code: the order is cut into ranges of the
hash, so that prefix sums need only a sum per range and a sum inside each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import settled, word_count

MAX_EPOCHS = 3


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total size by weight, no source above ``max_epochs`` times its size.

    ``sources``: source_no, weight, source_size.  Sources at their limit leave
    the sharing, and the rest share what remains, until none is above.  A
    source is at its limit exactly when its limit over its weight is at most
    the final level, so the level follows from sums over the sources sorted by
    that ratio.  There is one row per source, far fewer than documents.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ratio = sources.withColumn("limit", limit).withColumn("ratio", F.col("limit") / F.col("weight"))
    below = Window.orderBy("ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0)))
    # The first source whose limit lies above the level of those not yet limited sets the level for all.
    levels = ratio.withColumn("level", level)
    final = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "source_no", "level"))).over(everything)
    return levels.withColumn("final", final["level"]).select(
        "source_no", "source_size",
        F.coalesce(F.least("limit", F.col("final") * F.col("weight")), F.col("limit")).alias("target"))


def random_order(seed: int = 17) -> Column:
    """The place of a document in its source's order: a hash of its id, or of its text where the id is null."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")), F.lit(seed))


def source_cuts(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """For each source: its size and target, how many whole epochs the mix takes, and the order at which the last one ends.

    ``sizes`` has source, size and order, and is settled.  Sources, by code
    point and null last, get ``weights`` in turn.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = settled(totals.withColumn("source_no", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sources, max_epochs).withColumn("epochs", epochs).join(
        sources.select("source_no", F.col("source").alias("of_source"), F.ceil(F.sqrt("n")).alias("ranges")), "source_no")

    # About as many ranges as each range has rows, so neither sum grows faster than the square root.
    share = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    placed = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
              .select("source_no", "size", F.shiftrightunsigned("order", 11).alias("place"),
                      F.floor(share * F.col("ranges")).alias("range"),
                      (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")))
    sums = placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("source_no", "range").orderBy("place", "size")
    ends = placed.withColumn("inside", F.sum("size").over(inside)).join(sums, ["source_no", "range"])
    cut = ends.where(F.col("range_start") + F.col("inside") - F.col("size") / 2 <= F.col("rest")).groupBy(
        "source_no").agg(F.max("place").alias("last_place"))
    return targets.join(cut, "source_no", "left").select(
        "of_source", "source_size", "target", "epochs", F.coalesce("last_place", F.lit(-1)).alias("last_place"))


def _with_copies(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and copies by the cut of each document's source."""
    more = F.when(F.shiftrightunsigned("order", 11) <= F.col("last_place"), 1).otherwise(0)
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.least(F.col("epochs") + more, F.lit(MAX_EPOCHS)).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text.  Returns doc_id, source, size (in
    words), source_size, target and copies, one row per row of ``docs``.  Whole
    documents are taken: the one at the cut counts when at least half of it
    fits, so a source misses its target by half a document at most.  A null
    text has size 0 and adds nothing; rows that repeat an id are taken or left
    together; an empty table gives no rows.
    """
    sizes = settled(docs.select("doc_id", "source", word_count().alias("size"), random_order().alias("order")))
    return _with_copies(sizes, source_cuts(sizes, weights)).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as the mix takes it."""
    sizes = settled(docs.select("source", word_count().alias("size"), random_order().alias("order")))
    taken = _with_copies(docs.select(F.struct(*docs.columns).alias("doc"), "source", random_order().alias("order")),
                         source_cuts(sizes, weights))
    return (taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))
