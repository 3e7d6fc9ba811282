"""Landed drop folders, each loaded as a run of its own.

All folders go through staging, cleaning, production and star schema in one
plan, with the folder as the scope of every join.  A folder that can't be loaded
is found before any table is built: ``folder_faults`` gives it a verdict with the
reason, its rows leave the plan, and all other folders load as if it weren't
there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import money
from forecourt.operators import promote, quality, star
from forecourt.operators.joins import broadcast_if_small
from forecourt.schemas import TABLES
from forecourt.session import checkpoint_dir
from forecourt.sources import landing
from forecourt.sources.store import Run
from forecourt.sources.tables import Drop

MONEY_LIMIT = 10 ** 17  # minor units; sums of a few such costs still fit the money type


def staged_drop(records: DataFrame) -> Drop:
    """Accepted rows of the five tables from split records, scoped by batch folder."""
    rows = {t: landing.accepted_rows(records, t) for t in TABLES}
    return Drop(scope="folder", **{
        t: df.withColumn("folder", landing.batch_folder(F.col("source_path")))
        .withColumn("drop_month", landing.path_month(F.col("source_path"))).drop("source_path")
        for t, df in rows.items()})


def folder_faults(drop: Drop) -> DataFrame:
    """``folder`` and ``reason`` of every folder that can't be loaded, one row each.

    A dimension must not have two rows for one id, a registry number must fit 32
    bits, and prices and costs must fit the money type.
    """
    parents = quality.clean_parents(drop)
    registry = F.col("registry_number")
    digits = parents.trailers.filter(registry.rlike(quality.DIGITS_ONLY))
    found = []
    for table, rows in [("customers", parents.customers), ("fuel", parents.fuel),
                        ("products", parents.products), ("trailers", digits)]:
        key = star.KEYS[table][1]
        repeated = rows.filter(F.col(key).isNotNull()).groupBy("folder", key).count().filter("count > 1")
        found.append((repeated, F.concat(F.lit(f"{key} "), F.col(key), F.lit(" is on "), F.col("count"), F.lit(" rows"))))
    wide = F.coalesce(registry.try_cast("bigint"), F.lit(promote.INT_MAX + 1)) > promote.INT_MAX
    found.append((digits.filter(wide), F.concat(F.lit("registry number out of range: "), registry)))
    cost = F.abs(F.col("amount").cast("decimal(19,0)") * F.col("fuel_price").cast("decimal(19,0)"))
    dear = (cost >= MONEY_LIMIT) | (F.abs(F.col("fuel_price").cast("decimal(19,0)")) >= MONEY_LIMIT) \
        | (F.abs(F.col("amount").cast("decimal(19,0)")) >= MONEY_LIMIT // 100)
    found.append((parents.fuel.filter(dear), F.concat(F.lit("fuel cost out of range: fuel_id "), F.col("fuel_id"))))
    found.append((parents.products.filter(F.col("price") >= MONEY_LIMIT),
                  F.concat(F.lit("price out of range: product_id "), F.col("product_id"))))
    reasons = reduce(DataFrame.union, [df.select("folder", F.coalesce(why, F.lit("value out of range")).alias("reason"))
                                       for df, why in found])
    return reasons.groupBy("folder").agg(F.min("reason").alias("reason"))


def _one_trailer_each(trailers: DataFrame) -> DataFrame:
    """One row per folder and trailer id for lookups: the registered one before others."""
    use = F.when(F.col("trailer_key").isNotNull(), 0).when(F.col("registry_number").isNull(), 1).otherwise(2)
    return trailers.groupBy("folder", "trailer_id").agg(
        F.min(F.struct(use.alias("use"), "registry_number", "trailer_key")).alias("row")).select(
        "folder", "trailer_id", "row.registry_number", "row.trailer_key")


class FolderLoad:
    """Everything that loading some landed folders gives.

    ``files`` are rows of the landing area; each is parsed once.  ``tables``
    holds what to store, by layer and name, ``lines`` the fact rows with the
    attributes that reports need, and ``outcomes`` one row per folder with any
    file: whether it failed and why, and what it brought.
    """

    def __init__(self, files: DataFrame):
        checkpoint_dir(files.sparkSession)
        records = landing.split_records(landing.known_files(files)).checkpoint()
        staged = staged_drop(records)
        self.faults = broadcast_if_small(folder_faults(staged))
        drop = staged.with_tables(**{t: staged.table(t).join(self.faults, "folder", "left_anti") for t in TABLES})
        parents = star.keyed_parents(drop)
        once = parents.with_tables(trailers=_one_trailer_each(parents.trailers))
        self.production = star.promoted_lines(drop, once, keyed=True).checkpoint()
        self.lines = star.dated_lines(star.costed_lines(self.production))
        layers = {"staging": drop, "production": promote.production(drop, self.production)}
        self.tables = {f"{layer}/{t}": d.table(t) for layer, d in layers.items() for t in TABLES}
        self.tables |= {f"star/{n}": df for n, df in star.star_schema(drop, parents, self.production).tables().items()}
        where = F.struct(landing.batch_folder(F.col("path")).alias("folder"),
                         landing.path_month(F.col("path")).alias("drop_month")).alias("at")
        report = landing.ingest_report(files, records).select(where, "*").select("at.*", "*").drop("at")
        self.tables["audit/files"] = report
        self.tables["audit/rejects"] = landing.rejected_records(records).withColumnRenamed("source_path", "path") \
            .select(where, "*").select("at.*", "*").drop("at")
        self.outcomes = self._outcomes(files.select(where).select("at.*").distinct(), drop.orders)

    def _outcomes(self, folders: DataFrame, staged_orders: DataFrame) -> DataFrame:
        """Counts of each folder, NULL for a failed one."""
        completed = F.when(F.col("order_status") == F.lit("completed"), F.col("total_cost"))
        counts = [staged_orders.groupBy("folder").agg(F.count("*").alias("staged_orders")),
                  self.production.groupBy("folder").agg(F.count("*").alias("production_orders")),
                  self.lines.groupBy("folder").agg(F.count("*").alias("fact_lines"),
                                                   F.sum(completed).alias("completed_revenue"))]
        out = reduce(lambda df, more: df.join(more, "folder", "left"), [*counts, self.faults], folders)
        good = F.col("reason").isNull()
        return out.select("folder", "drop_month", (~good).alias("failed"), "reason", *[
            F.when(good, F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
            for c in ("staged_orders", "production_orders", "fact_lines")],
            F.when(good, money(F.coalesce("completed_revenue", F.lit(0)))).alias("completed_revenue"))


def load_folders(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load all drop folders of CSV files below ``folder`` and publish their tables under ``root``.

    Stores the staging, production and star tables of the folders that load,
    rejected records with their text, the status of every file, and the outcome
    of every folder, which is also returned.
    """
    load = FolderLoad(landing.read_folder(spark, folder))
    run = Run(spark, root)
    for name, df in load.tables.items():
        month = landing.path_month(F.col("folder")) if "drop_month" not in df.columns else F.col("drop_month")
        run.write(name, df.withColumn("drop_month", month))
    run.write("audit/folders", load.outcomes)
    return run.publish().read("audit/folders")
