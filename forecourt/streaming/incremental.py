"""Keep the star schema and the reports current while drop folders land.

The landing table is read as a file stream.  ``orders.csv`` lands last in a batch
folder, so its arrival closes the folder.  Every micro-batch

1. stores the files of all folders that are still open, its own new ones
   included, under ``<state>/files/epoch=<id>``.  It reads what the batch before
   stored there and no file of a folder closed earlier;
2. loads the folders that it closes, each as a run of its own
   (``plans.folders``), from the files that came no later than their orders.csv,
   with the run date on the first day of the month after the folder's month;
3. writes their star tables and the outcome of every folder to
   ``<state>/<table>/epoch=<id>``.  A folder that can't be loaded is an outcome
   with its reason, and holds up nothing else;
4. adds their fuel cost and their days to the stored report totals, and
   publishes the report views over all star rows so far.

The streaming checkpoint makes a restart resume after the last finished batch,
and a batch that is repeated overwrites its own epochs, so no folder counts twice
or is missed.  An error that isn't a folder's fault, such as a full disk, still
stops the query; a restart repeats the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.columns import month_label, money, week_period
from forecourt.operators.joins import broadcast_if_small
from forecourt.plans import publish
from forecourt.plans.folders import FolderLoad
from forecourt.sources import landing
from forecourt.streaming.running import read_output, table_stream

LANDING_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                               T.StructField("modified_at", T.TimestampType()),
                               T.StructField("size_bytes", T.LongType()),
                               T.StructField("content", T.StringType())])

FACT_COLUMNS = ["folder", "drop_month", "order_id", "order_status", "order_date",
                "fuel_cost", "product_cost", "trailer_cost", "total_cost"]
FACT_SCHEMA = "folder string, drop_month string, order_id long, order_status string, order_date date, " + \
    ", ".join(f"{c} decimal(18,2)" for c in FACT_COLUMNS[5:])
OUTCOME_SCHEMA = "folder string, drop_month string, failed boolean, reason string"
TOTALS_SCHEMA = "drop_month string, fuel_type string, day date, value decimal(18,2)"

VIEW_NAMESPACE = "live_analytics"


def open_files(spark: SparkSession, state: str, epoch: int) -> DataFrame:
    """Files of folders that no batch before ``epoch`` has closed."""
    before = read_output(spark, f"{state}/files/epoch={epoch - 1}", LANDING_SCHEMA)
    return before.join(closed_folders(before), landing.batch_folder(F.col("path")) == F.col("_folder"), "left_anti")


def closed_folders(files: DataFrame) -> DataFrame:
    """Folders whose orders.csv is among ``files``, and when it came."""
    closing = files.filter(landing.file_name(F.col("path")) == F.lit("orders.csv")).select(
        landing.batch_folder(F.col("path")).alias("_folder"), F.col("modified_at").alias("_closed_at"))
    return broadcast_if_small(closing)


def completed_files(files: DataFrame) -> DataFrame:
    """Files of closed folders that landed no later than their orders.csv."""
    return files.join(closed_folders(files), landing.batch_folder(F.col("path")) == F.col("_folder")) \
        .filter(F.col("modified_at") <= F.col("_closed_at")).drop("_folder", "_closed_at")


def report_totals(lines: DataFrame) -> DataFrame:
    """Completed fuel cost by fuel type and completed revenue by day, per drop month: sums that add up."""
    completed = lines.filter(F.col("order_status") == F.lit("completed"))
    fuel = completed.groupBy("drop_month", "fuel_type").agg(money(F.sum("fuel_cost")).alias("value"))
    days = completed.groupBy("drop_month", F.col("order_date").alias("day")).agg(money(F.sum("total_cost")).alias("value"))
    return fuel.unionByName(days, allowMissingColumns=True).select("drop_month", "fuel_type", "day", "value")


def reports(totals: DataFrame) -> DataFrame:
    """The fuel report and the two weekly reports from the totals of all folders."""
    fuel = totals.filter("day is null").select(F.lit("fuel_revenue").alias("report"), "drop_month",
                                               F.col("fuel_type").alias("label"), "value")
    label = F.concat(month_label(F.col("day")), F.lit(" "), week_period(F.col("day"))).alias("label")
    weeks = totals.filter("day is not null").groupBy("drop_month", label).agg(
        money(F.sum("value")).alias("week_revenue"), money(F.count("*")).alias("week_days"))
    return fuel.union(weeks.unpivot(["drop_month", "label"], ["week_revenue", "week_days"], "report", "value")
                      .select("report", "drop_month", "label", "value"))


def start_incremental_refresh(spark: SparkSession, data_dir: str, state_dir: str,
                              available_now: bool = True, processing_time: str | None = None,
                              files_per_batch: int | None = None):
    """Start the stream over the landing table of ``data_dir``; returns the query."""
    state = state_dir.rstrip("/")
    stream = table_stream(spark, data_dir, "landing_files", LANDING_SCHEMA, files_per_batch)

    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession

        def keep(df: DataFrame, table: str) -> DataFrame:
            path = f"{state}/{table}/epoch={epoch}"
            df.write.mode("overwrite").parquet(path)
            return session.read.schema(df.schema).parquet(path)

        # A file that comes after its folder was closed is too late for it.
        done = outcomes(session, state, epoch)
        closed = broadcast_if_small(done.select(F.col("folder").alias("_folder")))
        new = batch.join(closed, landing.batch_folder(F.col("path")) == F.col("_folder"), "left_anti")
        files = keep(open_files(session, state, epoch).union(new.select(*LANDING_SCHEMA.names)), "files")
        load = FolderLoad(completed_files(files))
        for name, df in load.tables.items():
            if name == "star/dim_date":  # a month's calendar is stored with its first folder
                df = df.join(done.filter("not failed").select("drop_month"), "drop_month", "left_anti")
            if name.startswith("star/"):
                keep(df, name)
        before = read_output(session, f"{state}/totals/epoch={epoch - 1}", TOTALS_SCHEMA)
        totals = before.union(report_totals(load.lines)).groupBy("drop_month", "fuel_type", "day").agg(
            money(F.sum("value")).alias("value"))
        keep(reports(keep(totals, "totals")), "reports")
        keep(load.outcomes, "outcomes")
        publish.publish_views(session, {n.removeprefix("star/"): f"parquet.`{state}/{n}`" for n in load.tables},
                              VIEW_NAMESPACE)

    writer = stream.writeStream.foreachBatch(process) \
        .option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def outcomes(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """Every folder processed so far (or before an epoch): whether it failed, and the reason."""
    schema = f"{OUTCOME_SCHEMA}, epoch long"
    found = read_output(spark, f"{state_dir.rstrip('/')}/outcomes", schema)
    return (found if before is None else found.filter(F.col("epoch") < before)).drop("epoch")


def current_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """Fact rows of every folder processed so far."""
    return read_output(spark, f"{state_dir.rstrip('/')}/star/fct_orders", FACT_SCHEMA).select(*FACT_COLUMNS)


def current_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored reports as of the last batch."""
    schema = "report string, drop_month string, label string, value decimal(18,2), epoch long"
    stored = read_output(spark, f"{state_dir.rstrip('/')}/reports", schema)
    last = stored.agg(F.max("epoch")).first()[0]
    return stored.filter(F.col("epoch") == F.lit(last)).drop("epoch")


def incremental_refresh(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Process every folder landed so far (once) and return the accumulated fact."""
    start_incremental_refresh(spark, data_dir, state_dir).awaitTermination()
    return current_fact(spark, state_dir)


def live_reports(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Process every folder landed so far (once) and return the reports kept along the way."""
    start_incremental_refresh(spark, data_dir, state_dir).awaitTermination()
    return current_reports(spark, state_dir)
