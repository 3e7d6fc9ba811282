"""Running totals kept current while rows arrive as a stream.

Each micro-batch is aggregated on its own and the partial result is written
to ``<state>/partials/epoch=<batch id>`` with overwrite.  A batch that is
replayed after a restart rewrites its own folder, so nothing counts twice,
and the streaming checkpoint records which input was consumed, so nothing
is lost.  The current totals are the partials summed by key: an
aggregation whose input is one small row per key and batch.

Late rows need no watermark: a row updates its own key whenever it
arrives, because partials are summed rather than finalised per window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.columns import exact_product_to_money, money
from forecourt.operators.quality import clean_fuel
from forecourt.schemas import raw_schema


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one Parquet table of ``data_dir``; new files are new input.

    The table is a file, a folder of part files, or several of either whose
    names start with the table's.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{table}*.parquet")


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What the batches have written to ``path``; no rows before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], state_dir: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the stream, writing each batch's partial aggregate idempotently.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    partials = f"{state_dir.rstrip('/')}/partials"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{partials}/epoch={epoch_id}")

    writer = stream.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_totals(spark: SparkSession, state_dir: str, keys: list[str],
                   sums: dict[str, T.DataType], schema: T.StructType) -> DataFrame:
    """The partials summed by key; empty (with ``schema``) before the first batch."""
    partials = f"{state_dir.rstrip('/')}/partials"
    df = read_output(spark, partials, schema)
    return df.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])


# --- fuel revenue -----------------------------------------------------------

FUEL_KEYS = ["drop_month", "fuel_type"]
FUEL_SUMS = {"transactions": T.LongType(), "litres": T.LongType(), "value": T.DecimalType(18, 2)}
FUEL_SCHEMA = T.StructType([T.StructField("drop_month", T.StringType()),
                            T.StructField("fuel_type", T.StringType()),
                            T.StructField("transactions", T.LongType()),
                            T.StructField("litres", T.LongType()),
                            T.StructField("value", T.DecimalType(18, 2))])


def fuel_partial(batch: DataFrame) -> DataFrame:
    """Cleaned fuel rows of one batch: count, litres and exact value per month and type."""
    return clean_fuel(batch).groupBy(*FUEL_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("litres"),
        money(F.sum(exact_product_to_money(F.col("amount"), F.col("fuel_price")))).alias("value"))


def stream_fuel_revenue(spark: SparkSession, data_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the fuel stream over what has landed and return the current totals."""
    stream = table_stream(spark, data_dir, "raw_fuel", raw_schema("fuel"),
                          files_per_batch)
    run_partials(stream, fuel_partial, state_dir).awaitTermination()
    return current_totals(spark, state_dir, FUEL_KEYS, FUEL_SUMS, FUEL_SCHEMA)


# --- daily order counts -----------------------------------------------------

ORDER_KEYS = ["drop_month", "order_date"]
ORDER_SUMS = {"lines": T.LongType(), "completed": T.LongType()}
ORDER_SCHEMA = T.StructType([T.StructField("drop_month", T.StringType()),
                             T.StructField("order_date", T.DateType()),
                             T.StructField("lines", T.LongType()),
                             T.StructField("completed", T.LongType())])


def order_partial(batch: DataFrame) -> DataFrame:
    """Order lines of one batch per month and day, and how many are completed."""
    return batch.groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_status") == F.lit("completed"), F.lit(1))).alias("completed"))


def stream_order_counts(spark: SparkSession, data_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the order-line stream over what has landed and return the current counts."""
    stream = table_stream(spark, data_dir, "raw_orders", raw_schema("orders"),
                          files_per_batch)
    run_partials(stream, order_partial, state_dir).awaitTermination()
    return current_totals(spark, state_dir, ORDER_KEYS, ORDER_SUMS, ORDER_SCHEMA)
