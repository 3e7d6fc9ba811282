"""Relational-database connector for the project's tables (Spark's JDBC source).

Reads are split into parallel range scans on a numeric column, so a large
table is never pulled through one connection; writes go out in batches
from every partition, and ``replace`` truncates the target instead of
dropping it, so its definition and grants stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into range scans.

    The bounds come from one ``min``/``max`` query on the database, so the
    split adapts to the data.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.load()
    bounds = spark.read.format("jdbc").option("url", url).options(**properties).option(
        "query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}").load().first()
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return reader.option("partitionColumn", partition_column) \
        .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"])) \
        .option("numPartitions", str(partitions)).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                replace: bool = True, batch_size: int = 10000,
                connections: int | None = None) -> None:
    """Write ``df`` to ``table``; ``replace`` truncates first, otherwise rows are appended.

    ``connections`` caps how many partitions write at once.
    """
    out = df.coalesce(connections) if connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    if replace:
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
