"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# (small sides become broadcasts only when they really are small) and splits
# skewed join partitions, which is how the hot fleet customer is handled.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "forecourt",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Stored bytes for each partition that a shuffle starts with.  Rows take 30 to 40 times their
# stored size when they are sorted for a join, so that a task sorts about 100 MB.
BYTES_PER_PARTITION = 2 << 20


def make_room(spark: SparkSession, stored_bytes: int) -> None:
    """Let the session's shuffles start with enough partitions for an input of this size.

    With a fixed number, tasks grow with the input until their sorts no longer fit
    the memory and go to disk.  The number is only ever raised, and adaptive
    execution merges partitions that turn out small.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = -(-stored_bytes // BYTES_PER_PARTITION)
    if needed > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(needed))


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session names none (a local session, as in tests) is a
    fresh local folder created and registered for the rest of the session.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="forecourt-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for a job's own output."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
