"""Shuffles start with enough partitions for the input, so that the rows of a task don't grow with it."""

from __future__ import annotations

import pytest

from forecourt import session
from forecourt.sources.files import stored_bytes
from forecourt.sources.store import Run
from forecourt.sources.tables import read_drop
from tests.edge import edge_drop

INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture()
def small_partitions(spark, monkeypatch):
    """Partitions of 100 bytes, so that tiny tables ask for many."""
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 100)
    yield
    spark.conf.unset(INITIAL)


def test_raw_tables_get_partitions_by_their_size(spark, scratch, small_partitions):
    for table in ("customers", "fuel", "trailers", "products", "orders"):
        edge_drop(spark).table(table).write.parquet(f"{scratch}/raw_{table}.parquet")
    read_drop(spark, scratch)
    largest = max(stored_bytes(spark, f"{scratch}/raw_{t}.parquet") for t in ("customers", "fuel", "trailers", "products", "orders"))
    assert int(spark.conf.get(INITIAL)) == -(-largest // 100) > 4


def test_stored_tables_get_partitions_by_their_size(spark, scratch, small_partitions):
    run = Run(spark, scratch)
    run.write("a", spark.createDataFrame([(i, "2025_06") for i in range(99)], "id long, drop_month string"))
    store = run.publish()
    for read in (store.read, store.relation):
        spark.conf.unset(INITIAL)
        read("a")
        assert int(spark.conf.get(INITIAL)) == -(-stored_bytes(spark, store.paths("a")[0]) // 100) > 4


def test_the_number_is_never_lowered(spark, small_partitions):
    spark.conf.set(INITIAL, "50")
    session.make_room(spark, 4_900)
    assert spark.conf.get(INITIAL) == "50"
    session.make_room(spark, 5_001)
    assert spark.conf.get(INITIAL) == "51"
