"""Published runs: one step makes them visible, a failure leaves the last good one, the archive loses nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.operators import star
from forecourt.plans import jobs
from forecourt.sources.store import Run, Store
from forecourt.sources.tables import read_drop
from tests.edge import edge_drop

# Made-up texts that a careless CSV round trip would change.
AWKWARD = [None, "", '"', '""', "a,b", " x ", "one\ntwo", "one\r\ntwo", "one\rtwo", "\\", "é", "#", "\t", "null", "'"]


def test_runs_replace_their_months_and_keep_each_other(spark, scratch):
    rows = spark.createDataFrame([(1, "2025_05"), (2, "2025_06")], "id long, drop_month string")
    jobs.publish_tables(spark, {"a": rows, "b": rows}, scratch)
    one, two = Run(spark, scratch, ["2025_05"]), Run(spark, scratch, ["2025_06"])
    one.write("a", rows.filter("id = 1").withColumn("id", F.lit(10).cast("long")))
    two.write("a", rows.limit(0))
    assert {r.id for r in Store(spark, scratch).read("a").collect()} == {1, 2}
    one.publish()
    store = two.publish()
    assert {r.id for r in store.read("a").collect()} == {10} and store.read("b").count() == 2
    assert spark.sql(f"SELECT * FROM {store.relation('b')} ORDER BY id").collect() == rows.collect()
    assert store.read("a", ["2025_06"]).count() == 0


def test_archive_keeps_every_text(spark, scratch):
    rows = spark.createDataFrame([(i, v, "2025_06") for i, v in enumerate(AWKWARD)], "id long, v string, drop_month string")
    run = Run(spark, scratch, ["2025_06", "2025_07"])
    run.write("archive/x", rows, "csv")
    store = run.publish()
    assert {r.id: r.v for r in store.read("archive/x").collect()} == dict(enumerate(AWKWARD))
    assert store.months("archive/x") == ["2025_06", "2025_07"] and store.read("archive/x", ["2025_07"]).count() == 0


def test_archive_copies_months_without_a_shuffle(spark, scratch):
    rows = spark.createDataFrame([(i, f"2025_0{1 + i % 3}") for i in range(30)], "id long, drop_month string")
    run = Run(spark, scratch, ["2025_01", "2025_02", "2025_03", "2025_04"])
    run.write("production/x", rows)
    context = spark.sparkContext
    context.setJobGroup("archive", "archive")
    try:
        run.write_csv_copy("archive/x", "production/x", lambda df: df.withColumn("twice", F.col("id") * 2))
        jobs_run = context.statusTracker().getJobIdsForGroup("archive")
        assert jobs_run and all(len(context.statusTracker().getJobInfo(j).stageIds) == 1 for j in jobs_run)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    store = run.publish()
    found = store.read_months("archive/x").select("id", "twice", "drop_month").collect()
    assert sorted(found) == [(i, 2 * i, m) for i, m in sorted(rows.collect())]
    assert store.months("archive/x") == run.replaced and store.read("archive/x", ["2025_04"]).count() == 0


def test_star_rebuilt_from_the_archive_alone(spark, scratch):
    drop = edge_drop(spark)
    names = F.when(F.col("customer_id") == 1, F.lit('Ann, "A"\n ')).otherwise(F.col("first_name"))
    drop = drop.with_tables(customers=drop.customers.withColumn("first_name", names))
    for table in ("customers", "fuel", "trailers", "products", "orders"):
        drop.table(table).write.parquet(f"{scratch}/in/raw_{table}.parquet")
    jobs.archive_months(spark, f"{scratch}/in", scratch)
    columns = [*jobs.FACT_OUTPUT[:4], "full_name", *jobs.FACT_OUTPUT[4:]]
    expected = star.fact_lines(drop).select(columns).collect()
    assert sorted(jobs.archive_rebuild(spark, scratch).collect()) == sorted(expected)
    keys = star.fct_orders(read_drop(spark, f"{scratch}/in"))
    assert sorted(map(str, Store(spark, scratch).read("star/fct_orders").select(keys.columns).collect())) == \
        sorted(map(str, keys.collect()))


def test_incomplete_archive_rebuilds_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "2025_06")], "id long, drop_month string")
    jobs.publish_tables(spark, {"star/fct_orders": rows}, scratch)
    run = Run(spark, scratch, ["2025_06"])
    for table in ("customers", "fuel", "trailers", "products"):
        run.write(f"archive/{table}", rows, "csv")
    run.publish()
    with pytest.raises(FileNotFoundError, match="orders of 2025_06"):
        jobs.archive_rebuild(spark, scratch)
    assert Store(spark, scratch).read("star/fct_orders").collect() == rows.collect()
