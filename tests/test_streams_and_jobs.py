"""Streams resume exactly after a restart; jobs replace a month and leave others alone."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.operators import audits
from forecourt.plans import catalog, jobs
from forecourt.schemas import TABLES
from forecourt.sources.store import Store
from forecourt.sources.tables import read_raw_table
from forecourt.streaming import running


def _split_table(spark, small_dir, table, target):
    df = read_raw_table(spark, small_dir, table)
    months = sorted(r.drop_month for r in df.select("drop_month").distinct().collect())
    half = months[: len(months) // 2]
    os.makedirs(target, exist_ok=True)
    pq.write_table(df.filter(F.col("drop_month").isin(half)).toArrow(),
                   os.path.join(target, f"raw_{table}.parquet"))
    pq.write_table(df.filter(~F.col("drop_month").isin(half)).toArrow(),
                   os.path.join(target, f"raw_{table}.part2.parquet"))
    return df


def test_fuel_stream_restart_counts_each_row_once(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    full = _split_table(spark, small_dir, "fuel", src)
    state = os.path.join(scratch, "state")
    stream_dir = os.path.join(scratch, "stream")
    os.makedirs(stream_dir)
    os.link(os.path.join(src, "raw_fuel.parquet"), os.path.join(stream_dir, "raw_fuel.parquet"))
    running.stream_fuel_revenue(spark, stream_dir, state)
    os.link(os.path.join(src, "raw_fuel.part2.parquet"),
            os.path.join(stream_dir, "raw_fuel.part2.parquet"))
    # A restart picks up only the new file.
    running.stream_fuel_revenue(spark, stream_dir, state)
    got = running.stream_fuel_revenue(spark, stream_dir, state)
    from forecourt.operators.quality import clean_fuel

    want = audits.fuel_volume_by_type(clean_fuel(full))
    assert sorted(got.collect()) == sorted(want.collect())


def test_monthly_run_rerun_replaces_only_its_month(spark, small_dir, scratch):
    root = os.path.join(scratch, "out")
    first = jobs.monthly_run(spark, small_dir, root, "2025-07-01", export=False).collect()
    jobs.monthly_run(spark, small_dir, root, "2025-06-01", export=False)
    again = jobs.monthly_run(spark, small_dir, root, "2025-07-01", export=False)
    assert sorted(first) == sorted(again.collect())
    fact = Store(spark, root).read("star/fct_orders")
    assert {r.drop_month for r in fact.select("drop_month").distinct().collect()} == \
        {"2025_06", "2025_05"}
    expected = catalog.fct_orders(spark, small_dir).filter("drop_month = '2025_06'").count()
    assert fact.filter("drop_month = '2025_06'").count() == expected


def test_monthly_run_without_orders_fails_and_writes_nothing(spark, small_dir, scratch):
    root = os.path.join(scratch, "out")
    with pytest.raises(ValueError):
        jobs.monthly_run(spark, small_dir, root, "1999-01-01", export=False)
    assert not os.path.exists(root)


def test_backfill_equals_fact(spark, small_dir, scratch):
    got = jobs.backfill_months(spark, small_dir, os.path.join(scratch, "bf"))
    want = catalog.fct_orders(spark, small_dir).select(*jobs.FACT_OUTPUT)
    assert sorted(got.collect()) == sorted(want.collect())


def test_cleaning_run_accounts_for_every_row(spark, small_dir, scratch):
    jobs.cleaning_run(spark, small_dir, scratch)
    removed = {r.table_name: r.n for r in Store(spark, scratch).read("audit/removed")
               .groupBy("table_name").agg(F.sum("removed").alias("n")).collect()}
    for table in TABLES:
        raw = read_raw_table(spark, small_dir, table).count()
        assert Store(spark, scratch).read(f"clean/{table}").count() == raw - removed[table]


def test_quarantine_and_fact_hold_all_lines(spark, small_dir, scratch):
    jobs.quarantine_orders(spark, small_dir, scratch)
    fact = catalog.fct_orders(spark, small_dir).count()
    raw = read_raw_table(spark, small_dir, "orders").count()
    assert Store(spark, scratch).read("quarantine/orders").count() == raw - fact


def test_master_data_has_products_and_customers(spark, small_dir, scratch):
    jobs.promote_master_data(spark, small_dir, scratch)
    products = Store(spark, scratch).read("production/products")
    assert products.count() == catalog.clean_products(spark, small_dir).count()
    customers = Store(spark, scratch).read("production/customers")
    assert customers.count() == catalog.clean_customers(spark, small_dir).count()


def test_stream_reads_a_folder_of_part_files(spark, small_dir, scratch):
    fuel = spark.read.parquet(f"{small_dir}/raw_fuel.parquet")
    fuel.repartition(3).write.parquet(os.path.join(scratch, "in", "raw_fuel.parquet"))
    got = running.stream_fuel_revenue(spark, os.path.join(scratch, "in"), os.path.join(scratch, "a"))
    want = running.stream_fuel_revenue(spark, small_dir, os.path.join(scratch, "b"))
    assert want.count() > 0 and sorted(got.collect()) == sorted(want.collect())


def test_month_that_became_empty_keeps_no_old_rows(spark, scratch):
    schema = "id long, drop_month string"
    full = spark.createDataFrame([(1, "2025_05"), (2, "2025_06")], schema)
    jobs.publish_tables(spark, {"a": full, "b": full}, scratch)
    jobs.publish_tables(spark, {"a": full, "b": full.limit(0)}, scratch)
    assert Store(spark, scratch).read("a").count() == 2
    assert Store(spark, scratch).read("b").count() == 0
