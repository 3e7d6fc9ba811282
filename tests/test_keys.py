"""Surrogate keys over several months and partitions, and between fact and dimensions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.operators import star
from forecourt.operators.keys import with_surrogate_key
from forecourt.plans import catalog
from forecourt.sources.tables import read_drop


def test_keys_are_unique_positive_and_stable(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr(
        "id * 7919 as customer_id", "concat('2024_0', 1 + id % 6) as drop_month")
    keyed = with_surrogate_key(rows.repartition(5), "customer_key", "customer_id")
    first = keyed.collect()
    assert len({r.customer_key for r in first}) == 5000
    assert min(r.customer_key for r in first) > 0
    again = with_surrogate_key(rows.filter("drop_month < '2024_04'").repartition(3), "customer_key", "customer_id")
    assert set(again.collect()) == {r for r in first if r.drop_month < "2024_04"}
    months = {r.customer_key >> 48: r.drop_month for r in first}
    assert sorted(months.values()) == [f"2024_0{i}" for i in range(1, 7)]


def test_keys_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "customer_id long, drop_month string")
    assert with_surrogate_key(rows, "customer_key", "customer_id").collect() == []


def test_keys_of_landed_folders_differ(spark):
    folders = [f"landing/2025_0{m}/batch_{b:06d}" for m in (1, 2) for b in (1, 2, 999999)]
    rows = spark.createDataFrame([(i, f) for f in folders for i in range(5)], "fuel_id long, folder string")
    assert with_surrogate_key(rows, "fuel_key", "fuel_id", "folder").select("fuel_key").distinct().count() == 30


def test_fact_points_at_the_rows_of_every_dimension(spark, small_dir):
    """Each query is built alone, and the fact from other partitions; natural ids still meet."""
    drop = read_drop(spark, small_dir)
    drop = drop.with_tables(**{t: drop.table(t).repartition(3) for t in ("customers", "fuel", "trailers", "products")})
    parents = star.keyed_parents(drop)
    lines = star.promoted_lines(drop, parents, keyed=True)
    for name in ("customer", "fuel", "product", "trailer"):
        dim = getattr(catalog, f"dim_{name}")(spark, small_dir).select(
            f"{name}_key", F.col(f"{name}_id").alias("natural_id"), F.col("drop_month").alias("month"))
        joined = lines.join(dim, f"{name}_key", "left").select(
            F.count_if(F.col(f"{name}_key").isNotNull()).alias("keyed"),
            F.count_if((F.col("natural_id") == F.col(f"{name}_id")) & (F.col("month") == F.col("drop_month"))).alias("met"))
        keyed, met = joined.first()
        assert keyed == met > 0, name


@pytest.mark.parametrize("months", [["2025_06"], ["2024_01", "2025_06"]])
def test_month_built_again_keeps_its_keys(spark, small_dir, months):
    alone = star.keyed_dimension(read_drop(spark, small_dir, months), "dim_trailer")
    whole = catalog.dim_trailer(spark, small_dir).filter(F.col("drop_month").isin(months))
    assert sorted(alone.collect()) == sorted(whole.collect())
