"""Plan shape: no Python UDF, no nested-loop or cartesian join, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from forecourt.operators.joins import lookup, lookup_named
from forecourt.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fct_orders", "rolling_orders_sum", "top_customers",
                                  "top_spenders", "drop_month_summary", "load_audit"])
def test_no_python_or_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct"]:
        assert bad not in plan, bad


def test_status_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(catalog.top_fuel_revenue(spark, small_dir))
    assert "EqualTo(order_status,completed)" in plan


def _scans(plan: str, column: str) -> int:
    return sum("FileScan" in line and column in line for line in plan.splitlines())


@pytest.mark.parametrize("name", ["top_customers", "top_spenders", "top_spenders_by_customer",
                                  "fleet_customer_share"])
def test_rankings_read_the_orders_once(spark, small_dir, name):
    assert _scans(_plan(getattr(catalog, name)(spark, small_dir)), "order_status") == 1


@pytest.mark.parametrize("name, unread", [
    ("clean_orders_required_refs", ["trailer_status", "quantity"]),
    ("clean_orders_trailer_ref", ["first_name", "fuel_type", "quantity"]),
    ("clean_orders_product_ref", ["first_name", "fuel_type", "trailer_status"])])
def test_order_rules_read_only_their_parents(spark, small_dir, name, unread):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    assert not [c for c in unread if _scans(plan, c)]


def test_lines_without_a_trailer_are_spread(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.clean_orders_trailer_ref(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(drop_month#\d+, trailer_id#\d+L, _spread#\d+L", plan)


def test_lines_without_a_parent_pass_a_lookup_unshuffled(spark):
    lines = spark.createDataFrame([("2025_06", i, i if i % 4 == 0 else None) for i in range(40)],
                                  "drop_month string, order_id long, trailer_id long")
    trailers = spark.createDataFrame([("2025_06", i, str(i)) for i in range(20)],
                                     "drop_month string, trailer_id long, registry_number string")
    salt = ["drop_month", "order_id"]
    found = lookup_named(lines, trailers, "drop_month", "trailer_id", ["registry_number"], "t_in", "trailer", salt)
    plain = lookup(lines, trailers, "drop_month", "trailer_id", "trailer_id", ["registry_number"], "t_in", "trailer", salt)
    assert sorted(map(str, found.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
    assert "isnull(trailer_id" in found._jdf.queryExecution().optimizedPlan().toString()
