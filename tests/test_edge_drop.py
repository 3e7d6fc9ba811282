"""The hand-built edge drop through every stage, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from forecourt.operators import audits, promote, quality, reports, star
from tests.edge import M, edge_drop

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def drop(spark):
    return edge_drop(spark)


@pytest.fixture(scope="module")
def fact(drop):
    return star.fact_lines(drop).cache()


def test_stage_counts(drop):
    cleaned = quality.clean_and_validate(drop)
    assert cleaned.customers.count() == 4
    assert cleaned.fuel.count() == 2
    assert cleaned.products.count() == 3
    assert cleaned.trailers.count() == 4
    assert cleaned.orders.count() == 11
    prod = promote.production(drop)
    assert prod.trailers.count() == 3
    assert prod.orders.count() == 9
    assert star.fact_lines(drop).count() == 8
    assert star.star_schema(drop).dim_trailer.count() == 2


def test_fact_total_and_costs(fact):
    total = sum(r.total_cost for r in fact.collect())
    assert total == Decimal("714.20")
    by_id = {r.order_id: r for r in fact.collect()}
    assert by_id[2].total_cost == Decimal("215.90")
    assert by_id[3].trailer_cost == Decimal("50.00")  # trailer without registry still pays
    assert by_id[4].product_cost == Decimal("0.00")   # product with a NULL price
    for r in fact.collect():
        assert r.total_cost == r.fuel_cost + r.product_cost + r.trailer_cost


def test_null_customer_survives_cleaning_but_not_promotion(drop):
    cleaned = quality.clean_orders_required_refs(drop)
    assert 12 in {r.order_id for r in cleaned.collect()}
    assert 12 not in {r.order_id for r in promote.promote_orders(drop).collect()}


def test_rejected_reasons(drop):
    got = {r.order_id: r.reason for r in audits.rejected_orders(drop).collect()}
    assert got == {7: "customer_ref", 8: "fuel_ref", 9: "trailer_ref", 10: "product_ref",
                   11: "not_promoted", 12: "not_promoted", 13: "date_outside_calendar"}


def test_rolling_orders_sum(fact):
    got = rows(reports.rolling_orders_sum(fact), "full_name", "dist_date",
               "rolling_sum_over_orders")
    assert got == sorted([
        ("Ann Lee", D(2025, 6, 1), Decimal("281.80")), ("Ann Lee", D(2025, 6, 15), Decimal("344.60")),
        ("Ann Lee", D(2025, 6, 22), Decimal("65.90")), ("Bo Ray", D(2024, 12, 31), Decimal("62.80")),
        ("Bo Ray", D(2025, 1, 1), Decimal("125.60")), ("Bo Ray", D(2025, 6, 8), Decimal("240.90")),
        ("Cy Poe", D(2025, 6, 30), Decimal("62.80"))])


def test_top_customers(fact):
    got = rows(reports.top_customers(fact), "customer_name", "customer_id", "order_count", "rnk",
               "discount_percentage")
    assert got == sorted([("Ann Lee", 1, 2, 1, Decimal("0.15")), ("Bo Ray", 2, 2, 1, Decimal("0.15")),
                          ("Ann Lee", 3, 1, 2, Decimal("0.10")), ("Cy Poe", 5, 1, 2, Decimal("0.10"))])


def test_top_fuel_revenue(fact):
    got = rows(reports.top_fuel_revenue(fact), "fuel_type", "total_cost")
    assert got == [("LPG", Decimal("251.20")), ("PB95", Decimal("197.70"))]


def test_top_spenders_keeps_ties(fact):
    got = rows(reports.top_spenders(fact), "full_name", "total_spend")
    assert len(got) == 7
    assert got.count(("Bo Ray", Decimal("62.80"))) == 2


def test_weeks(fact):
    orders = rows(reports.top_weeks_orders(fact), "month", "week_period", "weekly_orders",
                  "percentage_of_month")
    assert orders == sorted([("2024-12", "Week 4+", 1, Decimal("100.00")),
                             ("2025-01", "Week 1", 1, Decimal("100.00")),
                             ("2025-06", "Week 1", 1, Decimal("25.00")),
                             ("2025-06", "Week 2", 1, Decimal("25.00")),
                             ("2025-06", "Week 4+", 2, Decimal("50.00"))])
    revenue = rows(reports.top_weeks_revenue(fact), "month", "week_period", "weekly_revenue",
                   "percentage_of_month")
    assert ("2025-06", "Week 1", Decimal("281.80"), Decimal("53.59")) in revenue
    assert ("2025-06", "Week 2", Decimal("115.30"), Decimal("21.93")) in revenue
    assert ("2025-06", "Week 4+", Decimal("128.70"), Decimal("24.48")) in revenue


def test_load_audit(drop):
    got = {(r.stage, r.table_name): r.row_count for r in audits.load_audit(drop).collect()}
    assert got[("raw", "orders")] == 15
    assert got[("clean", "orders")] == 11
    assert got[("production", "orders")] == 9
    assert got[("star", "fct_orders")] == 8
    assert got[("production", "trailers")] == 3
    assert got[("star", "dim_trailer")] == 2
    assert len(got) == 20


def test_star_keys_are_consistent(drop):
    s = star.star_schema(drop)
    fact = s.fct_orders.collect()
    cust = {r.customer_key for r in s.dim_customer.collect()}
    trl = {r.trailer_key for r in s.dim_trailer.collect()}
    assert all(r.customer_key in cust for r in fact)
    assert {r.trailer_key for r in fact if r.trailer_key is not None} <= trl
    by_id = {r.order_id: r for r in fact}
    assert by_id[3].trailer_key is None and by_id[2].trailer_key is not None
    assert s.dim_trailer.filter("trailer_id = 1").first().registry_number == "7"
    assert s.dim_date.count() == (D(2026, 7, 1) - D(2022, 7, 1)).days + 1


def test_cleaning_is_idempotent(spark, drop):
    once = quality.clean_and_validate(drop)
    twice = quality.clean_and_validate(once)
    assert sorted(once.orders.collect()) == sorted(twice.orders.collect())


def test_month_without_customers_removes_every_line(spark):
    from tests.edge import frame

    orders = frame(spark, "orders", [(1, "paid", D(2025, 6, 1), None, None, None, 1)])
    drop = edge_drop(spark).with_tables(customers=frame(spark, "customers", []), orders=orders)
    assert quality.clean_orders_required_refs(drop).count() == 0


def test_duplicate_dimension_id_fails(spark):
    from tests.edge import CUSTOMERS, frame

    drop = edge_drop(spark).with_tables(
        customers=frame(spark, "customers", CUSTOMERS + [(1, "Ann", "Again", "active")]))
    with pytest.raises(Exception, match="duplicate customer id"):
        star.fact_lines(drop).collect()


def test_registry_beyond_32_bits_fails(spark):
    from tests.edge import frame

    trailers = frame(spark, "trailers", [(1, "4294967296", "available", None, None)])
    with pytest.raises(Exception, match="32-bit"):
        promote.promote_trailers(quality.clean_trailers(trailers)).collect()


def test_month_with_zero_revenue_has_null_share(spark):
    from tests.edge import frame

    fuel = frame(spark, "fuel", [(1, "PB95", 0, 659, D(2025, 6, 1))])
    orders = frame(spark, "orders", [(1, "completed", D(2025, 6, 3), 1, None, None, 1)])
    drop = edge_drop(spark).with_tables(fuel=fuel, orders=orders)
    got = reports.top_weeks_revenue(star.fact_lines(drop)).collect()
    assert len(got) == 1 and got[0].percentage_of_month is None
    assert M == got[0].drop_month
