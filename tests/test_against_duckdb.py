"""Each query against DuckDB SQL that states its result, on the smallest test tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from forecourt.operators import audits, dashboard, insights, profile, promote, quality, reports, star
from forecourt.plans import catalog

CASES = {
    "clean_customers": (catalog.clean_customers, quality.CLEAN_CUSTOMERS_SQL),
    "clean_fuel": (catalog.clean_fuel, quality.CLEAN_FUEL_SQL),
    "clean_trailer_status": (catalog.clean_trailer_status, quality.CLEAN_TRAILER_STATUS_SQL),
    "clean_trailer_period": (catalog.clean_trailer_period, quality.CLEAN_TRAILER_PERIOD_SQL),
    "clean_products": (catalog.clean_products, quality.CLEAN_PRODUCTS_SQL),
    "clean_orders_required_refs": (catalog.clean_orders_required_refs,
                                   quality.CLEAN_ORDERS_REQUIRED_REFS_SQL),
    "clean_orders_trailer_ref": (catalog.clean_orders_trailer_ref,
                                 quality.CLEAN_ORDERS_TRAILER_REF_SQL),
    "clean_orders_product_ref": (catalog.clean_orders_product_ref,
                                 quality.CLEAN_ORDERS_PRODUCT_REF_SQL),
    "clean_and_validate": (catalog.clean_and_validate, quality.CLEAN_AND_VALIDATE_SQL),
    "promote_master_data": (catalog.promote_master_data, promote.PROMOTE_MASTER_DATA_SQL),
    "promote_fuel": (catalog.promote_fuel, promote.PROMOTE_FUEL_SQL),
    "promote_trailers": (catalog.promote_trailers, promote.PROMOTE_TRAILERS_SQL),
    "promote_orders": (catalog.promote_orders, star.PROMOTE_ORDERS_SQL),
    "order_enrich": (catalog.order_enrich, star.ORDER_ENRICH_SQL),
    "order_costing": (catalog.order_costing, star.ORDER_COSTING_SQL),
    "date_key_lookup": (catalog.date_key_lookup, star.DATE_KEY_LOOKUP_SQL),
    "rolling_orders_sum": (catalog.rolling_orders_sum, reports.ROLLING_ORDERS_SUM_SQL),
    "top_customers": (catalog.top_customers, reports.TOP_CUSTOMERS_SQL),
    "top_fuel_revenue": (catalog.top_fuel_revenue, reports.TOP_FUEL_REVENUE_SQL),
    "top_spenders": (catalog.top_spenders, reports.TOP_SPENDERS_SQL),
    "top_weeks_orders": (catalog.top_weeks_orders, reports.TOP_WEEKS_ORDERS_SQL),
    "top_weeks_revenue": (catalog.top_weeks_revenue, reports.TOP_WEEKS_REVENUE_SQL),
    "top_spenders_by_customer": (catalog.top_spenders_by_customer,
                                 reports.TOP_SPENDERS_BY_CUSTOMER_SQL),
    "weekly_order_count": (catalog.weekly_order_count, reports.WEEKLY_ORDER_COUNT_SQL),
    "monthly_kpis": (catalog.monthly_kpis, reports.MONTHLY_KPIS_SQL),
    "product_revenue_by_category": (catalog.product_revenue_by_category,
                                    reports.PRODUCT_REVENUE_BY_CATEGORY_SQL),
    "revenue_by_quarter": (catalog.revenue_by_quarter, reports.REVENUE_BY_QUARTER_SQL),
    "revenue_by_weekday": (catalog.revenue_by_weekday, reports.REVENUE_BY_WEEKDAY_SQL),
    "fleet_customer_share": (catalog.fleet_customer_share, reports.FLEET_CUSTOMER_SHARE_SQL),
    "month_over_month_revenue": (catalog.month_over_month_revenue,
                                 reports.MONTH_OVER_MONTH_REVENUE_SQL),
    "dash_fuel_revenue": (catalog.dash_fuel_revenue, dashboard.DASH_FUEL_REVENUE_SQL),
    "dash_orders_per_week": (catalog.dash_orders_per_week, dashboard.DASH_ORDERS_PER_WEEK_SQL),
    "dash_weekly_revenue": (catalog.dash_weekly_revenue, dashboard.DASH_WEEKLY_REVENUE_SQL),
    "dash_customer_trend": (catalog.dash_customer_trend, dashboard.DASH_CUSTOMER_TREND_SQL),
    "dash_date_slicer": (catalog.dash_date_slicer, dashboard.DASH_DATE_SLICER_SQL),
    "dash_name_slicer": (catalog.dash_name_slicer, dashboard.DASH_NAME_SLICER_SQL),
    "rejected_orders": (catalog.rejected_orders, audits.REJECTED_ORDERS_SQL),
    "drop_month_summary": (catalog.drop_month_summary, audits.DROP_MONTH_SUMMARY_SQL),
    "trailer_fleet_status": (catalog.trailer_fleet_status, audits.TRAILER_FLEET_STATUS_SQL),
    "dim_date": (catalog.dim_date, star.DIM_DATE_SQL),
    "trailer_occupancy": (catalog.trailer_occupancy, insights.TRAILER_OCCUPANCY_SQL),
    "label_variants": (catalog.label_variants, insights.LABEL_VARIANTS_SQL),
    "customer_lifetime_spend": (catalog.customer_lifetime_spend, star.CUSTOMER_LIFETIME_SPEND_SQL),
    "sales_extract": (catalog.sales_extract, star.SALES_EXTRACT_SQL),
    "drop_profile": (catalog.drop_profile, profile.DROP_PROFILE_SQL),
    "fuel_revenue_reconciliation": (catalog.fuel_revenue_reconciliation, insights.FUEL_REVENUE_RECONCILIATION_SQL),
    "products_bought_together": (catalog.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "duplicate_order_lines": (catalog.duplicate_order_lines, audits.DUPLICATE_ORDER_LINES_SQL),
    "late_orders": (catalog.late_orders, audits.LATE_ORDERS_SQL),
    "fuel_price_outliers": (catalog.fuel_price_outliers, audits.FUEL_PRICE_OUTLIERS_SQL),
    "trailer_registry_audit": (catalog.trailer_registry_audit, audits.TRAILER_REGISTRY_AUDIT_SQL),
    "order_status_mix": (catalog.order_status_mix, audits.ORDER_STATUS_MIX_SQL),
    "customer_status_mix": (catalog.customer_status_mix, audits.CUSTOMER_STATUS_MIX_SQL),
    "fuel_volume_by_type": (catalog.fuel_volume_by_type, audits.FUEL_VOLUME_BY_TYPE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v.as_tuple().exponent >= -2 else v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, small_dir, name):
    query, sql = CASES[name]
    df = query(spark, small_dir)
    rel = duck.sql(sql)
    assert df.columns == rel.columns
    assert _sorted(df.collect()) == _sorted(rel.fetchall())
