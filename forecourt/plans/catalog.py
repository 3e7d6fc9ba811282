"""Ready-to-run queries over a folder of raw tables.

Each function takes a session and the folder holding ``raw_*.parquet``
(and ``landing_files.parquet``) and returns a lazy DataFrame.  Every drop
month is processed in the same plan, isolated by ``drop_month`` in all
joins and groupings, with the month's run date ``as_of`` = the first day
of the following month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import approx, audits, dashboard, insights, profile, promote, quality, reports, star
from forecourt.sources.tables import read_drop, read_raw_table

# --- cleaning ----------------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_customers(read_raw_table(spark, data_dir, "customers"))


def clean_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_fuel(read_raw_table(spark, data_dir, "fuel"))


def clean_trailer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_trailer_status(read_raw_table(spark, data_dir, "trailers"))


def clean_trailer_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_trailer_period(read_raw_table(spark, data_dir, "trailers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_products(read_raw_table(spark, data_dir, "products"))


def clean_orders_required_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_orders_required_refs(read_drop(spark, data_dir))


def clean_orders_trailer_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_orders_trailer_ref(read_drop(spark, data_dir))


def clean_orders_product_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_orders_product_ref(read_drop(spark, data_dir))


def clean_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.cleaning_run(spark, data_dir, _root(spark, "clean_and_validate"))


# --- production -------------------------------------------------------------

def promote_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.promote_master_data(spark, data_dir, _root(spark, "promote_master_data"))


def promote_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return promote.promote_fuel(quality.clean_fuel(read_raw_table(spark, data_dir, "fuel")))


def promote_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return promote.promote_trailers(quality.clean_trailers(
        read_raw_table(spark, data_dir, "trailers")))


def promote_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return promote.promote_orders(read_drop(spark, data_dir))


# --- star schema ------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_dimension(read_drop(spark, data_dir), "dim_customer")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of every drop month's run."""
    return star.dim_date(reports.drop_months(read_raw_table(spark, data_dir, "orders")))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_dimension(read_drop(spark, data_dir), "dim_product")


def dim_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_dimension(read_drop(spark, data_dir), "dim_trailer")


def dim_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_dimension(read_drop(spark, data_dir), "dim_fuel")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.surrogate_key_table(read_drop(spark, data_dir))


def order_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.order_enrich(read_drop(spark, data_dir))


def order_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.order_costing(read_drop(spark, data_dir))


def date_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.date_key_lookup(read_drop(spark, data_dir))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fct_orders(read_drop(spark, data_dir))


# --- report views -----------------------------------------------------------

def _fact(spark, data_dir):
    return star.fact_lines(read_drop(spark, data_dir))


def rolling_orders_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_orders_sum(_fact(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_fact(spark, data_dir))


def top_fuel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_fuel_revenue(_fact(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spenders(_fact(spark, data_dir))


def top_weeks_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weeks_orders(_fact(spark, data_dir))


def top_weeks_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weeks_revenue(_fact(spark, data_dir))


def top_spenders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spenders_by_customer(_fact(spark, data_dir))


def weekly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_order_count(_fact(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    drop = read_drop(spark, data_dir)
    return reports.monthly_kpis(star.fact_lines(drop), reports.drop_months(drop.orders))


def product_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_revenue_by_category(_fact(spark, data_dir))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_quarter(_fact(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(_fact(spark, data_dir))


def fleet_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_customer_share(_fact(spark, data_dir))


def month_over_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    drop = read_drop(spark, data_dir)
    return reports.month_over_month_revenue(star.fact_lines(drop),
                                            reports.drop_months(drop.orders))


# --- dashboard --------------------------------------------------------------

def dash_fuel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dash_fuel_revenue(top_fuel_revenue(spark, data_dir))


def dash_orders_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dash_orders_per_week(top_weeks_orders(spark, data_dir))


def dash_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dash_weekly_revenue(top_weeks_revenue(spark, data_dir))


def dash_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dash_customer_trend(rolling_orders_sum(spark, data_dir))


def _offered(rolling: DataFrame, offer, name: str) -> tuple[DataFrame, DataFrame]:
    """The running spend, computed once, and what a slicer over it offers, stored for the dashboard."""
    spark = rolling.sparkSession
    path = f"{_root(spark, name)}/offer"
    rolling = rolling.checkpoint()
    offer(rolling).write.parquet(path)
    return rolling, spark.read.parquet(path)


def dash_date_slicer(spark: SparkSession, data_dir: str, date_from=None,
                     date_to=None) -> DataFrame:
    """Running spend in a range of dates; the slicer's own range, which is stored, unless given."""
    rolling, offer = _offered(rolling_orders_sum(spark, data_dir), dashboard.date_slicer_range, "date_slicer")
    first, last = offer.first()
    return dashboard.dash_date_slicer(rolling, date_from or first, date_to or last)


def dash_name_slicer(spark: SparkSession, data_dir: str,
                     name: str = dashboard.DEFAULT_NAME) -> DataFrame:
    """Running spend of one customer name; the names to choose from are stored."""
    rolling, _ = _offered(rolling_orders_sum(spark, data_dir), dashboard.name_slicer_values, "name_slicer")
    return dashboard.dash_name_slicer(rolling, name)


# --- across months and spellings ---------------------------------------------

def trailer_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.trailer_occupancy(read_raw_table(spark, data_dir, "trailers"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.label_variants(read_drop(spark, data_dir))


def fuel_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.fuel_revenue_reconciliation(read_raw_table(spark, data_dir, "fuel"), _fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.products_bought_together(_fact(spark, data_dir))


def drop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.drop_profile(read_drop(spark, data_dir))


def customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_lifetime_spend(_fact(spark, data_dir))


# --- audits -----------------------------------------------------------------

def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.quarantine_orders(spark, data_dir, _root(spark, "rejected_orders"))


def drop_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.drop_month_summary(read_drop(spark, data_dir))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_order_lines(read_raw_table(spark, data_dir, "orders"))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_orders(read_raw_table(spark, data_dir, "orders"))


def fuel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fuel_price_outliers(read_raw_table(spark, data_dir, "fuel"))


def trailer_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.trailer_registry_audit(read_raw_table(spark, data_dir, "trailers"))


def trailer_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.trailer_fleet_status(promote_trailers(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.order_status_mix(read_raw_table(spark, data_dir, "orders"))


def customer_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = quality.clean_customers(read_raw_table(spark, data_dir, "customers"))
    return audits.customer_status_mix(star.dim_customer(promote.promote_customers(customers)))


def fuel_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    fuel = promote.promote_fuel(quality.clean_fuel(read_raw_table(spark, data_dir, "fuel")))
    return audits.fuel_volume_by_type(fuel)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_audit(read_drop(spark, data_dir))


# --- approximate statistics -------------------------------------------------

def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(read_raw_table(spark, data_dir, "orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_fact(spark, data_dir))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_customers(read_raw_table(spark, data_dir, "orders"))


# --- landing area -----------------------------------------------------------

def latest_landed_as_of(files: DataFrame) -> str:
    """Run date for the newest landed month: the first day of the month after it."""
    from forecourt.sources.landing import path_month

    label = files.select(F.max(path_month(F.col("path"))).alias("m")).first()["m"]
    year, month = int(label[:4]), int(label[5:7])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01"


def month_scan(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    from forecourt.sources import landing
    from forecourt.sources.tables import read_landing_files

    files = read_landing_files(spark, data_dir)
    as_of = as_of or latest_landed_as_of(files)
    return landing.month_scan(files, as_of).select("path", "size_bytes", "modified_at")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.sources import landing
    from forecourt.sources.tables import read_landing_files

    return landing.csv_ingest(read_landing_files(spark, data_dir), "orders")


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.sources import landing
    from forecourt.sources.tables import read_landing_files

    return landing.source_lineage(read_landing_files(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.sources import landing
    from forecourt.sources.tables import read_landing_files

    files = read_landing_files(spark, data_dir)
    root = _root(spark, "ingest_rejects")
    records = landing.split_records(landing.known_files(files)).checkpoint()
    landing.rejected_records(records).write.parquet(f"{root}/rejects")
    return landing.ingest_report(files, records)


# --- streams ----------------------------------------------------------------

def stream_fuel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.session import scratch_path
    from forecourt.streaming import running

    return running.stream_fuel_revenue(spark, data_dir, scratch_path(spark, "stream_fuel_revenue"))


def stream_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.session import scratch_path
    from forecourt.streaming import running

    return running.stream_order_counts(spark, data_dir, scratch_path(spark, "stream_order_counts"))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.session import scratch_path
    from forecourt.streaming import incremental

    return incremental.incremental_refresh(spark, data_dir,
                                           scratch_path(spark, "incremental_refresh"))


def live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.session import scratch_path
    from forecourt.streaming import incremental

    return incremental.live_reports(spark, data_dir, scratch_path(spark, "live_reports"))


# --- jobs that write layers -------------------------------------------------
# Each writes under a new folder of the session's checkpoint location and
# returns the job's result, read back from what it wrote.

def _root(spark: SparkSession, name: str) -> str:
    from forecourt.session import scratch_path

    return scratch_path(spark, name)


def _latest_month_as_of(spark: SparkSession, data_dir: str) -> str:
    orders = read_raw_table(spark, data_dir, "orders")
    label = orders.agg(F.max("drop_month").alias("m")).first()["m"]
    year, month = int(label[:4]), int(label[5:7])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01"


def monthly_run(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    from forecourt.plans import jobs

    as_of = as_of or _latest_month_as_of(spark, data_dir)
    return jobs.monthly_run(spark, data_dir, _root(spark, "monthly_run"), as_of)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.backfill_months(spark, data_dir, _root(spark, "backfill_months"))


def full_refresh(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    from forecourt.plans import jobs

    month = month or jobs.previous_month(_latest_month_as_of(spark, data_dir))
    return jobs.full_refresh(spark, data_dir, _root(spark, "full_refresh"), month)


def promote_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.promote_to_production(spark, data_dir, _root(spark, "promote_to_production"))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.star_schema_load(spark, data_dir, _root(spark, "star_schema_load"))


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs, sales

    root = _root(spark, "sales_extract")
    jobs.star_schema_load(spark, data_dir, root)
    return sales.sales_extract(spark, root)


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    return jobs.snapshot_archive(spark, data_dir, _root(spark, "snapshot_archive"))


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs

    root = _root(spark, "archive_rebuild")
    jobs.archive_months(spark, data_dir, root)
    return jobs.archive_rebuild(spark, root)


def _refreshed(spark: SparkSession, data_dir: str, name: str) -> tuple[list, DataFrame]:
    from forecourt.plans import jobs

    root = _root(spark, name)
    jobs.star_schema_load(spark, data_dir, root)
    return jobs.dashboard_refresh(spark, root)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    results, _ = _refreshed(spark, data_dir, "dashboard_refresh")
    rows = [(r.view_name, r.row_count, r.exported) for r in results]
    return spark.createDataFrame(rows, "view_name string, row_count bigint, succeeded boolean")


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import jobs, publish
    from forecourt.sources.store import Store

    root = _root(spark, "view_publish")
    jobs.star_schema_load(spark, data_dir, root)
    return publish.publish_views(spark, Store(spark, root).relations("star"))


def view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.plans import publish

    return publish.export_table(spark, _refreshed(spark, data_dir, "view_export")[0])


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(spark, data_dir, "export_manifest")[1]


def landing_stage_load(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    from forecourt.plans import jobs
    from forecourt.sources.tables import read_landing_files

    files = read_landing_files(spark, data_dir)
    as_of = as_of or latest_landed_as_of(files)
    return jobs.landing_stage_load(spark, files, _root(spark, "landing_stage_load"), as_of)
