"""Jobs that write the layers: staging (clean), production, star, archive, extracts.

Tables of an output root (see ``sources.store`` for the folders)::

    clean/<table>           cleaned staging tables
    production/<table>      production tables
    star/<table>            five dimensions, dim_date and fct_orders
    audit/load_audit        row counts per stage and table
    audit/removed           rows that each cleaning rule removed
    quarantine/orders       order lines that never reach the fact, with the reason
    archive/<table>         production rows plus load_date, headed CSV
    extracts                report views as headed CSV, plus _manifest

A month is always replaced, never appended to, and other months are left as
they are.  Every job writes a new run and publishes it at its end in one step,
so a run that fails leaves all tables, views and extracts of the last good one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import as_of_date
from forecourt.operators import audits, promote, quality, star
from forecourt.plans import publish
from forecourt.schemas import RAW_COLUMNS, TABLES
from forecourt.session import checkpoint_dir
from forecourt.sources import landing
from forecourt.sources.files import child_names
from forecourt.sources.store import Run, Store
from forecourt.sources.tables import Drop, read_drop

FACT_OUTPUT = ["drop_month", "order_id", "order_status", "order_date", "fuel_amount",
               "fuel_cost", "product_cost", "trailer_cost", "total_cost"]


def previous_month(as_of: dt.date | str) -> str:
    return landing.previous_month_label(as_of)


def layer_tables(drop: Drop) -> dict[str, DataFrame]:
    """Every table a run writes, keyed ``layer/table``.

    Order lines are looked up in their parents once; all layers start from a
    checkpointed copy of the result.
    """
    out: dict[str, DataFrame] = {}
    parents = star.keyed_parents(drop)
    lines = quality.order_refs(drop.orders, parents, with_scope_flags=True, keyed=True, **star.COST_SOURCES).checkpoint()
    cleaned = quality.clean_and_validate(drop, lines)
    for table in TABLES:
        out[f"clean/{table}"] = cleaned.table(table)
    prod = promote.production(drop, lines)
    for table in TABLES:
        out[f"production/{table}"] = prod.table(table)
    for name, df in star.star_schema(drop, parents, lines).tables().items():
        out[f"star/{name}"] = df
    out["audit/load_audit"] = audits.load_audit(drop, lines)
    return out


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   months: list[str] | None = None) -> Store:
    """Write the tables as one run and publish it; without ``months`` they are replaced whole."""
    run = Run(spark, root, months)
    for name, df in tables.items():
        run.write(name, df)
    return run.publish()


def cleaning_run(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Write the five cleaned tables of every month and what each rule removed.

    Returns the cleaned order lines.
    """
    drop = read_drop(spark, raw_dir)
    checkpoint_dir(spark)
    lines = quality.judged_lines(drop).checkpoint()
    cleaned = quality.clean_and_validate(drop, lines)
    tables = {f"clean/{t}": cleaned.table(t) for t in TABLES}
    return publish_tables(spark, {**tables, "audit/removed": quality.removed_counts(drop, lines)},
                          root).read("clean/orders")


def quarantine_orders(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Write the order lines that never reach the fact, each with its reason."""
    rejected = audits.rejected_orders(read_drop(spark, raw_dir))
    return publish_tables(spark, {"quarantine/orders": rejected}, root).read("quarantine/orders")


def promote_master_data(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Write production customers and products of every month; returns the customers."""
    drop = read_drop(spark, raw_dir)
    tables = {"production/products": promote.promote_products(quality.clean_products(drop.products)),
              "production/customers": promote.promote_customers(quality.clean_customers(drop.customers))}
    return publish_tables(spark, tables, root).read("production/customers")


def require_month(drop: Drop, month: str) -> None:
    if not drop.orders.filter(F.col("drop_month") == F.lit(month)).select("order_id") \
            .limit(1).collect():
        raise ValueError(f"no raw orders for drop month {month}")


def load_layers(spark: SparkSession, raw_dir: str, root: str, months: list[str] | None) -> Run:
    """A run with the clean, production, star and audit tables of the given months (all if None)."""
    run = Run(spark, root, months)
    for name, df in layer_tables(read_drop(spark, raw_dir, months)).items():
        run.write(name, df)
    return run


def archive_production(run: Run, months: list[str] | None = None) -> None:
    """Headed CSV of each production table plus load_date = as_of, one folder per month.

    A month whose table is empty gets a header-only file.
    """
    for table in TABLES:
        run.write_csv_copy(f"archive/{table}", f"production/{table}",
                           lambda rows: rows.withColumn("load_date", as_of_date(F.col("drop_month"))), months)


def export_run(run: Run) -> tuple[list, DataFrame]:
    """Write the report views over the run's own star tables as extracts, with a manifest."""
    folder = run.extracts_folder()
    queries = publish.view_queries(run.relations("star"))
    results = publish.export_views(run.spark, folder, queries={n: q for n, q in queries.items() if q})
    return results, publish.manifest(run.spark, results, folder)


def fact_output(store: Store, months: list[str] | None = None) -> DataFrame:
    return store.read("star/fct_orders", months).select(*FACT_OUTPUT)


def monthly_run(spark: SparkSession, raw_dir: str, root: str, as_of: dt.date | str,
                export: bool = True) -> DataFrame:
    """One drop month from raw tables to every layer, views, archive and extracts.

    If any part fails, one view's extract included, nothing of the run is published.
    """
    month = previous_month(as_of)
    require_month(read_drop(spark, raw_dir, [month]), month)
    run = load_layers(spark, raw_dir, root, [month])
    archive_production(run, [month])
    if export:
        results, _ = export_run(run)
        failed = [r.view_name for r in results if not r.exported]
        if failed:
            raise RuntimeError(f"no extract of {', '.join(failed)}; the run of {month} is not published")
    store = run.publish()
    if export:
        publish.publish_views(spark, store.relations("star"))
    return fact_output(store, [month])


def backfill_months(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Every drop month at once, each isolated by month; returns all fact rows."""
    store = load_layers(spark, raw_dir, root, None).publish()
    publish.publish_views(spark, store.relations("star"))
    return fact_output(store)


def full_refresh(spark: SparkSession, raw_dir: str, root: str, month: str) -> DataFrame:
    """Load a month twice; the second run replaces the first.  Returns its production customers."""
    for _ in range(2):
        store = load_layers(spark, raw_dir, root, [month]).publish()
    return store.read("production/customers", [month]).select(
        "customer_id", "first_name", "last_name", "customer_status", "drop_month")


def promote_to_production(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Write the production layer of every month; returns the production order lines."""
    prod = promote.production(read_drop(spark, raw_dir))
    store = publish_tables(spark, {f"production/{t}": prod.table(t) for t in TABLES}, root)
    return store.read("production/orders").select(
        "order_id", "order_status", "order_date", "customer_id", "trailer_id", "product_id",
        "fuel_id", "drop_month")


STAR_TABLES = ["dim_customer", "dim_date", "dim_product", "dim_trailer", "dim_fuel",
               "fct_orders"]


def star_schema_load(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Write the star schema of every month; returns row counts per month and table."""
    drop = read_drop(spark, raw_dir)
    tables = star.star_schema(drop).tables()
    store = publish_tables(spark, {f"star/{n}": df for n, df in tables.items()}, root)
    counts = reduce(DataFrame.unionByName, [
        store.read(f"star/{name}").groupBy("drop_month").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit(name)) for name in STAR_TABLES])
    names = F.array(*[F.lit(n) for n in STAR_TABLES])
    grid = drop.orders.select("drop_month").distinct() \
        .select("drop_month", F.explode(names).alias("table_name"))
    return grid.join(counts, ["drop_month", "table_name"], "left").select(
        "drop_month", "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def archived(store: Store, table: str) -> DataFrame:
    """Archived production rows with their types; the drop month is the one before ``load_date``."""
    return store.read(f"archive/{table}").withColumn(
        "drop_month", F.date_format(F.add_months("load_date", -1), "yyyy_MM"))


def archive_months(spark: SparkSession, raw_dir: str, root: str) -> Store:
    """Write and archive the production tables of every month that has raw orders."""
    drop = read_drop(spark, raw_dir)
    months = sorted(r.drop_month for r in drop.orders.select("drop_month").distinct().collect())
    prod, run = promote.production(drop), Run(spark, root, months)
    for table in TABLES:
        run.write(f"production/{table}", prod.table(table))
    archive_production(run, months)
    return run.publish()


def snapshot_archive(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Archive the production tables of every month; returns the archived trailers."""
    return archived(archive_months(spark, raw_dir, root), "trailers")


def archived_drop(spark: SparkSession, root: str) -> Drop:
    """The archived production tables of every month, typed like raw ones.

    Fails if an archived month lacks one of its five tables.
    """
    store = Store(spark, root)
    held = {t: {m for m in store.months(f"archive/{t}") if any(
        n.endswith(".csv") for p in store.paths(f"archive/{t}", [m]) for n in child_names(spark, p))}
        if f"archive/{t}" in store.tables else set() for t in TABLES}
    every = {m for t in store.tables if t.startswith("archive/") for m in store.months(t)}
    lacking = sorted(f"{table} of {month}" for table in TABLES for month in every - held[table])
    if lacking or not every:
        raise FileNotFoundError(f"the archive lacks {', '.join(lacking) or 'every table'}")
    tables = {t: archived(store, t) for t in TABLES}
    # What promotion left out or turned into a number, as the star schema expects it.
    tables["fuel"] = tables["fuel"].withColumn("transaction_date", F.lit(None).cast("date"))
    tables["trailers"] = tables["trailers"].withColumn("registry_number", F.col("registry_number").cast("string"))
    return Drop(**{t: df.select(*RAW_COLUMNS[t], "drop_month") for t, df in tables.items()})


def archive_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema of every archived month from its CSV files alone, and publish it.

    Returns the fact rows with the buyer's name.
    """
    tables = star.star_schema(archived_drop(spark, root)).tables()
    store = publish_tables(spark, {f"star/{n}": df for n, df in tables.items()}, root)
    names = store.read("star/dim_customer").select("customer_key", "full_name")
    return store.read("star/fct_orders").join(names, "customer_key").select(
        *FACT_OUTPUT[:4], "full_name", *FACT_OUTPUT[4:])


def dashboard_refresh(spark: SparkSession, root: str) -> tuple[list, DataFrame]:
    """Export-only run over the stored star schema: publish the views, then write extracts and a manifest."""
    run = Run(spark, root)
    publish.publish_views(spark, run.relations("star"))
    folder = run.extracts_folder()
    results = publish.export_views(spark, folder)
    summary = publish.manifest(spark, results, folder)
    run.publish()
    return results, summary


def landing_stage_load(spark: SparkSession, files: DataFrame, root: str,
                       as_of: dt.date | str) -> DataFrame:
    """Load one month's landed folders into staging tables with lineage.

    Writes one staging table per known file name (with ``source_file`` and
    ``source_path``), the rejected records with their file and raw text, and
    the per-file report (skipped files with their reason, loaded and total
    records).  Returns the staged order rows.
    """
    scanned = landing.month_scan(files, as_of)
    base = f"{root.rstrip('/')}/staging"
    checkpoint_dir(spark)
    records = landing.split_records(landing.known_files(scanned)).checkpoint()
    for table in TABLES:
        landing.accepted_rows(records, table) \
            .withColumn("source_file", landing.file_name(F.col("source_path"))) \
            .write.mode("overwrite").parquet(f"{base}/{table}")
    landing.rejected_records(records).write.mode("overwrite").parquet(f"{base}/_rejects")
    landing.ingest_report(scanned, records).write.mode("overwrite").parquet(f"{base}/_files")
    staged = spark.read.parquet(f"{base}/orders")
    return staged.select("source_path", "order_id", "order_status", "order_date", "customer_id",
                         "trailer_id", "product_id", "fuel_id")
