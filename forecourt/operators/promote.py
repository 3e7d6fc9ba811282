"""Promotion of cleaned staging tables to the production layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.quality import (
    ORDER_COLUMNS,
    clean_parents,
    fails_promotion,
    order_refs,
    registry_is_promotable,
)
from forecourt.sources.tables import Drop

INT_MAX = 2147483647


def promote_customers(clean_customers: DataFrame, scope: str = "drop_month") -> DataFrame:
    return clean_customers.select("customer_id", "first_name", "last_name", "customer_status",
                                  scope)


def promote_products(clean_products: DataFrame, scope: str = "drop_month") -> DataFrame:
    return clean_products.select("product_id", "product_type", "quantity", "price", scope)


def promote_fuel(clean_fuel: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Cleaned fuel transactions without the transaction date."""
    return clean_fuel.select("fuel_id", "fuel_type", "amount", "fuel_price", scope)


def registry_as_int(registry):
    """All-digit registry text as a 32-bit integer; a larger value fails the job."""
    wide = registry.try_cast("bigint")
    overflow = F.raise_error(F.concat(F.lit("registry number out of 32-bit range: "), registry))
    return (F.when(registry.isNull(), F.lit(None).cast("int"))
            .when(wide.isNull() | (wide > F.lit(INT_MAX)), overflow.cast("int"))
            .otherwise(wide.cast("int")))


def promote_trailers(clean_trailers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Trailers whose registry number is absent or all digits, stored as an int."""
    kept = clean_trailers.filter(registry_is_promotable(F.col("registry_number")))
    return kept.select("trailer_id", registry_as_int(F.col("registry_number"))
                       .alias("registry_number"), "trailer_status", "start_date", "end_date",
                       scope)


def promote_orders(drop: Drop, lines: DataFrame | None = None) -> DataFrame:
    """Order lines that pass cleaning and whose parents exist in production.

    A line needs its customer and fuel transaction in production, and its
    trailer and product each absent or in production, all of its own drop.
    Passing these checks implies passing the three cleaning rules, so one
    lookup per parent answers both stages.  ``lines`` are the order lines with
    their references, if already looked up.
    """
    refs = lines
    if refs is None:
        refs = order_refs(drop.orders, clean_parents(drop), customer_columns=(),
                          fuel_columns=(), product_columns=())
    return refs.filter(~fails_promotion()).select(*ORDER_COLUMNS, drop.scope)


def production(drop: Drop, lines: DataFrame | None = None) -> Drop:
    """The production layer of a drop: promoted parents and promoted orders."""
    parents = clean_parents(drop)
    return Drop(customers=promote_customers(parents.customers, drop.scope),
                fuel=promote_fuel(parents.fuel, drop.scope),
                trailers=promote_trailers(parents.trailers, drop.scope),
                products=promote_products(parents.products, drop.scope),
                orders=promote_orders(drop, lines), scope=drop.scope)


# --- DuckDB SQL stating the same results (used by the tests) ----------------

PROMOTE_MASTER_DATA_SQL = """
SELECT customer_id, first_name, last_name, customer_status, drop_month
FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
"""

PROMOTE_FUEL_SQL = """
SELECT fuel_id, fuel_type, amount, fuel_price, drop_month FROM raw_fuel
WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL
"""

PROMOTE_TRAILERS_SQL = """
SELECT trailer_id, CAST(registry_number AS INTEGER) AS registry_number, trailer_status,
       start_date, end_date, drop_month
FROM raw_trailers
WHERE trailer_status IS NOT NULL
  AND (trailer_status IN ('rented', 'reserved')
       AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE
  AND (registry_number IS NULL OR regexp_full_match(registry_number, '[0-9]+'))
"""
