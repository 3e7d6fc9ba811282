"""Star schema: five dimensions and the order-grain fact.

Each drop is its own run with run date ``as_of`` = the first day of the
month after its ``drop_month``.  The fact keeps order lines that reach
production, costs them exactly in decimals, keeps those dated inside the
run's calendar and points them at their dimension rows.

``fact_lines`` is the fact before surrogate keys, carrying the dimension
attributes the reports need (names, fuel type, product category); report
queries start from it and never pay for key generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    MONEY,
    as_of_date,
    calendar_end,
    calendar_start,
    date_key,
    drop_where,
    exact_product_to_money,
    full_name,
    minor_to_money,
    money,
)
from forecourt.operators.joins import lookup
from forecourt.operators.keys import with_surrogate_key
from forecourt.operators.promote import registry_as_int
from forecourt.operators.quality import (
    clean_parents,
    fails_promotion,
    order_refs,
    registry_is_promotable,
)
from forecourt.schemas import CAR_MAINTENANCE_PRODUCTS
from forecourt.sources.tables import Drop

TRAILER_FEE = "50.00"


# --- dimensions -------------------------------------------------------------

def dim_customer(customers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Production customers with ``full_name`` and ``is_active``."""
    keys = ["customer_key"] if "customer_key" in customers.columns else []
    return customers.select(
        *keys, "customer_id", "first_name", "last_name", "customer_status",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        (F.col("customer_status") == F.lit("active")).alias("is_active"), scope)


def product_category(product_type) -> F.Column:
    """'Car Maintenance' for the three car products, else 'Convenience Items'."""
    return F.when(product_type.isin(CAR_MAINTENANCE_PRODUCTS), F.lit("Car Maintenance")) \
        .otherwise(F.lit("Convenience Items"))


def dim_product(products: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Production products with the price in major units and a category."""
    keys = ["product_key"] if "product_key" in products.columns else []
    return products.select(*keys, "product_id", "product_type",
                           minor_to_money(F.col("price")).alias("price"),
                           product_category(F.col("product_type")).alias("category"), scope)


def dim_trailer(trailers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Promoted trailers that have a registry number, as decimal text."""
    keys = ["trailer_key"] if "trailer_key" in trailers.columns else []
    return trailers.filter(F.col("registry_number").isNotNull()).select(
        *keys, "trailer_id", F.col("registry_number").cast("string").alias("registry_number"),
        "trailer_status", (F.col("trailer_status") == F.lit("available")).alias("is_available"),
        scope)


def dim_fuel(fuel: DataFrame, scope: str = "drop_month") -> DataFrame:
    """One row per promoted fuel transaction, price per litre in major units."""
    keys = ["fuel_key"] if "fuel_key" in fuel.columns else []
    return fuel.select(*keys, "fuel_id", "fuel_type",
                       minor_to_money(F.col("fuel_price")).alias("price_per_liter"), scope)


def date_attributes(day) -> list:
    return [date_key(day).alias("date_key"), day.alias("full_date"),
            F.dayofmonth(day).alias("day"), F.month(day).alias("month"),
            F.year(day).alias("year"), F.quarter(day).alias("quarter"),
            F.weekday(day).alias("day_of_week"),
            F.date_format(day, "EEEE").alias("day_name"),
            F.date_format(day, "MMMM").alias("month_name"),
            (F.weekday(day) >= 5).alias("is_weekend")]


def dim_date(months: DataFrame) -> DataFrame:
    """The calendar of each drop month: as_of minus 3 years to as_of plus 365 days.

    ``months`` holds distinct ``drop_month`` values, so the output has about
    1,462 rows per month whatever the data volume.  ``day_of_week`` counts
    from Monday = 0; names are full English words.
    """
    as_of = as_of_date(F.col("drop_month"))
    days = months.select("drop_month", F.explode(
        F.sequence(calendar_start(as_of), calendar_end(as_of))).alias("_day"))
    return days.select("drop_month", *date_attributes(F.col("_day")))


# --- surrogate keys ---------------------------------------------------------

ENTITIES = {"dim_customer": "customers", "dim_fuel": "fuel", "dim_product": "products",
            "dim_trailer": "trailers"}
KEYS = {"customers": ("customer_key", "customer_id"), "fuel": ("fuel_key", "fuel_id"),
        "products": ("product_key", "product_id"), "trailers": ("trailer_key", "trailer_id")}


def keyed_parent(parents: Drop, table: str, taken: DataFrame | None = None) -> DataFrame:
    """One cleaned parent table with its surrogate keys.

    Exactly the rows of the dimension are numbered: trailers that are not
    registered or not promoted have no key.  ``taken`` are the keyed rows that the
    drop has already, if these come late.
    """
    rows, (key, natural_id) = parents.table(table), KEYS[table]
    if table != "trailers":
        return with_surrogate_key(rows, key, natural_id, parents.scope, taken)
    registry = F.col("registry_number")
    registered = registry.isNotNull() & registry_is_promotable(registry)
    return with_surrogate_key(rows.filter(registered), key, natural_id, parents.scope, taken).unionByName(
        drop_where(rows, registered).withColumn(key, F.lit(None).cast("bigint")))


def keyed_parents(drop: Drop) -> Drop:
    """Cleaned parents with surrogate keys."""
    parents = clean_parents(drop)
    return parents.with_tables(**{table: keyed_parent(parents, table) for table in KEYS})


def dimension(parents: Drop, name: str) -> DataFrame:
    """One entity dimension from keyed, cleaned parents."""
    scope, rows = parents.scope, parents.table(ENTITIES[name])
    if name == "dim_customer":
        return dim_customer(rows, scope)
    if name == "dim_fuel":
        return dim_fuel(rows, scope)
    if name == "dim_product":
        return dim_product(rows, scope)
    number = registry_as_int(F.col("registry_number"))
    return dim_trailer(rows.filter("trailer_key is not null").withColumn("registry_number", number), scope)


def keyed_dimension(drop: Drop, name: str) -> DataFrame:
    """One dimension with surrogate keys, built from the drop's cleaned parents."""
    parents = clean_parents(drop)
    table = ENTITIES[name]
    return dimension(parents.with_tables(**{table: keyed_parent(parents, table)}), name)


SURROGATE_KEYS = [("customer", "dim_customer", "customer_id", "customer_key"),
                  ("fuel", "dim_fuel", "fuel_id", "fuel_key"),
                  ("product", "dim_product", "product_id", "product_key"),
                  ("trailer", "dim_trailer", "trailer_id", "trailer_key")]


def surrogate_key_table(drop: Drop) -> DataFrame:
    """Every dimension row's natural id and surrogate key, one dimension after another."""
    out = None
    for label, name, id_col, key_col in SURROGATE_KEYS:
        part = keyed_dimension(drop, name).select(
            F.lit(label).alias("dimension"), "drop_month",
            F.col(id_col).alias("natural_id"), F.col(key_col).alias("surrogate_key"))
        out = part if out is None else out.unionByName(part)
    return out


# --- fact -------------------------------------------------------------------

def promoted_lines(drop: Drop, parents: Drop | None = None, keyed: bool = False) -> DataFrame:
    """Production order lines with fuel, product and customer attributes."""
    parents = parents or clean_parents(drop)
    refs = order_refs(drop.orders, parents,
                      customer_columns=("first_name", "last_name"),
                      fuel_columns=("fuel_type", "amount", "fuel_price"),
                      product_columns=("product_type", "price"), keyed=keyed, read_once=True)
    return refs.filter(~fails_promotion())


def order_enrich(drop: Drop) -> DataFrame:
    """Each production order line with its fuel transaction and product."""
    return promoted_lines(drop).select(
        drop.scope, "order_id", "order_status", "order_date", "customer_id", "trailer_id",
        "product_id", "fuel_id", "fuel_type", "amount", "fuel_price", "product_type", "price")


# What costs are made from; a job that stores looked-up lines needs no other attribute of their parents.
COST_SOURCES = {"customer_columns": (), "fuel_columns": ("amount", "fuel_price"), "product_columns": ("price",)}


def cost_columns(trailer_fee: str = TRAILER_FEE) -> list:
    """Exact order costs over enriched lines.

    Fuel is charged amount x price / 100 in full for every order sharing the
    transaction; one unit of product; a flat fee when a trailer is named.
    """
    fuel_cost = exact_product_to_money(F.col("amount"), F.col("fuel_price"))
    product_cost = F.coalesce(minor_to_money(F.col("price")), money(F.lit(0)))
    trailer_cost = F.when(F.col("trailer_id").isNotNull(), money(F.lit(trailer_fee))) \
        .otherwise(money(F.lit(0)))
    return [money(F.col("amount")).alias("fuel_amount"), fuel_cost.alias("fuel_cost"),
            product_cost.alias("product_cost"), trailer_cost.alias("trailer_cost"),
            money(fuel_cost + product_cost + trailer_cost).alias("total_cost")]


def costed_lines(lines: DataFrame) -> DataFrame:
    return lines.select("*", *cost_columns())


def order_costing(drop: Drop) -> DataFrame:
    costed = costed_lines(promoted_lines(drop))
    return costed.select(drop.scope, "order_id", "order_status", "order_date", "fuel_amount",
                         "fuel_cost", "product_cost", "trailer_cost", "total_cost")


def in_calendar(day, drop_month) -> F.Column:
    """Whether a day lies in the calendar of the run for ``drop_month``."""
    as_of = as_of_date(drop_month)
    return day.isNotNull() & day.between(calendar_start(as_of), calendar_end(as_of))


def dated_lines(costed: DataFrame) -> DataFrame:
    """Costed lines dated inside their run's calendar, with the date key.

    The calendar is a contiguous range of days, so membership is a range
    test and the key is computed from the date; no join with the calendar
    table is needed.
    """
    return costed.filter(in_calendar(F.col("order_date"), F.col("drop_month"))) \
        .withColumn("date_key", date_key(F.col("order_date")))


def date_key_lookup(drop: Drop) -> DataFrame:
    dated = dated_lines(costed_lines(promoted_lines(drop)))
    return dated.select(drop.scope, "order_id", "order_date", "date_key", "total_cost")


def fact_lines(drop: Drop) -> DataFrame:
    """Fact rows without surrogate keys, with the attributes reports need."""
    dated = dated_lines(costed_lines(promoted_lines(drop)))
    month = [] if drop.scope == "drop_month" else ["drop_month"]
    return dated.select(
        drop.scope, *month, "order_id", "order_status", "order_date", "date_key", "customer_id",
        "trailer_id", "product_id", "fuel_id", "first_name", "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "fuel_type", "product_type",
        F.when(F.col("product_id").isNotNull(), product_category(F.col("product_type")))
        .alias("category"),
        "fuel_amount", "fuel_cost", "product_cost", "trailer_cost", "total_cost")


FACT_COLUMNS = ["order_id", "date_key", "customer_key", "product_key", "trailer_key",
                "fuel_key", "order_status", "order_date", "fuel_amount", "fuel_cost",
                "product_cost", "trailer_cost", "total_cost"]


@dataclass(frozen=True)
class Star:
    dim_customer: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_trailer: DataFrame
    dim_fuel: DataFrame
    fct_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_date": self.dim_date,
                "dim_product": self.dim_product, "dim_trailer": self.dim_trailer,
                "dim_fuel": self.dim_fuel, "fct_orders": self.fct_orders}


def star_schema(drop: Drop, parents: Drop | None = None,
                lines: DataFrame | None = None) -> Star:
    """Dimensions with surrogate keys and the keyed order fact.

    ``parents`` and ``lines`` are the keyed parents and the order lines looked
    up in them, if a job has them already.
    """
    parents = parents or keyed_parents(drop)
    dims = {name: dimension(parents, name) for name in ENTITIES}
    lines = promoted_lines(drop, parents, keyed=True) if lines is None \
        else lines.filter(~fails_promotion())
    fact = dated_lines(costed_lines(lines)).select(*dict.fromkeys([drop.scope, "drop_month"]), *FACT_COLUMNS)
    months = drop.orders.select("drop_month").distinct()
    return Star(dim_customer=dims["dim_customer"], dim_date=dim_date(months),
                dim_product=dims["dim_product"], dim_trailer=dims["dim_trailer"],
                dim_fuel=dims["dim_fuel"], fct_orders=fact)


def fct_orders(drop: Drop) -> DataFrame:
    return star_schema(drop).fct_orders


SALES_COLUMNS = ["drop_month", "order_id", "order_status", "order_date", "day_name", "is_weekend", "customer_id",
                 "full_name", "fuel_id", "fuel_type", "price_per_liter", "fuel_amount", "product_id", "product_type",
                 "category", "trailer_id", "registry_number", "fuel_cost", "product_cost", "trailer_cost", "total_cost"]


def flat_sales(star: Star) -> DataFrame:
    """One flat row per fact row, with the details of the dimension rows that its keys lead to.

    A null key gives nulls.  Lines without a product or trailer are spread over
    all tasks instead of meeting at the null key.
    """
    rows = star.fct_orders
    for name, details in [("customer", ["customer_id", "full_name"]), ("fuel", ["fuel_id", "fuel_type", "price_per_liter"]),
                          ("trailer", ["trailer_id", "registry_number"]), ("date", ["day_name", "is_weekend"]),
                          ("product", ["product_id", "product_type", "category"])]:
        # Only the product catalogue has a fixed size per month; the planner decides about the others.
        rows = lookup(rows, getattr(star, f"dim_{name}"), "drop_month", f"{name}_key", f"{name}_key", details,
                      "_found", name, ["drop_month", "order_id"], broadcast_parent=name == "product").drop("_found")
    return rows.select(SALES_COLUMNS)


__all__ = ["MONEY", "Star", "date_key_lookup", "dim_customer", "dim_date", "dim_fuel",
           "dim_product", "dim_trailer", "dimension", "fact_lines", "fct_orders",
           "keyed_parents", "order_costing", "order_enrich", "star_schema"]


# --- DuckDB SQL stating the same results (used by the tests) ----------------
# Order lines are judged with correlated IN / NOT IN subqueries, costed with
# exact decimal multiplication, and dated with interval arithmetic.

FACT_LINES_CTE = """
cc AS (SELECT * FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
cf AS (SELECT * FROM raw_fuel
       WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL),
ct AS (SELECT * FROM raw_trailers
       WHERE trailer_status IS NOT NULL
         AND (trailer_status IN ('rented', 'reserved')
              AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE),
cp AS (SELECT * FROM raw_products WHERE (quantity < 0 OR price <= 0) IS NOT TRUE),
pt AS (SELECT * FROM ct
       WHERE registry_number IS NULL OR regexp_full_match(registry_number, '[0-9]+')),
po AS (SELECT * FROM raw_orders o
       WHERE o.customer_id IN (SELECT customer_id FROM cc WHERE cc.drop_month = o.drop_month)
         AND o.fuel_id IN (SELECT fuel_id FROM cf WHERE cf.drop_month = o.drop_month)
         AND (o.trailer_id IS NULL
              OR o.trailer_id IN (SELECT trailer_id FROM pt WHERE pt.drop_month = o.drop_month))
         AND (o.product_id IS NULL
              OR o.product_id IN (SELECT product_id FROM cp WHERE cp.drop_month = o.drop_month))),
enriched AS (
  SELECT po.drop_month, po.order_id, po.order_status, po.order_date, po.customer_id,
         po.trailer_id, po.product_id, po.fuel_id, cc.first_name, cc.last_name,
         cc.first_name || ' ' || cc.last_name AS full_name,
         cf.fuel_type, cf.amount, cf.fuel_price, cp.product_type, cp.price,
         CAST(cf.amount AS DECIMAL(18,2)) AS fuel_amount,
         CAST(CAST(cf.amount AS DECIMAL(38,0)) * cf.fuel_price * 0.01 AS DECIMAL(18,2)) AS fuel_cost,
         CAST(COALESCE(CAST(cp.price AS DECIMAL(38,0)) * 0.01, 0) AS DECIMAL(18,2)) AS product_cost,
         CAST(CASE WHEN po.trailer_id IS NOT NULL THEN 50 ELSE 0 END AS DECIMAL(18,2)) AS trailer_cost,
         CASE WHEN cp.product_id IS NULL THEN NULL
              WHEN cp.product_type IN ('engine oil', 'windshield fluid', 'car bulb')
              THEN 'Car Maintenance' ELSE 'Convenience Items' END AS category,
         CAST(strptime(po.drop_month || '_01', '%Y_%m_%d') AS DATE) + INTERVAL 1 MONTH AS as_of
  FROM po
  JOIN cf ON cf.drop_month = po.drop_month AND cf.fuel_id = po.fuel_id
  JOIN cc ON cc.drop_month = po.drop_month AND cc.customer_id = po.customer_id
  LEFT JOIN cp ON cp.drop_month = po.drop_month AND cp.product_id = po.product_id),
fact AS (
  SELECT *, CAST(fuel_cost + product_cost + trailer_cost AS DECIMAL(18,2)) AS total_cost,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS BIGINT)
           AS date_key
  FROM enriched
  WHERE order_date IS NOT NULL
    AND order_date BETWEEN CAST(as_of - INTERVAL 36 MONTH AS DATE)
                       AND CAST(as_of + INTERVAL 365 DAY AS DATE))
"""

PROMOTE_ORDERS_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT order_id, order_status, order_date, customer_id, trailer_id, product_id, fuel_id,
       drop_month FROM po
"""

ORDER_ENRICH_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT drop_month, order_id, order_status, order_date, customer_id, trailer_id, product_id,
       fuel_id, fuel_type, amount, fuel_price, product_type, price FROM enriched
"""

ORDER_COSTING_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT drop_month, order_id, order_status, order_date, fuel_amount, fuel_cost, product_cost,
       trailer_cost, CAST(fuel_cost + product_cost + trailer_cost AS DECIMAL(18,2)) AS total_cost
FROM enriched
"""

DATE_KEY_LOOKUP_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT drop_month, order_id, order_date, date_key, total_cost FROM fact
"""

FACT_OUTPUT_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT drop_month, order_id, order_status, order_date, fuel_amount, fuel_cost, product_cost,
       trailer_cost, total_cost FROM fact
"""

CUSTOMER_LIFETIME_SPEND_SQL = f"""
WITH {FACT_LINES_CTE},
done AS (SELECT * FROM fact WHERE order_status = 'completed')
SELECT full_name, CAST(SUM(total_cost) AS DECIMAL(18,2)) AS total_spend, COUNT(*) AS order_lines,
       COUNT(DISTINCT drop_month) AS drop_months,
       (SELECT MAX(n) FROM (SELECT COUNT(DISTINCT customer_id) AS n FROM done p
                            WHERE p.full_name = done.full_name GROUP BY p.drop_month)) AS people_at_least
FROM done GROUP BY full_name
"""

DIM_DATE_SQL = """
WITH days AS (
  SELECT drop_month, CAST(unnest(generate_series(as_of - INTERVAL 3 YEAR, as_of + INTERVAL 365 DAY,
                                                 INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT drop_month,
               strptime(drop_month || '_01', '%Y_%m_%d') + INTERVAL 1 MONTH AS as_of FROM raw_orders))
SELECT drop_month, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date, day(d) AS day,
       month(d) AS month, year(d) AS year, quarter(d) AS quarter, isodow(d) - 1 AS day_of_week,
       dayname(d) AS day_name, monthname(d) AS month_name, isodow(d) > 5 AS is_weekend
FROM days
"""

SALES_EXTRACT_SQL = f"""
WITH {FACT_LINES_CTE}
SELECT f.drop_month, order_id, order_status, order_date, dayname(order_date) AS day_name,
       isodow(order_date) > 5 AS is_weekend, customer_id, full_name, fuel_id, fuel_type,
       CAST(CAST(fuel_price AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price_per_liter, fuel_amount,
       product_id, product_type, category, pt.trailer_id,
       CAST(CAST(pt.registry_number AS INTEGER) AS VARCHAR) AS registry_number,
       fuel_cost, product_cost, trailer_cost, total_cost
FROM fact f LEFT JOIN pt ON pt.drop_month = f.drop_month AND pt.trailer_id = f.trailer_id
 AND pt.registry_number IS NOT NULL
"""
