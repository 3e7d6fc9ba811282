"""Data-quality audits and stage counts.

These explain what the cleaning and promotion stages do to a drop: which
order lines never reach the fact and why, repeated and late lines, odd fuel
prices, registry numbers, status spellings, and row counts per layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    exact_product_to_money,
    money,
    month_ordinal,
    pct_of,
)
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.promote import PROMOTE_TRAILERS_SQL
from forecourt.operators.quality import (
    DIGITS_ONLY,
    ORDER_COLUMNS,
    clean_parents,
    clean_trailers,
    fails_customer_ref,
    fails_fuel_ref,
    fails_product_ref,
    fails_promotion,
    fails_trailer_ref,
    order_refs,
)
from forecourt.operators.star import FACT_LINES_CTE, cost_columns, in_calendar
from forecourt.sources.tables import Drop


def order_outcomes(drop: Drop, fuel_columns: tuple[str, ...] = (),
                   product_columns: tuple[str, ...] = (),
                   lines: DataFrame | None = None) -> DataFrame:
    """Every raw order line with the first check it fails, or NULL if it reaches the fact."""
    refs = lines
    if refs is None:
        refs = order_refs(drop.orders, clean_parents(drop), with_scope_flags=True,
                          customer_columns=(), fuel_columns=fuel_columns,
                          product_columns=product_columns)
    reason = (F.when(fails_customer_ref(), F.lit("customer_ref"))
              .when(fails_fuel_ref(), F.lit("fuel_ref"))
              .when(fails_trailer_ref(), F.lit("trailer_ref"))
              .when(fails_product_ref(), F.lit("product_ref"))
              .when(fails_promotion(), F.lit("not_promoted"))
              .when(~in_calendar(F.col("order_date"), F.col("drop_month")),
                    F.lit("date_outside_calendar")))
    return refs.withColumn("reason", reason)


def rejected_orders(drop: Drop) -> DataFrame:
    """Raw order lines that never reach the fact, with the first rule that removed them."""
    return order_outcomes(drop).filter(F.col("reason").isNotNull()) \
        .select(drop.scope, *ORDER_COLUMNS, "reason")


def drop_month_summary(drop: Drop) -> DataFrame:
    """Raw, rejected and fact order lines of each month, and the revenue of completed ones.

    Every raw line is either rejected or in the fact, so the counts add up.
    """
    lines = order_outcomes(drop, ("amount", "fuel_price"), ("price",))
    kept, one = F.col("reason").isNull(), F.lit(1)
    done = kept & (F.col("order_status") == F.lit("completed"))
    total_cost = cost_columns()[-1]
    return lines.groupBy(drop.scope).agg(
        F.count(one).alias("raw_lines"), F.count(F.when(~kept, one)).alias("rejected_lines"),
        F.count(F.when(kept, one)).alias("fact_lines"),
        money(F.coalesce(F.sum(F.when(done, total_cost)), F.lit(0))).alias("completed_revenue"))


def duplicate_order_lines(orders: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Order ids exported more than once in a drop, and whether the copies agree."""
    variants = orders.groupBy(scope, *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(scope, "order_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"))
    return per_id.filter(F.col("copies") > 1)


def late_orders(orders: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Order lines dated outside their drop month, with months early (positive) or late."""
    day = F.col("order_date")
    off = month_ordinal(F.col("drop_month")) - (F.year(day) * 12 + F.month(day) - 1)
    return orders.filter(day.isNotNull()) \
        .withColumn("months_off", off.cast("int")) \
        .filter(F.col("months_off") != 0) \
        .select(scope, "order_id", "order_date", "months_off")


def fuel_price_outliers(fuel: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Fuel rows priced differently from the most frequent price of their type and month.

    The usual price is the mode per month and type (the smallest on a tie),
    found from per-price counts.  A handful of types holds all rows of a month,
    so the usual prices are broadcast when they are few.
    """
    priced = fuel.filter(F.col("fuel_type").isNotNull() & F.col("fuel_price").isNotNull())
    counts = priced.groupBy(scope, "fuel_type", "fuel_price").agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.groupBy(scope, "fuel_type").agg(
        F.max(F.struct(F.col("_n"), (-F.col("fuel_price")).alias("_neg"))).alias("_best")) \
        .select(scope, "fuel_type", (-F.col("_best._neg")).alias("month_price"))
    return priced.join(broadcast_if_small(mode), [scope, "fuel_type"]) \
        .filter(F.col("fuel_price") != F.col("month_price")) \
        .select(scope, "fuel_id", "fuel_type", "fuel_price", "month_price",
                (F.col("fuel_price") - F.col("month_price")).alias("diff"))


def trailer_registry_audit(trailers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Cleaned trailers per month by what promotion does with their registry number."""
    reg = F.col("registry_number")
    outcome = F.when(reg.isNull(), F.lit("null")).when(reg.rlike(DIGITS_ONLY), F.lit("digits")) \
        .otherwise(F.lit("rejected"))
    return clean_trailers(trailers).groupBy(scope, outcome.alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("trailers"))


def trailer_fleet_status(trailers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Promoted trailers per exact status text and month, with the days they are booked.

    Both the first and the last day count; a trailer without a full period adds none.
    """
    days = F.datediff("end_date", "start_date") + F.lit(1)
    return trailers.groupBy(scope, "trailer_status").agg(
        F.count(F.lit(1)).alias("trailers"),
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("rental_days"))


def order_status_mix(orders: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Raw order lines per exact status text and month, with their share."""
    mix = orders.groupBy(scope, "order_status").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy(scope))
    return mix.select(scope, "order_status", "lines", pct_of(F.col("lines"), total, 5, 2)
                      .alias("share_pct"))


def customer_status_mix(dim_customer: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Customer dimension rows per exact status text and month, with active counts."""
    return dim_customer.groupBy(scope, "customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_active"), F.lit(1))).alias("active"))


def fuel_volume_by_type(fuel: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Litres and their exact value per month and fuel type (exact text)."""
    return fuel.groupBy(scope, "fuel_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("litres"),
        money(F.sum(exact_product_to_money(F.col("amount"), F.col("fuel_price")))).alias("value"))


LAYERS = [("raw", ["customers", "fuel", "trailers", "products", "orders"]),
          ("clean", ["customers", "fuel", "trailers", "products", "orders"]),
          ("production", ["customers", "fuel", "trailers", "products", "orders"]),
          ("star", ["dim_customer", "dim_fuel", "dim_product", "dim_trailer", "fct_orders"])]


def load_audit(drop: Drop, lines: DataFrame | None = None) -> DataFrame:
    """Row counts per drop month, stage and table across the four layers.

    Each table is read once: one conditional aggregation per parent table
    counts its raw, clean, production and dimension rows together, and one
    over the order outcomes counts raw, clean, production and fact lines.
    Months present in the raw orders with an empty layer count 0.
    """
    scope = drop.scope
    one = F.lit(1)

    def layered(df, clean, prod, dim, table, dim_name):
        a = df.groupBy(scope).agg(F.count(one).alias("raw"),
                                  F.count(F.when(clean, one)).alias("clean"),
                                  F.count(F.when(clean & prod, one)).alias("production"),
                                  F.count(F.when(clean & prod & dim, one)).alias("star"))
        return a.select(scope, F.stack(F.lit(4), F.lit("raw"), F.lit(table), F.col("raw"),
                                       F.lit("clean"), F.lit(table), F.col("clean"),
                                       F.lit("production"), F.lit(table), F.col("production"),
                                       F.lit("star"), F.lit(dim_name), F.col("star"))
                        .alias("stage", "table_name", "row_count"))

    t = F.lit(True)
    cust = layered(drop.customers, F.col("first_name").isNotNull() & F.col("last_name").isNotNull(),
                   t, t, "customers", "dim_customer")
    fuel = layered(drop.fuel, F.col("fuel_type").isNotNull() & F.col("amount").isNotNull()
                   & F.col("fuel_price").isNotNull(), t, t, "fuel", "dim_fuel")
    prod = layered(drop.products, ~F.coalesce((F.col("quantity") < 0) | (F.col("price") <= 0),
                                              F.lit(False)), t, t, "products", "dim_product")
    st, start, end = F.col("trailer_status"), F.col("start_date"), F.col("end_date")
    trailer_clean = st.isNotNull() & ~F.coalesce(
        st.isin("rented", "reserved") & (start.isNull() | end.isNull() | (end < start)),
        F.lit(False))
    reg = F.col("registry_number")
    trl = layered(drop.trailers, trailer_clean, reg.isNull() | reg.rlike(DIGITS_ONLY),
                  reg.isNotNull(), "trailers", "dim_trailer")
    outcomes = order_outcomes(drop, lines=lines)
    reason = F.col("reason")
    clean_ok = reason.isNull() | reason.isin("not_promoted", "date_outside_calendar")
    prod_ok = reason.isNull() | (reason == F.lit("date_outside_calendar"))
    orders = layered(outcomes, clean_ok, prod_ok, reason.isNull(), "orders", "fct_orders")
    counts = cust.unionByName(fuel).unionByName(trl).unionByName(prod).unionByName(orders)

    pairs = [F.struct(F.lit(stage).alias("stage"), F.lit(table).alias("table_name"))
             for stage, tables in LAYERS for table in tables]
    # Each month expands to its 20 layer-table pairs (no join needed).
    grid = drop.orders.select(scope).distinct() \
        .select(scope, F.explode(F.array(*pairs)).alias("_pair")) \
        .select(scope, "_pair.stage", "_pair.table_name")
    return grid.join(counts, [scope, "stage", "table_name"], "left").select(
        scope, "stage", "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


# --- DuckDB SQL stating the same results (used by the tests) ----------------

def _pct(num: str, den: str) -> str:
    from forecourt.operators.reports import half_up_pct_sql
    return half_up_pct_sql(num, den)


DROP_MONTH_SUMMARY_SQL = f"""
WITH {FACT_LINES_CTE},
kept AS (SELECT drop_month, count(*) AS n,
                sum(total_cost) FILTER (order_status = 'completed') AS revenue
         FROM fact GROUP BY drop_month)
SELECT r.drop_month, r.n AS raw_lines, r.n - COALESCE(kept.n, 0) AS rejected_lines,
       COALESCE(kept.n, 0) AS fact_lines,
       CAST(COALESCE(kept.revenue, 0) AS DECIMAL(18,2)) AS completed_revenue
FROM (SELECT drop_month, count(*) AS n FROM raw_orders GROUP BY drop_month) r
LEFT JOIN kept ON kept.drop_month = r.drop_month
"""

TRAILER_FLEET_STATUS_SQL = f"""
SELECT drop_month, trailer_status, count(*) AS trailers,
       CAST(COALESCE(sum(end_date - start_date + 1), 0) AS BIGINT) AS rental_days
FROM ({PROMOTE_TRAILERS_SQL}) GROUP BY drop_month, trailer_status
"""

REJECTED_ORDERS_SQL = """
WITH cc AS (SELECT * FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
cf AS (SELECT * FROM raw_fuel
       WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL),
ct AS (SELECT * FROM raw_trailers
       WHERE trailer_status IS NOT NULL
         AND (trailer_status IN ('rented', 'reserved')
              AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE),
cp AS (SELECT * FROM raw_products WHERE (quantity < 0 OR price <= 0) IS NOT TRUE),
pt AS (SELECT * FROM ct
       WHERE registry_number IS NULL OR regexp_full_match(registry_number, '[0-9]+')),
judged AS (
  SELECT o.*, CASE
    WHEN (o.customer_id NOT IN (SELECT customer_id FROM cc WHERE cc.drop_month = o.drop_month))
         IS TRUE THEN 'customer_ref'
    WHEN (o.fuel_id NOT IN (SELECT fuel_id FROM cf WHERE cf.drop_month = o.drop_month))
         IS TRUE THEN 'fuel_ref'
    WHEN o.trailer_id IS NOT NULL AND (o.trailer_id NOT IN
         (SELECT trailer_id FROM ct WHERE ct.drop_month = o.drop_month)) IS TRUE THEN 'trailer_ref'
    WHEN o.product_id IS NOT NULL AND (o.product_id NOT IN
         (SELECT product_id FROM cp WHERE cp.drop_month = o.drop_month)) IS TRUE THEN 'product_ref'
    WHEN (o.customer_id IN (SELECT customer_id FROM cc WHERE cc.drop_month = o.drop_month)
              AND o.fuel_id IN (SELECT fuel_id FROM cf WHERE cf.drop_month = o.drop_month)
              AND (o.trailer_id IS NULL OR o.trailer_id IN
                   (SELECT trailer_id FROM pt WHERE pt.drop_month = o.drop_month))
              AND (o.product_id IS NULL OR o.product_id IN
                   (SELECT product_id FROM cp WHERE cp.drop_month = o.drop_month))) IS NOT TRUE
         THEN 'not_promoted'
    WHEN o.order_date IS NULL OR o.order_date NOT BETWEEN
         CAST(CAST(strptime(o.drop_month || '_01', '%Y_%m_%d') AS DATE) - INTERVAL 35 MONTH AS DATE)
         AND CAST(CAST(strptime(o.drop_month || '_01', '%Y_%m_%d') AS DATE) + INTERVAL 1 MONTH
                  + INTERVAL 365 DAY AS DATE) THEN 'date_outside_calendar'
  END AS reason
  FROM raw_orders o)
SELECT drop_month, order_id, order_status, order_date, customer_id, trailer_id, product_id,
       fuel_id, reason FROM judged WHERE reason IS NOT NULL
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT drop_month, order_id, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT (order_status, order_date, customer_id, trailer_id, product_id, fuel_id)) = 1
         AS identical
FROM raw_orders GROUP BY drop_month, order_id HAVING COUNT(*) > 1
"""

LATE_ORDERS_SQL = """
SELECT drop_month, order_id, order_date,
       CAST((CAST(substr(drop_month, 1, 4) AS INTEGER) * 12 + CAST(substr(drop_month, 6, 2) AS INTEGER))
            - (year(order_date) * 12 + month(order_date)) AS INTEGER) AS months_off
FROM raw_orders
WHERE order_date IS NOT NULL AND strftime(order_date, '%Y_%m') <> drop_month
"""

FUEL_PRICE_OUTLIERS_SQL = """
WITH priced AS (SELECT * FROM raw_fuel WHERE fuel_type IS NOT NULL AND fuel_price IS NOT NULL),
counts AS (SELECT drop_month, fuel_type, fuel_price, COUNT(*) AS n FROM priced GROUP BY ALL),
mode AS (SELECT drop_month, fuel_type, fuel_price AS month_price FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY drop_month, fuel_type
                                        ORDER BY n DESC, fuel_price ASC) AS rn FROM counts)
         WHERE rn = 1)
SELECT p.drop_month, p.fuel_id, p.fuel_type, p.fuel_price, m.month_price,
       p.fuel_price - m.month_price AS diff
FROM priced p JOIN mode m USING (drop_month, fuel_type)
WHERE p.fuel_price <> m.month_price
"""

TRAILER_REGISTRY_AUDIT_SQL = """
SELECT drop_month,
       CASE WHEN registry_number IS NULL THEN 'null'
            WHEN regexp_full_match(registry_number, '[0-9]+') THEN 'digits'
            ELSE 'rejected' END AS outcome,
       CAST(COUNT(*) AS BIGINT) AS trailers
FROM raw_trailers
WHERE trailer_status IS NOT NULL
  AND (trailer_status IN ('rented', 'reserved')
       AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE
GROUP BY ALL
"""

ORDER_STATUS_MIX_SQL = f"""
SELECT drop_month, order_status, lines,
       CAST({_pct('lines', 'month_lines')} AS DECIMAL(5,2)) AS share_pct
FROM (SELECT *, SUM(lines) OVER (PARTITION BY drop_month) AS month_lines
      FROM (SELECT drop_month, order_status, CAST(COUNT(*) AS BIGINT) AS lines
            FROM raw_orders GROUP BY ALL))
"""

CUSTOMER_STATUS_MIX_SQL = """
SELECT drop_month, customer_status, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE customer_status = 'active') AS BIGINT) AS active
FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY ALL
"""

FUEL_VOLUME_BY_TYPE_SQL = """
SELECT drop_month, fuel_type, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(amount) AS BIGINT) AS litres,
       CAST(SUM(CAST(amount AS DECIMAL(38,0)) * fuel_price * 0.01) AS DECIMAL(18,2)) AS value
FROM raw_fuel
WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL
GROUP BY ALL
"""
