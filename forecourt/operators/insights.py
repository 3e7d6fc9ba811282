"""Questions across tables, months and spellings.

Trailer occupancy, label variants, lifetime spend, fuel sold against fuel
charged, and products that the same customers buy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import exact_product_to_money, money
from forecourt.operators.quality import RENTAL_STATUSES, clean_fuel, clean_trailer_period
from forecourt.operators.star import FACT_LINES_CTE
from forecourt.sources.tables import Drop

# Category columns whose exact text decides what a report counts, with their table.
LABEL_COLUMNS = {"customer_status": "customers", "fuel_type": "fuel", "trailer_status": "trailers",
                 "product_type": "products", "order_status": "orders"}


def trailer_occupancy(trailers: DataFrame, scope: str = "drop_month") -> DataFrame:
    """How many trailers are booked at the same time, as runs of days with the same number.

    A rented or reserved trailer counts from its first to its last day, both
    included.  Every booking adds one on its first day and takes one away on the
    day after its last.  Days on which both cancel out change nothing, so the
    runs between the others are as long as they can be.  The sweep sees one row
    per day of change, however many trailers there are.
    """
    booked = clean_trailer_period(trailers).filter(F.col("trailer_status").isin(RENTAL_STATUSES))
    moves = booked.select(scope, F.inline(F.array(
        F.struct(F.col("start_date").alias("from_date"), F.lit(1).alias("change")),
        F.struct(F.date_add("end_date", 1).alias("from_date"), F.lit(-1).alias("change")))))
    days = moves.groupBy(scope, "from_date").agg(F.sum("change").alias("change")).filter("change != 0")
    by_day = Window.partitionBy(scope).orderBy("from_date")
    return days.select(
        scope, "from_date", F.date_sub(F.lead("from_date").over(by_day), 1).alias("to_date"),
        F.sum("change").over(by_day).alias("booked_trailers")).filter("booked_trailers > 0")


def label_variants(drop: Drop) -> DataFrame:
    """Category texts that differ from a commoner spelling only in outer spaces or the case of A to Z.

    The usual spelling is the one on most rows, on a tie the first by code point.
    Rows are counted per exact text first; what follows sees each text once.
    """
    texts = reduce(DataFrame.union, [
        drop.table(table).filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(column).alias("column_name"), "value", "row_count")
        for column, table in LABEL_COLUMNS.items()])
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    label = F.translate(F.trim("value"), upper, upper.lower())
    usual = F.first("value").over(Window.partitionBy("column_name", label).orderBy(F.desc("row_count"), "value"))
    return texts.withColumn("usual_value", usual).filter(F.col("value") != F.col("usual_value")) \
        .select("column_name", "value", "usual_value", "row_count")


def customer_lifetime_spend(fact: DataFrame) -> DataFrame:
    """Completed spend per customer name over all drop months.

    Ids restart every month, so only names link months.  ``people_at_least`` is
    the largest number of ids that one month has under the name: above 1, the
    row certainly covers several people.
    """
    people = fact.filter(F.col("order_status") == F.lit("completed")).groupBy(
        "full_name", "drop_month", "customer_id").agg(F.sum("total_cost").alias("spend"), F.count(F.lit(1)).alias("lines"))
    months = people.groupBy("full_name", "drop_month").agg(
        F.sum("spend").alias("spend"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("people"))
    return months.groupBy("full_name").agg(
        money(F.sum("spend")).alias("total_spend"), F.sum("lines").alias("order_lines"),
        F.count(F.lit(1)).alias("drop_months"), F.max("people").alias("people_at_least"))


def fuel_revenue_reconciliation(fuel: DataFrame, fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Why reported fuel revenue differs from fuel sold, per drop and fuel type.

    Some transactions have no completed order line, others are charged once for
    each of several.  ``reported_revenue`` is summed from the lines, the other
    amounts from the transactions, so that
    reported = sold - uncharged + repeated holds only if both sides agree.
    """
    charged = fact.filter(F.col("order_status") == F.lit("completed")).groupBy(scope, "fuel_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("fuel_cost").alias("charged"))
    worth, lines = exact_product_to_money(F.col("amount"), F.col("fuel_price")), F.col("lines")
    sold = clean_fuel(fuel).select(scope, "fuel_id", "fuel_type", worth.alias("worth")).join(
        charged, [scope, "fuel_id"], "left")

    def total(value):
        return money(F.coalesce(F.sum(value), F.lit(0)))

    return sold.groupBy(scope, "fuel_type").agg(
        total(F.col("worth")).alias("sold_value"), total(F.col("charged")).alias("reported_revenue"),
        total(F.when(lines.isNull(), F.col("worth"))).alias("uncharged_value"),
        total(F.col("worth") * (lines - 1).cast("decimal(18,0)")).alias("repeat_value"),
        F.count(F.when(lines > 1, 1)).alias("repeat_transactions"))


def products_bought_together(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Pairs of product types that the same buyers buy, with the lift over chance.

    A buyer is one customer id within one drop, as ids restart.  A basket holds
    a buyer's different product types, so it is no longer than the catalogue.
    Equal baskets are counted before they are split into pairs; what the pairs
    cost grows with the different baskets, not with the buyers.
    """
    baskets = fact.filter((F.col("order_status") == F.lit("completed")) & F.col("product_type").isNotNull()) \
        .groupBy(scope, "customer_id").agg(F.array_sort(F.collect_set("product_type")).alias("basket")) \
        .groupBy("basket").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = baskets.select("buyers", "basket", F.explode("basket").alias("product_a")) \
        .select("buyers", "product_a", F.explode("basket").alias("product_b")) \
        .filter("product_a <= product_b").groupBy("product_a", "product_b").agg(F.sum("buyers").alias("buyers_both"))
    alone = pairs.filter("product_a = product_b")
    a = alone.select("product_a", F.col("buyers_both").alias("buyers_a"))
    b = alone.select("product_b", F.col("buyers_both").alias("buyers_b"))
    everyone = baskets.agg(F.sum("buyers").cast("double")).scalar()
    return pairs.filter("product_a < product_b").join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b",
        (F.col("buyers_both") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


# --- DuckDB SQL stating the same results (used by the tests) ----------------
# Occupancy counts every booked day by itself and joins equal neighbours afterwards.

TRAILER_OCCUPANCY_SQL = """
WITH days AS (
  SELECT drop_month, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM raw_trailers
  WHERE trailer_status IN ('rented', 'reserved') AND start_date <= end_date),
counts AS (SELECT drop_month, day, COUNT(*) AS n FROM days GROUP BY ALL),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY drop_month, n ORDER BY day) AS INTEGER) AS run FROM counts)
SELECT drop_month, MIN(day) AS from_date, MAX(day) AS to_date, n AS booked_trailers
FROM runs GROUP BY drop_month, n, run
"""

LABEL_VARIANTS_SQL = """
WITH texts AS (
  SELECT 'customer_status' AS column_name, customer_status AS value FROM raw_customers
  UNION ALL SELECT 'fuel_type', fuel_type FROM raw_fuel
  UNION ALL SELECT 'trailer_status', trailer_status FROM raw_trailers
  UNION ALL SELECT 'product_type', product_type FROM raw_products
  UNION ALL SELECT 'order_status', order_status FROM raw_orders),
counts AS (
  SELECT column_name, value, COUNT(*) AS row_count,
         translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
  FROM texts WHERE value IS NOT NULL GROUP BY ALL)
SELECT c.column_name, c.value,
       (SELECT u.value FROM counts u WHERE u.column_name = c.column_name AND u.label = c.label
        ORDER BY u.row_count DESC, u.value LIMIT 1) AS usual_value, c.row_count
FROM counts c
WHERE c.value <> (SELECT u.value FROM counts u WHERE u.column_name = c.column_name AND u.label = c.label
                  ORDER BY u.row_count DESC, u.value LIMIT 1)
"""

FUEL_REVENUE_RECONCILIATION_SQL = f"""
WITH {FACT_LINES_CTE},
sold AS (
  SELECT drop_month, fuel_id, fuel_type,
         CAST(CAST(amount AS DECIMAL(38,0)) * fuel_price * 0.01 AS DECIMAL(18,2)) AS worth,
         (SELECT COUNT(*) FROM fact WHERE order_status = 'completed'
          AND fact.drop_month = cf.drop_month AND fact.fuel_id = cf.fuel_id) AS n
  FROM cf),
reported AS (
  SELECT drop_month, fuel_type, SUM(fuel_cost) AS revenue FROM fact WHERE order_status = 'completed' GROUP BY ALL)
SELECT s.drop_month, s.fuel_type, CAST(SUM(worth) AS DECIMAL(18,2)) AS sold_value,
       CAST(COALESCE(ANY_VALUE(r.revenue), 0) AS DECIMAL(18,2)) AS reported_revenue,
       CAST(COALESCE(SUM(worth) FILTER (n = 0), 0) AS DECIMAL(18,2)) AS uncharged_value,
       CAST(COALESCE(SUM(worth * (n - 1)) FILTER (n > 0), 0) AS DECIMAL(18,2)) AS repeat_value,
       COUNT(*) FILTER (n > 1) AS repeat_transactions
FROM sold s LEFT JOIN reported r ON r.drop_month = s.drop_month AND r.fuel_type = s.fuel_type
GROUP BY s.drop_month, s.fuel_type
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {FACT_LINES_CTE},
bought AS (
  SELECT DISTINCT drop_month, customer_id, product_type FROM fact
  WHERE order_status = 'completed' AND product_type IS NOT NULL),
buyers AS (SELECT product_type, COUNT(*) AS n FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.product_type AS product_a, b.product_type AS product_b, COUNT(*) AS buyers_both
  FROM bought a JOIN bought b ON a.drop_month = b.drop_month AND a.customer_id = b.customer_id
   AND a.product_type < b.product_type GROUP BY ALL)
SELECT product_a, product_b, buyers_both, a.n AS buyers_a, b.n AS buyers_b,
       buyers_both * (SELECT COUNT(*) FROM (SELECT DISTINCT drop_month, customer_id FROM bought))
         / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_type = product_a JOIN buyers b ON b.product_type = product_b
"""
