"""Report views and monthly summaries over the order fact.

All functions take ``fact_lines`` output (fact rows with their dimension
attributes) and group within each drop month (``scope``), since every month
is its own run.  "Completed" means ``order_status`` is exactly
'completed'.  Amounts are exact decimals; shares are rounded half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.columns import (
    as_of_date,
    exact_ratio,
    lenient_name,
    money,
    month_label,
    month_ordinal,
    pct_of,
    week_period,
)
from forecourt.operators.ranking import top_dense_ranked, top_ranked

COMPLETED = "completed"
LOYALTY_DISCOUNTS = {1: "0.15", 2: "0.10", 3: "0.05"}


def completed(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == F.lit(COMPLETED))


def rolling_orders_sum(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Per customer, running spend by order date over orders of every status.

    Lines are first summed per customer and day, so the running window sees
    at most one row per day even for the fleet account.  The name belongs to
    the window's key, so a filter on it is applied before the sums.
    """
    daily = fact.groupBy(scope, "customer_id", "full_name", "order_date") \
        .agg(F.sum("total_cost").alias("_day_total"))
    w = Window.partitionBy(scope, "customer_id", "full_name").orderBy("order_date") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(scope, "customer_id", "full_name", F.col("order_date").alias("dist_date"),
                        money(F.sum("_day_total").over(w)).alias("rolling_sum_over_orders"))


def top_customers(fact: DataFrame, scope: str = "drop_month", months_back: int = 6,
                  top: int = 3) -> DataFrame:
    """Customers dense-ranked 1..3 by completed orders since as_of minus six months."""
    since = F.add_months(as_of_date(F.col("drop_month")), -months_back)
    recent = completed(fact).filter(F.col("order_date") >= since)
    counts = recent.groupBy(scope, "customer_id", "first_name", "last_name") \
        .agg(F.count("order_id").alias("order_count"))
    ranked = top_dense_ranked(counts, [scope], "order_count", top)
    discount = F.lit(None).cast(T.DecimalType(3, 2))
    for rank in sorted(LOYALTY_DISCOUNTS, reverse=True):
        discount = F.when(F.col("rnk") == rank,
                          F.lit(LOYALTY_DISCOUNTS[rank]).cast(T.DecimalType(3, 2))) \
            .otherwise(discount)
    return ranked.select(scope, lenient_name(F.col("first_name"), F.col("last_name"))
                         .alias("customer_name"), "customer_id",
                         F.col("order_count").cast("bigint").alias("order_count"), "rnk",
                         discount.alias("discount_percentage"))


def top_fuel_revenue(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Fuel cost of completed orders per fuel type (exact text), largest first."""
    return completed(fact).groupBy(scope, "fuel_type") \
        .agg(money(F.sum("fuel_cost")).alias("total_cost")) \
        .orderBy(scope, F.col("total_cost").desc_nulls_first())


def top_spenders(fact: DataFrame, scope: str = "drop_month", top: int = 5) -> DataFrame:
    """The largest single completed orders per month, ranks 1..5 with all ties."""
    ranked = top_ranked(completed(fact), [scope], "total_cost", top)
    return ranked.select(scope, "full_name", F.col("total_cost").alias("total_spend"))


def top_spenders_by_customer(fact: DataFrame, scope: str = "drop_month",
                             top: int = 5) -> DataFrame:
    """Customers ranked by total completed spend per month, ranks 1..5 with ties."""
    spend = completed(fact).groupBy(scope, "customer_id", "full_name") \
        .agg(money(F.sum("total_cost")).alias("total_spend"))
    ranked = top_ranked(spend, [scope], "total_spend", top)
    return ranked.select(scope, "customer_id", "full_name", "total_spend", "rnk")


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_label(F.col("order_date"))) \
        .withColumn("week_period", week_period(F.col("order_date")))


def top_weeks_orders(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Days with a completed order per calendar month and week bucket, and their share."""
    days = _with_week(completed(fact)).select(scope, "month", "week_period", "order_date").distinct()
    weekly = days.groupBy(scope, "month", "week_period") \
        .agg(F.count(F.lit(1)).alias("weekly_orders"))
    month_total = F.sum("weekly_orders").over(Window.partitionBy(scope, "month"))
    return weekly.select(scope, "month", "week_period",
                         F.col("weekly_orders").cast("bigint").alias("weekly_orders"),
                         pct_of(F.col("weekly_orders"), month_total).alias("percentage_of_month")) \
        .orderBy(scope, "week_period", "month")


def weekly_order_count(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Completed order lines (not days) per calendar month and week bucket, with share."""
    weekly = _with_week(completed(fact)).groupBy(scope, "month", "week_period") \
        .agg(F.count(F.lit(1)).alias("weekly_orders"))
    month_total = F.sum("weekly_orders").over(Window.partitionBy(scope, "month"))
    return weekly.select(scope, "month", "week_period",
                         F.col("weekly_orders").cast("bigint").alias("weekly_orders"),
                         pct_of(F.col("weekly_orders"), month_total).alias("percentage_of_month"))


def top_weeks_revenue(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Completed revenue per calendar month and week bucket, and its share of the month."""
    weekly = _with_week(completed(fact)).groupBy(scope, "month", "week_period") \
        .agg(F.sum("total_cost").alias("_revenue"))
    month_total = F.sum("_revenue").over(Window.partitionBy(scope, "month"))
    return weekly.select(scope, "month", "week_period",
                         money(F.col("_revenue")).alias("weekly_revenue"),
                         pct_of(F.col("_revenue"), month_total).alias("percentage_of_month")) \
        .orderBy(scope, "week_period", "month")


def drop_months(orders: DataFrame, scope: str = "drop_month") -> DataFrame:
    """The drops present in the raw order table (one row each)."""
    return orders.select(scope).distinct()


def monthly_kpis(fact: DataFrame, months: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Headline figures per drop month; months without fact rows get zeros."""
    is_done = F.col("order_status") == F.lit(COMPLETED)
    agg = fact.groupBy(scope).agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.count(F.when(is_done, F.lit(1))).alias("completed_lines"),
        F.sum(F.when(is_done, F.col("total_cost"))).alias("_revenue"),
        F.sum(F.when(is_done, F.col("fuel_amount"))).alias("_litres"),
        F.count_distinct(F.when(is_done, F.col("customer_id"))).alias("buying_customers"))
    joined = months.join(agg, scope, "left")
    zero = money(F.lit(0))
    revenue = F.coalesce(money(F.col("_revenue")), zero)
    lines = F.coalesce(F.col("completed_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        scope, F.coalesce(F.col("fact_lines"), F.lit(0)).cast("bigint").alias("fact_lines"),
        lines.alias("completed_lines"), revenue.alias("completed_revenue"),
        F.coalesce(money(F.col("_litres")), zero).alias("completed_litres"),
        F.coalesce(F.col("buying_customers"), F.lit(0)).cast("bigint").alias("buying_customers"),
        exact_ratio(revenue, F.when(lines > 0, lines)).alias("avg_completed_value"))


def product_revenue_by_category(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Completed shop revenue and units per month, category and product."""
    return completed(fact).filter(F.col("product_id").isNotNull()) \
        .groupBy(scope, "category", "product_type") \
        .agg(F.count(F.lit(1)).alias("units"), money(F.sum("product_cost")).alias("revenue"))


def revenue_by_quarter(fact: DataFrame) -> DataFrame:
    """Completed revenue by calendar quarter of the order date, over all months."""
    return completed(fact).groupBy(F.year("order_date").alias("year"),
                                   F.quarter("order_date").alias("quarter")) \
        .agg(F.count(F.lit(1)).alias("lines"), money(F.sum("total_cost")).alias("revenue"))


def revenue_by_weekday(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Completed revenue and lines per weekday (Monday = 0) and month."""
    day = F.col("order_date")
    return completed(fact).groupBy(scope, F.weekday(day).alias("day_of_week")) \
        .agg(F.first(F.date_format(day, "EEEE")).alias("day_name"),
             F.count(F.lit(1)).alias("order_lines"),
             money(F.sum("total_cost")).alias("revenue")) \
        .select(scope, "day_of_week", "day_name", (F.col("day_of_week") >= 5).alias("is_weekend"),
                "order_lines", "revenue")


def fleet_customer_share(fact: DataFrame, scope: str = "drop_month") -> DataFrame:
    """Per month, the customer(s) with the largest completed spend and its share.

    One aggregate gives the sums per customer and per month together.  The
    month's own sum ranks first and its best customers second.
    """
    spend = completed(fact).groupingSets(
        [[F.col(scope), F.col("customer_id"), F.col("full_name")], [F.col(scope)]],
        F.col(scope), F.col("customer_id"), F.col("full_name")) \
        .agg(F.sum("total_cost").alias("_revenue"), F.grouping("customer_id").alias("_whole"))
    w = Window.partitionBy(scope).orderBy(F.col("_whole").desc(), F.col("_revenue").desc())
    first = spend.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= 2)
    best = first.withColumn("_total", F.first("_revenue").over(w)).filter(F.col("_whole") == 0)
    return best.select(scope, "customer_id", "full_name", money(F.col("_revenue")).alias("revenue"),
                       pct_of(F.col("_revenue"), F.col("_total"), 5, 2).alias("share_pct"))


def month_over_month_revenue(fact: DataFrame, months: DataFrame,
                             scope: str = "drop_month") -> DataFrame:
    """Completed revenue per drop month and its change from the calendar month before."""
    rev = completed(fact).groupBy(scope).agg(F.sum("total_cost").alias("_revenue"))
    per_month = months.join(rev, scope, "left").select(
        scope, F.coalesce(money(F.col("_revenue")), money(F.lit(0))).alias("revenue"),
        month_ordinal(F.col(scope)).alias("_ord"))
    prev = per_month.select((F.col("_ord") + 1).alias("_ord"),
                            F.col("revenue").alias("prev_revenue"))
    joined = per_month.join(prev, "_ord", "left")
    change = F.when(F.col("prev_revenue") != 0,
                    pct_of(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), 12, 2))
    return joined.select(scope, "revenue", "prev_revenue", change.alias("change_pct"))


# --- DuckDB SQL stating the same results (used by the tests) ----------------

def half_up_pct_sql(num: str, den: str, scale_digits: int = 2) -> str:
    """SQL for num x 100 / den rounded half away from zero, in exact integers.

    ``num`` and ``den`` must be integer expressions (counts, or cents).
    """
    unit = 10 ** scale_digits
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * 100 * {unit} "
            f"+ abs({den})) // (2 * abs(CAST({den} AS HUGEINT)))) AS DECIMAL(38,0)) "
            f"/ {unit}::DECIMAL(38,0) END")


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def report_sql(body: str) -> str:
    from forecourt.operators.star import FACT_LINES_CTE
    return f"WITH {FACT_LINES_CTE}, done AS (SELECT * FROM fact WHERE order_status = 'completed')\n{body}"


ROLLING_ORDERS_SUM_SQL = report_sql("""
SELECT drop_month, customer_id, full_name, order_date AS dist_date,
       CAST(SUM(day_total) OVER (PARTITION BY drop_month, customer_id ORDER BY order_date)
            AS DECIMAL(18,2)) AS rolling_sum_over_orders
FROM (SELECT drop_month, customer_id, full_name, order_date, SUM(total_cost) AS day_total
      FROM fact GROUP BY ALL)
""")

TOP_CUSTOMERS_SQL = report_sql("""
SELECT drop_month, customer_name, customer_id, order_count, rnk,
       CAST(CASE rnk WHEN 1 THEN 0.15 WHEN 2 THEN 0.10 ELSE 0.05 END AS DECIMAL(3,2))
         AS discount_percentage
FROM (SELECT drop_month, customer_id,
             COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS customer_name,
             CAST(COUNT(order_id) AS BIGINT) AS order_count,
             CAST(DENSE_RANK() OVER (PARTITION BY drop_month ORDER BY COUNT(order_id) DESC)
                  AS BIGINT) AS rnk
      FROM done WHERE order_date >= CAST(as_of - INTERVAL 6 MONTH AS DATE)
      GROUP BY drop_month, customer_id, first_name, last_name)
WHERE rnk <= 3
""")

TOP_FUEL_REVENUE_SQL = report_sql("""
SELECT drop_month, fuel_type, CAST(SUM(fuel_cost) AS DECIMAL(18,2)) AS total_cost
FROM done GROUP BY drop_month, fuel_type
""")

TOP_SPENDERS_SQL = report_sql("""
SELECT drop_month, full_name, total_cost AS total_spend
FROM (SELECT *, RANK() OVER (PARTITION BY drop_month ORDER BY total_cost DESC) AS rnk FROM done)
WHERE rnk <= 5
""")

TOP_SPENDERS_BY_CUSTOMER_SQL = report_sql("""
SELECT drop_month, customer_id, full_name, total_spend, rnk
FROM (SELECT drop_month, customer_id, full_name,
             CAST(SUM(total_cost) AS DECIMAL(18,2)) AS total_spend,
             CAST(RANK() OVER (PARTITION BY drop_month ORDER BY SUM(total_cost) DESC) AS BIGINT)
               AS rnk
      FROM done GROUP BY drop_month, customer_id, full_name)
WHERE rnk <= 5
""")

_WEEK = ("CASE WHEN day(order_date) <= 7 THEN 'Week 1' WHEN day(order_date) <= 14 THEN 'Week 2' "
         "WHEN day(order_date) <= 21 THEN 'Week 3' ELSE 'Week 4+' END")

TOP_WEEKS_ORDERS_SQL = report_sql(f"""
SELECT drop_month, month, week_period, weekly_orders,
       CAST({half_up_pct_sql('weekly_orders', 'month_total')} AS DECIMAL(9,2))
         AS percentage_of_month
FROM (SELECT *, SUM(weekly_orders) OVER (PARTITION BY drop_month, month) AS month_total
      FROM (SELECT drop_month, strftime(order_date, '%Y-%m') AS month, {_WEEK} AS week_period,
                   CAST(COUNT(DISTINCT order_date) AS BIGINT) AS weekly_orders
            FROM done GROUP BY ALL))
""")

WEEKLY_ORDER_COUNT_SQL = report_sql(f"""
SELECT drop_month, month, week_period, weekly_orders,
       CAST({half_up_pct_sql('weekly_orders', 'month_total')} AS DECIMAL(9,2))
         AS percentage_of_month
FROM (SELECT *, SUM(weekly_orders) OVER (PARTITION BY drop_month, month) AS month_total
      FROM (SELECT drop_month, strftime(order_date, '%Y-%m') AS month, {_WEEK} AS week_period,
                   CAST(COUNT(*) AS BIGINT) AS weekly_orders
            FROM done GROUP BY ALL))
""")

TOP_WEEKS_REVENUE_SQL = report_sql(f"""
SELECT drop_month, month, week_period, CAST(revenue AS DECIMAL(18,2)) AS weekly_revenue,
       CAST({half_up_pct_sql(_cents('revenue'), _cents('month_total'))} AS DECIMAL(9,2))
         AS percentage_of_month
FROM (SELECT *, SUM(revenue) OVER (PARTITION BY drop_month, month) AS month_total
      FROM (SELECT drop_month, strftime(order_date, '%Y-%m') AS month, {_WEEK} AS week_period,
                   SUM(total_cost) AS revenue
            FROM done GROUP BY ALL))
""")

MONTHLY_KPIS_SQL = report_sql("""
, months AS (SELECT DISTINCT drop_month FROM raw_orders),
agg AS (SELECT drop_month, COUNT(*) AS fact_lines,
               COUNT(*) FILTER (WHERE order_status = 'completed') AS completed_lines,
               SUM(total_cost) FILTER (WHERE order_status = 'completed') AS revenue,
               SUM(fuel_amount) FILTER (WHERE order_status = 'completed') AS litres,
               COUNT(DISTINCT customer_id) FILTER (WHERE order_status = 'completed') AS buyers
        FROM fact GROUP BY drop_month)
SELECT m.drop_month, CAST(COALESCE(fact_lines, 0) AS BIGINT) AS fact_lines,
       CAST(COALESCE(completed_lines, 0) AS BIGINT) AS completed_lines,
       CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS completed_revenue,
       CAST(COALESCE(litres, 0) AS DECIMAL(18,2)) AS completed_litres,
       CAST(COALESCE(buyers, 0) AS BIGINT) AS buying_customers,
       CASE WHEN COALESCE(completed_lines, 0) = 0 THEN NULL ELSE
         CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + completed_lines)
              // (2 * completed_lines)) AS DECIMAL(38,0)) / 100::DECIMAL(38,0) AS DECIMAL(18,2))
       END AS avg_completed_value
FROM months m LEFT JOIN agg USING (drop_month)
""")

PRODUCT_REVENUE_BY_CATEGORY_SQL = report_sql("""
SELECT drop_month, category, product_type, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(SUM(product_cost) AS DECIMAL(18,2)) AS revenue
FROM done WHERE product_id IS NOT NULL GROUP BY ALL
""")

REVENUE_BY_QUARTER_SQL = report_sql("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(total_cost) AS DECIMAL(18,2)) AS revenue
FROM done GROUP BY ALL
""")

REVENUE_BY_WEEKDAY_SQL = report_sql("""
SELECT drop_month, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       dayname(order_date) AS day_name, isodow(order_date) >= 6 AS is_weekend,
       CAST(COUNT(*) AS BIGINT) AS order_lines, CAST(SUM(total_cost) AS DECIMAL(18,2)) AS revenue
FROM done GROUP BY ALL
""")

FLEET_CUSTOMER_SHARE_SQL = report_sql(f"""
SELECT drop_month, customer_id, full_name, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST({half_up_pct_sql(_cents('revenue'), _cents('month_total'))} AS DECIMAL(5,2)) AS share_pct
FROM (SELECT *, MAX(revenue) OVER (PARTITION BY drop_month) AS top,
             SUM(revenue) OVER (PARTITION BY drop_month) AS month_total
      FROM (SELECT drop_month, customer_id, full_name, SUM(total_cost) AS revenue
            FROM done GROUP BY ALL))
WHERE revenue = top
""")

MONTH_OVER_MONTH_REVENUE_SQL = report_sql(f"""
, months AS (SELECT DISTINCT drop_month FROM raw_orders),
rev AS (SELECT m.drop_month, CAST(COALESCE(SUM(d.total_cost), 0) AS DECIMAL(18,2)) AS revenue,
               CAST(substr(m.drop_month, 1, 4) AS INTEGER) * 12
                 + CAST(substr(m.drop_month, 6, 2) AS INTEGER) AS ord
        FROM months m LEFT JOIN done d USING (drop_month) GROUP BY m.drop_month)
SELECT cur.drop_month, cur.revenue, prev.revenue AS prev_revenue,
       CAST(CASE WHEN prev.revenue IS NULL OR prev.revenue = 0 THEN NULL ELSE
            {half_up_pct_sql(_cents('cur.revenue - prev.revenue'), _cents('prev.revenue'))} END
            AS DECIMAL(12,2)) AS change_pct
FROM rev cur LEFT JOIN rev prev ON prev.ord = cur.ord - 1
""")
