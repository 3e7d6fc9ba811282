"""Dashboard queries: one per visual, over the report views of all months.

The dashboard reads the views live, sums them across months and applies
slicer filters.  Slicers filter the running-spend view *after* the running
sum, so spend before the chosen start still counts in the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import money

DEFAULT_NAME = "Fleet Account"


def dash_fuel_revenue(top_fuel_revenue: DataFrame) -> DataFrame:
    """Fuel revenue by fuel type over all months, largest first."""
    return top_fuel_revenue.groupBy("fuel_type") \
        .agg(money(F.sum("total_cost")).alias("total_cost")) \
        .orderBy(F.col("total_cost").desc_nulls_first())


def dash_orders_per_week(top_weeks_orders: DataFrame) -> DataFrame:
    """Days with completed orders per week bucket, summed over months, largest first."""
    return top_weeks_orders.groupBy("week_period") \
        .agg(F.sum("weekly_orders").cast("bigint").alias("weekly_orders")) \
        .orderBy(F.col("weekly_orders").desc_nulls_first())


def dash_weekly_revenue(top_weeks_revenue: DataFrame) -> DataFrame:
    """Completed revenue per week bucket, summed over months, largest first."""
    return top_weeks_revenue.groupBy("week_period") \
        .agg(money(F.sum("weekly_revenue")).alias("weekly_revenue")) \
        .orderBy(F.col("weekly_revenue").desc_nulls_first())


def dash_customer_trend(rolling: DataFrame) -> DataFrame:
    """Running spend summed by name and date; customers sharing a name merge."""
    return rolling.groupBy("full_name", "dist_date") \
        .agg(money(F.sum("rolling_sum_over_orders")).alias("rolling_sum_over_orders")) \
        .orderBy("full_name", "dist_date")


def date_slicer_range(rolling: DataFrame) -> DataFrame:
    """The range the date slicer offers: smallest and largest ``dist_date``."""
    return rolling.agg(F.min("dist_date").alias("date_from"), F.max("dist_date").alias("date_to"))


def dash_date_slicer(rolling: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Running-spend rows with ``dist_date`` in an inclusive range.

    Without bounds the range is the slicer's full range, smallest to largest
    date, which every row lies in; a missing bound leaves that side open.
    """
    out = rolling
    if date_from is not None:
        out = out.filter(F.col("dist_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.filter(F.col("dist_date") <= F.lit(date_to).cast("date"))
    if date_from is None and date_to is None:
        out = out.filter(F.col("dist_date").isNotNull())
    return out


def name_slicer_values(rolling: DataFrame) -> DataFrame:
    """The names the name slicer offers: sorted distinct non-NULL names."""
    return rolling.select("full_name").filter(F.col("full_name").isNotNull()).distinct() \
        .orderBy("full_name")


def dash_name_slicer(rolling: DataFrame, name: str = DEFAULT_NAME) -> DataFrame:
    """Running-spend rows of one exact customer name."""
    return rolling.filter(F.col("full_name") == F.lit(name))


# --- DuckDB SQL stating the same results (used by the tests) ----------------

def _over(view_sql_name: str, body: str) -> str:
    from forecourt.operators import reports
    source = getattr(reports, view_sql_name)
    return f"WITH view AS ({source})\n{body}"


DASH_FUEL_REVENUE_SQL = _over("TOP_FUEL_REVENUE_SQL", """
SELECT fuel_type, CAST(SUM(total_cost) AS DECIMAL(18,2)) AS total_cost FROM view GROUP BY fuel_type
""")

DASH_ORDERS_PER_WEEK_SQL = _over("TOP_WEEKS_ORDERS_SQL", """
SELECT week_period, CAST(SUM(weekly_orders) AS BIGINT) AS weekly_orders FROM view GROUP BY 1
""")

DASH_WEEKLY_REVENUE_SQL = _over("TOP_WEEKS_REVENUE_SQL", """
SELECT week_period, CAST(SUM(weekly_revenue) AS DECIMAL(18,2)) AS weekly_revenue
FROM view GROUP BY 1
""")

DASH_CUSTOMER_TREND_SQL = _over("ROLLING_ORDERS_SUM_SQL", """
SELECT full_name, dist_date, CAST(SUM(rolling_sum_over_orders) AS DECIMAL(18,2))
         AS rolling_sum_over_orders
FROM view GROUP BY full_name, dist_date
""")

DASH_DATE_SLICER_SQL = _over("ROLLING_ORDERS_SUM_SQL", """
SELECT * FROM view
WHERE dist_date BETWEEN (SELECT MIN(dist_date) FROM view) AND (SELECT MAX(dist_date) FROM view)
""")

DASH_NAME_SLICER_SQL = _over("ROLLING_ORDERS_SUM_SQL", f"""
SELECT * FROM view WHERE full_name = '{DEFAULT_NAME}'
""")
