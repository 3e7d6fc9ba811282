"""Column helpers.

Every helper returns a built-in Spark expression, so plans stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true.

    This is SQL ``DELETE ... WHERE predicate``: a row whose predicate is
    false *or unknown* (NULL) survives.  ``df.filter(~predicate)`` would also
    drop the unknown rows, which is why it is not used.
    """
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def money(column: Column) -> Column:
    """Cast to the money type DECIMAL(18,2); overflow raises under ANSI mode."""
    return column.cast(MONEY)


def minor_to_money(column: Column) -> Column:
    """Minor units (bigint, 1/100 of the currency) to exact major units."""
    return money(column.cast(T.DecimalType(20, 0)) * F.lit(0.01).cast(T.DecimalType(3, 2)))


def exact_product_to_money(quantity: Column, minor_price: Column) -> Column:
    """quantity x price-in-minor-units / 100, exactly, as money."""
    product = quantity.cast(T.DecimalType(19, 0)) * minor_price.cast(T.DecimalType(19, 0))
    return money(product * F.lit(0.01).cast(T.DecimalType(3, 2)))


def month_start(drop_month: Column) -> Column:
    """First day of the month named by a ``YYYY_MM`` label."""
    return F.try_to_date(F.concat(drop_month, F.lit("_01")), "yyyy_MM_dd")


def as_of_date(drop_month: Column) -> Column:
    """The run date of a drop month: the first day of the following month."""
    return F.add_months(month_start(drop_month), 1)


def calendar_start(as_of: Column) -> Column:
    """First day of a run's calendar: three calendar years before ``as_of``."""
    return F.add_months(as_of, -36)


def calendar_end(as_of: Column) -> Column:
    """Last day of a run's calendar: 365 days after ``as_of``."""
    return F.date_add(as_of, 365)


def date_key(day: Column) -> Column:
    """Calendar key of a day, ``yyyymmdd`` as a bigint; equal days, equal keys."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def week_period(day: Column) -> Column:
    """Day-of-month week bucket: 1-7, 8-14, 15-21, then the rest of the month."""
    dom = F.dayofmonth(day)
    return (F.when(dom <= 7, F.lit("Week 1"))
            .when(dom <= 14, F.lit("Week 2"))
            .when(dom <= 21, F.lit("Week 3"))
            .otherwise(F.lit("Week 4+")))


def month_label(day: Column) -> Column:
    """Calendar month of a day as text ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_ordinal(drop_month: Column) -> Column:
    """Months since year 0 of a ``YYYY_MM`` label (year x 12 + month - 1)."""
    return (F.substring(drop_month, 1, 4).cast("int") * 12
            + F.substring(drop_month, 6, 2).cast("int") - 1)


def full_name(first: Column, last: Column) -> Column:
    """first, one space, last; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def lenient_name(first: Column, last: Column) -> Column:
    """first, one space, last, with a NULL part read as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def pct_of(part: Column, total: Column, precision: int = 9, scale: int = 2) -> Column:
    """part x 100 / total, exact decimal division rounded half away from zero.

    NULL when the total is zero or NULL.
    """
    numerator = part.cast(T.DecimalType(20, 2)) * F.lit(100)
    quotient = F.try_divide(numerator, total.cast(T.DecimalType(20, 2)))
    return F.round(quotient, scale).cast(T.DecimalType(precision, scale))


def exact_ratio(part: Column, total: Column, precision: int = 18, scale: int = 2) -> Column:
    """part / total as an exact decimal rounded half away from zero; NULL on zero."""
    quotient = F.try_divide(part.cast(T.DecimalType(20, 2)), total.cast(T.DecimalType(20, 2)))
    return F.round(quotient, scale).cast(T.DecimalType(precision, scale))
