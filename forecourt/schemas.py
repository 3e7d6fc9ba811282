"""Table schemas.

Raw tables carry the columns exported by the back office plus ``drop_month``
(``YYYY_MM``), the month the drop belongs to.  Money arrives in minor units
(1/100 of the currency) and becomes ``DECIMAL(18,2)`` in the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Column lists of the five raw tables, in export order (drop_month excluded).
RAW_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "customer_status"],
    "fuel": ["fuel_id", "fuel_type", "amount", "fuel_price", "transaction_date"],
    "trailers": ["trailer_id", "registry_number", "trailer_status", "start_date", "end_date"],
    "products": ["product_id", "product_type", "quantity", "price"],
    "orders": ["order_id", "order_status", "order_date", "customer_id",
               "trailer_id", "product_id", "fuel_id"],
}

RAW_TYPES = {
    "customers": {"customer_id": T.LongType(), "first_name": T.StringType(),
                  "last_name": T.StringType(), "customer_status": T.StringType()},
    "fuel": {"fuel_id": T.LongType(), "fuel_type": T.StringType(), "amount": T.LongType(),
             "fuel_price": T.LongType(), "transaction_date": T.DateType()},
    "trailers": {"trailer_id": T.LongType(), "registry_number": T.StringType(),
                 "trailer_status": T.StringType(), "start_date": T.DateType(),
                 "end_date": T.DateType()},
    "products": {"product_id": T.LongType(), "product_type": T.StringType(),
                 "quantity": T.LongType(), "price": T.LongType()},
    "orders": {"order_id": T.LongType(), "order_status": T.StringType(),
               "order_date": T.DateType(), "customer_id": T.LongType(),
               "trailer_id": T.LongType(), "product_id": T.LongType(),
               "fuel_id": T.LongType()},
}

TABLES = ["customers", "fuel", "trailers", "products", "orders"]


def raw_schema(table: str, scope_column: str | None = "drop_month") -> T.StructType:
    """StructType of a raw table, optionally with its scope column last."""
    fields = [T.StructField(c, RAW_TYPES[table][c], True) for c in RAW_COLUMNS[table]]
    if scope_column:
        fields.append(T.StructField(scope_column, T.StringType(), True))
    return T.StructType(fields)


# Products whose dimension category is 'Car Maintenance'; anything else is
# 'Convenience Items'.
CAR_MAINTENANCE_PRODUCTS = ["engine oil", "windshield fluid", "car bulb"]

# The six report views published for the dashboard.
REPORT_VIEWS = ["rolling_orders_sum", "top_customers", "top_fuel_revenue",
                "top_spenders", "top_weeks_orders", "top_weeks_revenue"]
