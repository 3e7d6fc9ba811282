"""Small hand-built drop reaching every cleaning rule and costing quirk.

Drop month 2025_06, so the run date is 2025-07-01, the calendar runs from
2022-07-01 to 2026-07-01 and the six-month loyalty window starts 2025-01-01.
Names and values are invented for the test.
"""

from __future__ import annotations

import datetime as dt

from forecourt.schemas import raw_schema
from forecourt.sources.tables import Drop

D = dt.date
M = "2025_06"

CUSTOMERS = [(1, "Ann", "Lee", "active"), (2, "Bo", "Ray", "inactive"),
             (3, "Ann", "Lee", "blocked"), (4, None, "Fox", "active"), (5, "Cy", "Poe", None)]
FUEL = [(1, "PB95", 10, 659, D(2025, 6, 1)), (2, "LPG", 20, 314, D(2025, 6, 2)),
        (3, "diesel", None, 657, D(2025, 6, 3))]
TRAILERS = [(1, "007", "available", None, None), (2, "46 ABC", "available", None, None),
            (3, None, "available", None, None),
            (4, "55", "rented", D(2025, 6, 10), D(2025, 6, 9)),
            (5, "66", None, None, None),
            (6, "77", "reserved", D(2025, 7, 1), D(2025, 7, 1))]
PRODUCTS = [(1, "engine oil", 5, 10000), (2, "chips", 0, 250), (3, "lighter", -1, 100),
            (4, "chocolate", 3, 0), (5, "gift set", None, None)]
ORDERS = [
    (1, "completed", D(2025, 6, 1), 1, None, None, 1),      # 65.90
    (2, "completed", D(2025, 6, 1), 1, 1, 1, 1),            # 215.90
    (3, "completed", D(2025, 6, 8), 2, 3, 2, 2),            # 115.30, trailer key NULL
    (4, "completed", D(2025, 6, 22), 3, None, 5, 1),        # 65.90
    (5, "canceled", D(2025, 6, 15), 1, None, None, 2),      # 62.80, only in running sums
    (6, "completed", D(2025, 6, 30), 5, None, None, 2),     # 62.80
    (7, "completed", D(2025, 6, 2), 4, None, None, 1),      # customer_ref
    (8, "completed", D(2025, 6, 2), 1, None, None, 3),      # fuel_ref
    (9, "completed", D(2025, 6, 2), 1, 4, None, 1),         # trailer_ref
    (10, "completed", D(2025, 6, 2), 1, None, 3, 1),        # product_ref
    (11, "completed", D(2025, 6, 2), 1, 2, None, 1),        # not_promoted (trailer)
    (12, "completed", D(2025, 6, 2), None, None, None, 1),  # not_promoted (NULL customer)
    (13, "completed", D(2022, 6, 30), 1, None, None, 1),    # a day before the calendar
    (14, "completed", D(2024, 12, 31), 2, None, None, 2),   # a day before the loyalty window
    (15, "completed", D(2025, 1, 1), 2, None, None, 2),     # first day of the window
]


def frame(spark, table, rows, month=M):
    return spark.createDataFrame([(*r, month) for r in rows], raw_schema(table))


def edge_drop(spark) -> Drop:
    return Drop(customers=frame(spark, "customers", CUSTOMERS), fuel=frame(spark, "fuel", FUEL),
                trailers=frame(spark, "trailers", TRAILERS),
                products=frame(spark, "products", PRODUCTS),
                orders=frame(spark, "orders", ORDERS))
