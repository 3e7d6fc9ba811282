"""Months in a store: late deliveries, flat extracts, and names erased from every copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.operators import star
from forecourt.plans import jobs
from tests.edge import edge_drop

# Parents of the hand-built drop that come with the second delivery.
LATE = {"customers": [1, 4], "fuel": [2], "trailers": [1, 4], "products": [5]}


def _split(drop):
    tests = {t: F.col(star.KEYS[t][1]).isin(ids) for t, ids in LATE.items()}
    return (drop.with_tables(**{t: drop.table(t).filter(~x) for t, x in tests.items()}),
            drop.with_tables(**{t: drop.table(t).filter(x) for t, x in tests.items()}))


def _text(rows):
    return sorted(map(str, rows.collect()))


def test_looked_up_lines_are_stored_without_names(spark, scratch, monkeypatch):
    stored, real = [], jobs.quality.order_refs

    def seen(*args, **options):
        stored.append(real(*args, **options))
        return stored[-1]

    monkeypatch.setattr(jobs.quality, "order_refs", seen)
    tables = jobs.layer_tables(edge_drop(spark))
    assert not {"first_name", "last_name", "fuel_type", "product_type"} & set(stored[0].columns)
    assert tables["star/fct_orders"].count() > 0
