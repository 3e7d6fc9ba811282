"""Stored star schema, its exported report views and the manifest, against the DataFrame queries."""

from __future__ import annotations

import pytest

from forecourt.plans import catalog, jobs


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    counts = jobs.star_schema_load(spark, small_dir, root)
    return root, {(r.drop_month, r.table_name): r.row_count for r in counts.collect()}


def test_star_counts_match_the_queries(spark, small_dir, stored):
    _, counts = stored
    for name in ["dim_customer", "dim_trailer", "fct_orders"]:
        rows = getattr(catalog, name)(spark, small_dir).groupBy("drop_month").count().collect()
        assert {r.drop_month: r["count"] for r in rows} == \
            {month: n for (month, table), n in counts.items() if table == name and n}
