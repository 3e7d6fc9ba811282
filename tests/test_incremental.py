"""The landing stream: restarts, folders that stay open over several batches, and folders that fail."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.streaming import incremental
from tests.test_folders import batches


def land(spark, folder: str, number: int, files: list[tuple[str, str]]) -> None:
    """Add one part file to the landing table; files land a minute apart."""
    start = dt.datetime(2025, 7, 1) + dt.timedelta(days=number)
    rows = [(path, start + dt.timedelta(minutes=i), len(text.encode()), text) for i, (path, text) in enumerate(files)]
    spark.createDataFrame(rows, incremental.LANDING_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/landing_files-{number}.parquet")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Three batches: whole folders with two that fail, half a folder, then its rest and a file that is too late."""
    source, state = (str(tmp_path_factory.mktemp(n)) for n in ("landing", "state"))
    files = [[(f"landing/2025_06/{b}/{n}", text) for n, text in own.items()] for b, own in batches().items()]
    steps = [sum(files[1:4], []), files[0][:2] + files[4], files[0][2:] + [("landing/2025_06/batch_000004/fuel.csv", "x\n1\n")]]
    facts, reports = [], []
    for number, step in enumerate(steps):
        land(spark, source, number, step)
        facts.append(incremental.incremental_refresh(spark, source, state).collect())
        reports.append(incremental.live_reports(spark, source, state).collect())
    return source, state, facts, reports


def test_failed_folders_stop_nothing(spark, landed):
    _, state, facts, _ = landed
    assert [len(f) for f in facts] == [0, 0, 2]
    assert {r.folder for r in facts[-1]} == {"landing/2025_06/batch_000001"}
    found = {r.folder[-1]: r.reason for r in incremental.outcomes(spark, state).collect()}
    assert set(found) == {"1", "2", "3", "4"} and found["1"] is found["4"] is None
    assert "customer_id 2" in found["2"] and "99999999999" in found["3"]


def test_batches_read_open_folders_only(spark, landed):
    _, state, _, _ = landed
    held = [{r.path.split("/")[2][-1] for r in spark.read.parquet(f"{state}/files/epoch={n}").collect()} for n in range(3)]
    assert held == [{"2", "3", "4"}, {"1", "5"}, {"1", "5"}]
