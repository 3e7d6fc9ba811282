"""Parsing landed CSV files: header binding, typing, rejects and file statuses.

All file contents are made up for the test, including the deliberately
malformed values.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from forecourt.sources import landing

BATCH = "landing/2025_06/batch_000001"


def files(spark, items):
    rows = [(path, dt.datetime(2025, 7, 2, 8, 0, i), len(text.encode()), text)
            for i, (path, text) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, "
                                       "content string")


def test_orders_bind_by_name_and_reject_bad_records(spark):
    text = ("fuel_id,order_id,order_status,order_date,customer_id,note\r\n"
            "7,1,paid,2025-06-03,11,x\r\n"
            "8,\"2,5\",paid,2025-06-03,11,y\r\n"
            "9,3,paid,2025-6-3,11,z\r\n"
            "10,4, paid ,,+12,\"multi\nline\"\r\n"
            "11,5,paid,2025-02-30,1,w\r\n")
    df = files(spark, [(f"{BATCH}/orders.csv", text)])
    got = {r.order_id: r for r in landing.csv_ingest(df).collect()}
    assert sorted(got) == [1, 4]
    assert got[1].fuel_id == 7 and got[1].trailer_id is None
    assert got[4].order_status == " paid " and got[4].order_date is None and got[4].customer_id == 12
    report = landing.ingest_report(df).first()
    assert (report.status, report.total_records, report.loaded_records) == ("loaded", 5, 2)
    assert report.rejected_record_numbers == [2, 3, 5]


def test_file_statuses_and_lineage(spark):
    df = files(spark, [
        (f"{BATCH}/customers.csv", "customer_id,first_name,last_name,customer_status\n"
                                   "1,\"Ann, Jr.\",Lee,active\n2,\"Bo\nBo\",Ray,blocked\n"),
        (f"{BATCH}/fuel.csv", ""),
        (f"{BATCH}/trailers.csv", "trailer_id,registry_number,trailer_status,start_date,end_date\n"),
        (f"{BATCH}/readme.txt", "hello"),
        (f"{BATCH}/products.csv", "﻿product_id,product_type,quantity,price\n1,chips,3,250\n"),
    ])
    status = {r.path.rsplit("/", 1)[1]: (r.status, r.total_records)
              for r in landing.ingest_report(df).collect()}
    assert status == {"customers.csv": ("loaded", 2), "fuel.csv": ("empty", 0),
                      "trailers.csv": ("header_only", 0), "readme.txt": ("unknown", 0),
                      "products.csv": ("loaded", 1)}
    lineage = landing.source_lineage(df).collect()
    assert {r.first_name for r in lineage} == {"Ann, Jr.", "Bo\nBo"}
    assert {r.source_file for r in lineage} == {"customers.csv"}
    # A byte-order mark makes the first header name unknown, so the id is NULL.
    assert landing.csv_ingest(df, "products").first().product_id is None


def test_month_scan(spark):
    df = files(spark, [(f"{BATCH}/orders.csv", "order_id\n1\n"),
                       ("landing/2025_05/batch_000000/orders.csv", "order_id\n1\n")])
    assert [r.path for r in landing.month_scan(df, "2025-07-15").collect()] == \
        [f"{BATCH}/orders.csv"]
    try:
        landing.month_scan(df, "2025-09-01")
    except FileNotFoundError:
        return
    raise AssertionError("a missing month must fail")


def test_long_fields_load_and_ids_allow_spaces_only(spark):
    long_name = "x" * 200_000
    content = f'id,name\n 1 ,"{long_name}"\n'
    files = spark.createDataFrame([("landing/2025_06/batch_000001/customers.csv", content)], "path string, content string")
    assert landing.split_records(files).first().fields == [" 1 ", long_name]
    ids = spark.createDataFrame([(" 1 ",), ("\t1",), ("1\n",)], "id string")
    assert [r[0] for r in ids.select(ids.id.rlike(landing.ID_TEXT)).collect()] == [True, False, False]


def test_rejects_keep_their_original_text(spark):
    text = 'order_id,order_status\r\n1,paid\r\n\r\n"n/a", "pa""id"\r\nx,"two\nlines"\r\n2x,end'
    df = files(spark, [(f"{BATCH}/orders.csv", text), (f"{BATCH}/readme.txt", "x,y\nz,1\n")])
    records = landing.split_records(landing.known_files(df))
    rejected = landing.rejected_records(records).orderBy("record_number").collect()
    assert [(r.record_number, r.raw, r.table_name) for r in rejected] == [
        (2, '"n/a", "pa""id"', "orders"), (3, 'x,"two\nlines"', "orders"), (4, "2x,end", "orders")]


def test_folder_of_files_reads_like_the_stored_table(spark, tmp_path):
    contents = {"orders.csv": b"order_id\n1\n2x\n", "fuel.csv": b"", "customers.csv": "customer_id,first_name\n5,Zoë\n".encode()}
    batch = tmp_path / "drops" / "2025_06" / "batch_000001"
    batch.mkdir(parents=True)
    (tmp_path / "drops" / "notes.txt").write_text("not in a batch folder")
    for name, content in contents.items():
        (batch / name).write_bytes(content)
    df = landing.read_folder(spark, str(tmp_path / "drops"))
    assert {r.path: (r.size_bytes, r.content) for r in df.collect()} == {
        f"{BATCH}/{name}": (len(c), c.decode()) for name, c in contents.items()}
    assert landing.month_scan(df, "2025-07-01").count() == 3
    assert landing.csv_ingest(df, "customers").first().first_name == "Zoë"
    assert {r.path[-10:]: (r.status, r.rejected_record_numbers) for r in landing.ingest_report(df).collect()} == {
        "orders.csv": ("loaded", [2]), "tomers.csv": ("loaded", []), "1/fuel.csv": ("empty", [])}


def test_a_task_holds_few_parsed_records_however_many_files_it_reads():
    text = "order_id\n" + "\n".join(map(str, range(landing.RECORDS_AT_ONCE)))
    files = pd.DataFrame({"path": ["a/orders.csv", "b/orders.csv", "c/orders.csv"], "content": [text, "order_id\n7", text]})
    parts = list(landing._split(iter([files])))
    assert max(map(len, parts)) <= landing.RECORDS_AT_ONCE
    assert pd.concat(parts).groupby("path")["record_number"].max().tolist() == [landing.RECORDS_AT_ONCE, 1, landing.RECORDS_AT_ONCE]
