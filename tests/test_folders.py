"""Drop folders of real CSV files: each loads on its own, and one that fails harms no other."""

from __future__ import annotations

import decimal

import pytest

from forecourt.plans import folders
from forecourt.sources.store import Store

# Made-up drop for the test: one order of 10 litres at 6.59, one of a product, one of an unknown customer.
GOOD = {
    "customers.csv": "customer_id,first_name,last_name,customer_status\n1,Ann,Lee,active\n2,Bo,Ray,active\n",
    "fuel.csv": "fuel_id,fuel_type,amount,fuel_price,transaction_date\n1,PB95,10,659,2025-06-01\n",
    "trailers.csv": "trailer_id,registry_number,trailer_status,start_date,end_date\n1,007,available,,\n",
    "products.csv": "product_id,product_type,quantity,price\n1,chips,3,250\n",
    "orders.csv": "order_id,order_status,order_date,customer_id,trailer_id,product_id,fuel_id\n"
                  "1,completed,2025-06-02,1,,,1\n2,completed,2025-06-02,2,1,1,1\n3,paid,2025-06-02,9,,,1\nx,paid,,1,,,1\n",
}
CHANGES = {
    "batch_000001": {},
    "batch_000002": {"customers.csv": GOOD["customers.csv"] + "2,Cy,Poe,active\n"},
    "batch_000003": {"trailers.csv": GOOD["trailers.csv"] + "2,99999999999,available,,\n"},
    "batch_000004": {"fuel.csv": "", "readme.txt": "hello"},
    "batch_000005": {"orders.csv": None},
    # Two rows of one trailer id, of which the dimension has only one.
    "batch_000006": {"trailers.csv": GOOD["trailers.csv"] + "1,46 KR55,available,,\n1,,available,,\n"},
    "batch_000007": {"fuel.csv": GOOD["fuel.csv"] + "2,LPG,9000000000000000000,5,2025-06-01\n"},
}


def batches() -> dict[str, dict[str, str]]:
    return {b: {n: c for n, c in {**GOOD, **changed}.items() if c is not None} for b, changed in CHANGES.items()}


@pytest.fixture()
def landed(tmp_path):
    for batch, files in batches().items():
        place = tmp_path / "drops" / "2025_06" / batch
        place.mkdir(parents=True)
        for name, content in files.items():
            (place / name).write_text(content)
    return str(tmp_path / "drops")


def test_every_folder_has_its_outcome(spark, landed, scratch):
    found = {r.folder[-1]: r for r in folders.load_folders(spark, landed, scratch).collect()}
    whole = (False, 3, 2, 2, decimal.Decimal("184.30"))
    none = (True, None, None, None, None)
    assert {n: (r.failed, *r[4:]) for n, r in found.items()} == {
        "1": whole, "2": none, "3": none, "4": (False, 3, 0, 0, 0), "5": (False, 0, 0, 0, 0), "6": whole, "7": none}
    assert "customer_id 2 is on 2 rows" in found["2"].reason and "99999999999" in found["3"].reason
    store = Store(spark, scratch)
    for table, rows in {"staging/customers": 8, "production/orders": 4, "star/fct_orders": 4, "star/dim_trailer": 4,
                        "audit/rejects": 6, "audit/files": 35}.items():
        assert store.read(table).count() == rows, table
    assert store.read("star/fct_orders").join(store.read("star/dim_customer"), ["customer_key", "folder"]).count() == 4
    skipped = store.read("audit/files").filter("status != 'loaded'").collect()
    assert {(r.path[-10:], r.status) for r in skipped} == {("4/fuel.csv", "empty"), ("readme.txt", "unknown")}
