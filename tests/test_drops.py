"""Headed CSV drops as they come: any columns, with or without lineage of their own.

All rows and names in the files are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from tillroll.jobs import stages
from tillroll.sources.drops import SourceSet, csv_scan
from tillroll.sources.schemas import ORDERS, PAYMENTS, PRODUCTS
from tillroll.sources.warehouse import Warehouse

MODIFIED = datetime(2024, 3, 1, 12)


def _drop(path: str, *lines: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as file:
        file.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (1709294400, 1709294400))  # MODIFIED in UTC
    return path


def test_plain_files_get_their_lineage_from_the_file_and_the_first_row_wins(spark, scratch):
    _drop(f"{scratch}/in/products/catalog [1]+5%.csv", "product_id,product_name,category", "P1,Zip,Bags", "P1,Arc,Lamps", "P2,Pen,Office")
    warehouse = Warehouse(spark, f"{scratch}/wh")
    context = stages.RunContext(warehouse, "b1")
    for name, header in (("customers", "customer_id,first_name,last_name,email"), ("orders", ",".join(ORDERS.required))):
        _drop(f"{scratch}/in/{name}/{name}.csv", header)
    stages.extract_to_raw(context, SourceSet(spark, f"{scratch}/in", fmt="csv"))
    raw = warehouse.read("raw", "products").collect()
    assert {(r.source_filename, r.landed_at) for r in raw} == {("catalog [1]+5%.csv", MODIFIED)}
    assert warehouse.info("raw", "products").max_landed_at == MODIFIED
    stages.load_dimensions(context)
    names = {r.product_id: r.product_name for r in warehouse.read("curated", "dim_products").collect()}
    assert names == {"P1": "Zip", "P2": "Pen"}


def test_columns_beyond_any_width_and_unknown_ones_are_kept(spark, scratch):
    wide = [f"x{i}" for i in range(300)]
    _drop(f"{scratch}/a.csv", ",".join([*wide, "order_id", "payment_amount", "Order_ID", ""]), ",".join([*map(str, range(300)), "O1", "5.00", "again", "z"]))
    _drop(f"{scratch}/b.csv", "order_id,a.b", "O2,dotted", encoding="utf-8-sig")
    rows = {r["order_id"]: r.asDict() for r in csv_scan(spark, scratch, PAYMENTS).collect()}
    assert (rows["O1"]["x299"], rows["O1"]["payment_amount"], rows["O1"]["Order_ID_2"], rows["O1"]["unnamed"]) == ("299", "5.00", "again", "z")
    assert (rows["O2"]["a.b"], rows["O2"]["x0"]) == ("dotted", None)


def test_a_row_that_repeats_header_names_is_data(spark, scratch):
    _drop(f"{scratch}/a.csv", "", "order_id,payment_method,payment_amount", "O1,order_id,1.00", "order_id,Card,2.00")
    assert sorted(r.payment_method for r in csv_scan(spark, scratch, PAYMENTS).collect()) == ["Card", "order_id"]


def test_short_rows_end_in_nulls_and_long_rows_fail(spark, scratch):
    header = "order_id,payment_method,payment_amount"
    _drop(f"{scratch}/short/a.csv", header, "O1", 'O2,"Gift, Card",2.00')
    rows = {r.order_id: (r.payment_method, r.payment_amount) for r in csv_scan(spark, f"{scratch}/short", PAYMENTS).collect()}
    assert rows == {"O1": (None, None), "O2": ("Gift, Card", "2.00")}
    _drop(f"{scratch}/long/a.csv", header, "O2,Gift, Card,2.00")
    for columns in (["order_id"], PAYMENTS.columns):
        with pytest.raises(Exception, match="more fields than its header"):
            csv_scan(spark, f"{scratch}/long", PAYMENTS).select(*columns).collect()


def test_files_without_rows(spark, scratch):
    _drop(f"{scratch}/a.csv")
    assert csv_scan(spark, scratch, PRODUCTS).collect() == []
    _drop(f"{scratch}/b.csv", ",".join(PRODUCTS.columns))
    assert csv_scan(spark, scratch, PRODUCTS).collect() == []


def test_equal_headers_are_parsed_in_one_scan(spark, scratch):
    for i in range(5):
        _drop(f"{scratch}/{i}.csv", "order_id,payment_method", f"O{i},Card")
    rows = csv_scan(spark, scratch, PAYMENTS)
    assert rows.count() == 5
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
