"""A full run over small made-up CSV drops with the classic defects: a
repeated customer, an unknown customer, an order without a date or lines, an
order without an amount, an unknown product, a two-part payment and an
unpaid cancelled order.  Every expected figure follows from the layer rules."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.jobs import stages
from tillroll.plans import gold, marts, reconcile
from tillroll.queries.runs import inventory
from tillroll.sources.drops import SourceSet
from tillroll.sources.warehouse import Warehouse

# Made-up drop files; each row also names its file and landing time.
DROPS = {
    "customers": [
        "customer_id,first_name,last_name,email,city,state,segment",
        "C1,Ann,Lee,ann@example.com,Austin,TX,Consumer",
        "C1,Anne,Lee,anne@example.com,Dallas,TX,Consumer",
        "C2,Bo,Kim,bo@example.com,Reno,NV,Corporate",
        "C3,Cy,Roy,cy@example.com,Boise,ID,Consumer",
    ],
    "products": [
        "product_id,product_name,category,sub_category,brand,unit_price,status",
        "P1,Pen,Office Supplies,Writing,BrandA,10.00,Active",
        "P2,Hub,Electronics,Accessories,BrandB,20.00,Active",
        "P3,Clip,Office Supplies,Accessories,BrandA,5.00,Active",
    ],
    "orders": [
        "order_id,customer_id,order_date,status,total_amount",
        "O1,C1,2024-01-01,Shipped,40.00",
        "O2,C2,2024-01-01,Cancelled,5.00",
        "O3,C9,2024-01-02,Shipped,10.00",
        "O4,C1,,Shipped,7.00",
        "O5,C2,2024-01-03,Pending,None",
    ],
    "order_lines": [
        "order_id,product_id,quantity,line_total",
        "O1,P1,2,20.00",
        "O1,P2,1,20.00",
        "O2,P3,1,5.00",
        "O3,P1,1,10.00",
        "O5,P9,1,3.00",
    ],
    "payments": [
        "order_id,payment_method,payment_amount",
        "O1,Card,30.00",
        "O1,Voucher,10.00",
        "O3,Card,10.00",
    ],
}


def _write_drops(folder: str) -> None:
    for name, lines in DROPS.items():
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/{name}_1.csv", "w") as f:
            f.write(lines[0] + ",file_name,landed_at\n")
            for i, line in enumerate(lines[1:]):
                f.write(f"{line},{name}_1.csv,2024-01-04 00:00:{i:02d}\n")


def test_full_run_over_csv_drops_gives_the_expected_figures(spark, scratch):
    _write_drops(f"{scratch}/drops")
    wh = Warehouse(spark, f"{scratch}/wh")
    log = stages.full_run(stages.RunContext(wh, "edge"), SourceSet(spark, f"{scratch}/drops", fmt="csv"))
    metrics = {r["process_name"]: r["rows_processed"] for r in log.collect()}
    assert metrics == {"Extract_Source_to_Raw": 20, "Load_Dimensions": 6, "Load_Facts": 13, "Aggregate_Gold": 10}

    dim = {r["customer_id"]: (r["first_name"], r["city"]) for r in wh.read("curated", "dim_customers").collect()}
    assert dim == {"C1": ("Ann", "Austin"), "C2": ("Bo", "Reno"), "C3": ("Cy", "Boise")}

    daily = {r["order_date"]: (r["total_sales"], r["total_orders"])
             for r in wh.read("gold", "sales_summary_daily").collect()}
    assert daily == {date(2024, 1, 1): (Decimal("45.00"), 2), date(2024, 1, 2): (Decimal("10.00"), 1),
                     date(2024, 1, 3): (Decimal("0.00"), 1)}

    wide = wh.read("gold", "reporting_sales_wide").collect()
    assert sorted(r["order_id"] for r in wide) == ["O1", "O1", "O1", "O1", "O2"]
    o2 = [r for r in wide if r["order_id"] == "O2"][0]
    assert o2["status"] == "Cancelled" and o2["payment_method"] is None and o2["payment_amount"] is None

    stats = {r["customer_id"]: (r["first_order"], r["last_order"], r["total_spend"], r["orders_count"])
             for r in wh.read("gold", "reporting_customer_stats").collect()}
    assert stats == {
        "C1": (datetime(2024, 1, 1), datetime(2024, 1, 1), Decimal("47.00"), 2),
        "C2": (datetime(2024, 1, 1), datetime(2024, 1, 3), Decimal("5.00"), 2),
    }

    categories = {(r["category"], r["sub_category"]): r["total_revenue"] for r in marts.product_category_performance(
        wh.read("curated", "fact_order_lines"), wh.read("curated", "dim_products")).collect()}
    assert categories == {("Office Supplies", "Writing"): Decimal("30.00"),
                          ("Electronics", "Accessories"): Decimal("20.00"),
                          ("Office Supplies", "Accessories"): Decimal("5.00")}

    check = reconcile.reconcile_totals(wh.read("gold", "sales_summary_daily"), wh.read("curated", "fact_orders"))
    row = check.first()
    assert (row["gold_total"], row["curated_total"], row["status"]) == (Decimal("55.00"), Decimal("62.00"),
                                                                        "MISMATCH")
    counts = {(r["zone"], r["table_name"]): r["row_count"] for r in inventory(wh).collect()}
    assert counts[("System", "pipeline_execution_log")] == 4 and counts[("System", "pipeline_watermark")] == 4


def test_reconcile_tolerance_is_strict(spark):
    summary = spark.createDataFrame([(Decimal("10.01"),)], "total_sales decimal(28,2)")
    for curated, status in (("10.00", "MISMATCH"), ("10.005", "MATCH"), ("10.01", "MATCH")):
        facts = spark.createDataFrame([(Decimal(curated),)], "total_amount decimal(18,3)")
        assert reconcile.reconcile_totals(summary, facts).first()["status"] == status


def test_daily_totals_drop_rows_without_a_time(spark):
    facts = spark.createDataFrame([(None, "O1", Decimal("1.00"))], "order_date timestamp_ntz, order_id string, "
                                  "total_amount decimal(18,2)")
    assert gold.daily_totals(facts).count() == 0
    assert gold.daily_totals(facts.withColumn("order_date", F.lit(datetime(2024, 1, 1)))).count() == 1


def test_key_check_passes_for_an_empty_dimension(spark):
    for rows, passed in (([], True), ([("C1",), (None,)], True), ([("C1",), ("C1",)], False)):
        dim = spark.createDataFrame(rows, "customer_id string")
        assert reconcile.dimension_key_check("customer_keys", dim, "customer_id").first()["passed"] is passed
