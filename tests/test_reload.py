"""Drop files that come again with other content."""

from __future__ import annotations

import csv
import os
from datetime import date, datetime
from decimal import Decimal

from tests import fixtures
from tillroll.jobs import stages
from tillroll.jobs.reload import reload_modified_files
from tillroll.sources.schemas import SOURCES
from tillroll.sources.warehouse import Warehouse

ROWS = {"orders": fixtures.ORDER_ROWS, "order_lines": fixtures.LINE_ROWS, "payments": fixtures.PAYMENT_ROWS,
        "customers": fixtures.CUSTOMER_ROWS, "products": fixtures.PRODUCT_ROWS}


def _deliver(folder, source, file_name, rows):
    """Write made-up rows as a drop file of that name; the file itself tells its name."""
    names = [c for c in SOURCES[source].columns if c != "file_name"]
    os.makedirs(f"{folder}/{source}", exist_ok=True)
    with open(f"{folder}/{source}/{file_name}", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(names)
        writer.writerows([*row[:-2], row[-1]] for row in rows)


def _run(spark, root, landing, batch):
    reload_modified_files(stages.RunContext(Warehouse(spark, root), batch), landing)
    wh = Warehouse(spark, root)
    summary = {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in wh.read("gold", "sales_summary_daily").collect()}
    counts = {(zone, name): wh.read(zone, name).count() for zone, name in
              [("raw", "orders"), ("raw", "payments"), ("curated", "fact_payments"), ("gold", "reporting_sales_wide")]}
    return summary, counts


def test_corrected_files_count_once(spark, scratch):
    landing = f"{scratch}/landing"
    for source, rows in ROWS.items():
        for name in {r[-2] for r in rows}:
            _deliver(landing, source, name, [r for r in rows if r[-2] == name])
    summary, counts = _run(spark, f"{scratch}/wh", landing, "r1")
    assert summary[date(2024, 1, 1)] == (Decimal("46.00"), 2)
    assert counts[("raw", "orders")] == len(fixtures.ORDER_ROWS) and counts[("raw", "payments")] == 4
    assert counts[("gold", "reporting_sales_wide")] == 5

    # O2 falls back to its first version, O6 disappears, O1 costs more, and a payment is corrected.
    _deliver(landing, "orders", "orders_4.csv", [])
    _deliver(landing, "orders", "orders_1.csv", [("O1", "C1", "2024-01-01 10:00:00", "Shipped", Decimal("41.00"), "", datetime(2024, 1, 1, 11)),
                                                 fixtures.ORDER_ROWS[1]])
    _deliver(landing, "payments", "payments_1.csv", [("O1", "Card", "41.00", "", datetime(2024, 1, 1, 12))])
    corrected = _run(spark, f"{scratch}/wh", landing, "r2")
    assert corrected[0][date(2024, 1, 1)] == (Decimal("46.00"), 2) and corrected[0][date(2024, 1, 2)] == (Decimal("10.00"), 1)
    assert corrected[1] == {("raw", "orders"): 6, ("raw", "payments"): 3, ("curated", "fact_payments"): 3, ("gold", "reporting_sales_wide"): 3}
    assert _run(spark, f"{scratch}/wh", landing, "r3") == corrected == _run(spark, f"{scratch}/fresh", landing, "r1")
