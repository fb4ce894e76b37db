"""A tiny made-up sales data set with the defects the jobs must handle:
a repeated customer, an unknown customer, an order without a date, an
order without an amount, restatements landing on later days, an unknown
product, exact copy rows and an order paid in two parts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PAYMENTS, PRODUCTS


def ts(day: int, hour: int = 9, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def m(v: str) -> Decimal:
    return Decimal(v)


# Made-up rows for the tests (names, emails and ids are invented).
CUSTOMER_ROWS = [
    ("C1", "Ann", "Lee", "ann@example.com", "Austin", "TX", "Consumer", "customers_1.csv", ts(1, 1)),
    ("C1", "Anne", "Lee", "anne@example.com", "Dallas", "TX", "Consumer", "customers_2.csv", ts(3, 1)),
    ("C2", "Bo", "Kim", "bo@example.com", "Reno", "NV", "Corporate", "customers_1.csv", ts(1, 2)),
    ("C3", "Cy", "Roy", None, "Boise", "ID", "Consumer", "customers_1.csv", ts(1, 3)),
    ("C3", "Cy", "Roy", None, "Boise", "ID", "Consumer", "customers_1.csv", ts(1, 3)),
    (None, "No", "Id", None, None, None, None, "customers_2.csv", ts(3, 2)),
]
PRODUCT_ROWS = [
    ("P1", "Pen", "Office Supplies", "Writing", "BrandA", m("10.00"), "Active", "catalog_1.csv", ts(1, 0)),
    ("P2", "Hub", "Electronics", "Accessories", "BrandB", m("20.00"), "Active", "catalog_1.csv", ts(1, 0)),
    ("P3", "Clip", "Office Supplies", "Accessories", None, m("5.00"), "active", "catalog_1.csv", ts(1, 0)),
    ("P1", "Pen", "Office Supplies", "Writing", "BrandA", m("12.00"), "Active", "catalog_2.csv", ts(4, 0)),
]
ORDER_ROWS = [
    ("O1", "C1", "2024-01-01 10:00:00", "Shipped", m("40.00"), "orders_1.csv", ts(1, 11)),
    ("O2", "C2", "2024-01-01 12:30:00", "Cancelled", m("5.00"), "orders_1.csv", ts(1, 13)),
    ("O3", "C9", "2024-01-02 08:00:00", "Shipped", m("10.00"), "orders_2.csv", ts(2, 9)),
    ("O4", "C1", "NULL", "Shipped", m("7.00"), "orders_2.csv", ts(2, 10)),
    ("O5", "C2", "2024-01-03 00:00:00", " pending", None, "orders_3.csv", ts(3, 5)),
    ("O5", "C2", "2024-01-03 00:00:00", " pending", None, "orders_3.csv", ts(3, 5)),
    ("O2", "C2", "2024-01-01 12:30:00", "Delivered", m("6.00"), "orders_4.csv", ts(4, 7)),
    ("O6", None, "2024-01-02 18:00:00", "Shipped", m("3.50"), "orders_4.csv", ts(4, 8)),
]
LINE_ROWS = [
    ("O1", "P1", 2, m("20.00"), "order_lines_1.csv", ts(1, 11)),
    ("O1", "P2", 1, m("20.00"), "order_lines_1.csv", ts(1, 11)),
    ("O2", "P3", 1, m("5.00"), "order_lines_1.csv", ts(1, 13)),
    ("O3", "P1", 1, m("10.00"), "order_lines_2.csv", ts(2, 9)),
    ("O5", "P9", 1, m("3.00"), "order_lines_3.csv", ts(3, 5)),
    ("O6", "P2", 1, m("3.50"), "order_lines_4.csv", ts(4, 8)),
    ("O6", "P2", 1, m("3.50"), "order_lines_4.csv", ts(4, 8)),
]
PAYMENT_ROWS = [
    ("O1", "Card", "30.00", "payments_1.csv", ts(1, 12)),
    ("O1", "Voucher", "10.00", "payments_1.csv", ts(1, 12)),
    ("O3", "card ", "$10.00", "payments_2.csv", ts(2, 10)),
    ("O9", "Wallet", "1,50", "payments_3.csv", ts(3, 6)),
]


def frames(spark: SparkSession, orders=None) -> dict:
    return {
        "customers": spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.schema),
        "products": spark.createDataFrame(PRODUCT_ROWS, PRODUCTS.schema),
        "orders": spark.createDataFrame(orders or ORDER_ROWS, ORDERS.schema),
        "order_lines": spark.createDataFrame(LINE_ROWS, ORDER_LINES.schema),
        "payments": spark.createDataFrame(PAYMENT_ROWS, PAYMENTS.schema),
    }
