"""Gold layer: the three reporting tables built from Curated.

* ``sales_summary_daily`` - revenue and order count per calendar day.
* ``reporting_sales_wide`` - each order line with its order, product,
  customer and payments (one big table for self-service reporting).
* ``reporting_customer_stats`` - lifetime figures per customer.

Orders of every status count as sales.  Money sums stay decimal.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import HOT_KEY_ROWS, hot_keys, join_dimension, join_with_suffix, select_existing
from tillroll.plans.curated import run_time
from tillroll.sources.schemas import SUM_MONEY

WIDE_COLUMNS = [
    "order_id", "order_date", "status", "total_amount", "product_name", "category", "sub_category",
    "brand", "quantity", "line_total", "first_name", "last_name", "city", "state", "segment",
    "payment_method", "payment_amount",
]


def money_sum(column: str) -> F.Column:
    """Sum of a money column ignoring nulls, 0 when every value is null."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(SUM_MONEY)


def stamp(df: DataFrame, batch_id: str, run_ts: datetime | None = None) -> DataFrame:
    """Batch and aggregation time, which every Gold row carries."""
    return df.withColumn("batch_id", F.lit(batch_id)).withColumn("aggregation_timestamp", run_time(run_ts))


def daily_totals(fact_orders: DataFrame) -> DataFrame:
    """Per calendar day of order time: total_sales and total_orders (non-null
    order ids, not distinct).  Rows without an order time are dropped."""
    return (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_date"))
        .agg(money_sum("total_amount").alias("total_sales"),
             F.count("order_id").alias("total_orders"))
    )


def sales_summary_daily(fact_orders: DataFrame, batch_id: str, run_ts: datetime | None = None) -> DataFrame:
    """Gold daily sales: one row per day with orders."""
    daily = daily_totals(fact_orders).withColumn("date", F.col("order_date"))
    return stamp(daily, batch_id, run_ts)


def reporting_sales_wide(fact_orders: DataFrame, fact_order_lines: DataFrame, dim_products: DataFrame,
                         dim_customers: DataFrame, fact_payments: DataFrame, batch_id: str,
                         run_ts: datetime | None = None, hot_customer_rows: int = HOT_KEY_ROWS,
                         hot_product_rows: int = HOT_KEY_ROWS,
                         product_rows: int | None = None, customer_rows: int | None = None) -> DataFrame:
    """Orders x lines (inner) x products (inner) x customers (inner) x payments (left).

    An order with n surviving lines and m payments gives n * max(m, 1) rows,
    so amounts repeat across rows and sums over this table overstate revenue.
    On a name clash the leftmost table wins (``status`` is the order's).
    Wanted columns that no input has are left out.

    Plan: the three order-keyed tables are joined first, so orders, lines and
    payments are each shuffled once on ``order_id`` and the fan-out happens
    inside co-partitioned tasks.  They ask for merge joins, as Spark would send
    all payments through the driver while their compressed file is small.  The
    two dimensions follow as size-checked broadcasts (or salted shuffles when
    large), which filters the same rows as joining them in between.
    """
    by_order = join_with_suffix(fact_orders, fact_order_lines.hint("merge"), "order_id", "inner", "_line")
    by_order = join_with_suffix(by_order, fact_payments.hint("merge"), "order_id", "left", "_pay")
    products = dim_products.withColumnsRenamed(
        {c: c + "_prod" for c in dim_products.columns if c in by_order.columns and c != "product_id"})
    wide = join_dimension(by_order, products, "product_id", "inner", dim_rows=product_rows,
                          hot=hot_keys(fact_order_lines, "product_id", hot_product_rows))
    customers = dim_customers.withColumnsRenamed(
        {c: c + "_cust" for c in dim_customers.columns if c in wide.columns and c != "customer_id"})
    hot = hot_keys(fact_orders, "customer_id", hot_customer_rows)
    wide = join_dimension(wide, customers, "customer_id", "inner", hot=hot, dim_rows=customer_rows)
    return stamp(select_existing(wide, WIDE_COLUMNS), batch_id, run_ts)


def refreshed_sales_wide(wide: DataFrame, changed: dict[str, DataFrame], fact_orders: DataFrame, fact_order_lines: DataFrame,
                         dim_products: DataFrame, dim_customers: DataFrame, fact_payments: DataFrame, batch_id: str,
                         run_ts: datetime | None = None, product_rows: int | None = None,
                         customer_rows: int | None = None) -> DataFrame:
    """The wide table with the rows of affected orders built anew; all others keep their rows and stamps.

    ``changed`` has the rows delivered since ``wide`` was built, by source.  They affect
    the orders they name, those of a delivered customer, and those with a delivered product.
    These can be most orders, so no list of them is broadcast."""
    def naming(rows: DataFrame, source: str, key: str) -> DataFrame:
        return rows.join(changed[source].select(key).distinct().hint("merge"), key, "left_semi").select("order_id")

    affected = changed["orders"].select("order_id")
    for ids in (changed["order_lines"].select("order_id"), changed["payments"].select("order_id"),
                naming(fact_orders, "customers", "customer_id"), naming(fact_order_lines, "products", "product_id")):
        affected = affected.unionByName(ids)
    affected = affected.distinct().hint("merge")
    orders, lines, payments = (t.join(affected, "order_id", "left_semi") for t in (fact_orders, fact_order_lines, fact_payments))
    rebuilt = reporting_sales_wide(orders, lines, dim_products, dim_customers, payments, batch_id, run_ts,
                                   product_rows=product_rows, customer_rows=customer_rows)
    return wide.join(affected, "order_id", "left_anti").select(*wide.columns).unionByName(rebuilt)


def customer_order_totals(fact_orders: DataFrame) -> DataFrame:
    """Per non-null customer_id: first/last order time, lifetime spend, order rows.

    Aggregated before any join, so a hot customer (such as a shared guest
    account) is reduced map-side."""
    return (
        fact_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
             money_sum("total_amount").alias("total_spend"), F.count(F.lit(1)).alias("orders_count"))
    )


def reporting_customer_stats(fact_orders: DataFrame, dim_customers: DataFrame, batch_id: str,
                             run_ts: datetime | None = None, customer_rows: int | None = None) -> DataFrame:
    """Lifetime figures of every known customer with at least one order, with
    name and email from the customer dimension."""
    stats = customer_order_totals(fact_orders)
    names = dim_customers.select("customer_id", "first_name", "last_name", "email")
    joined = join_dimension(stats, names, "customer_id", "inner", dim_rows=customer_rows)
    return stamp(
        joined.select("customer_id", "first_order", "last_order", "total_spend", "orders_count",
                      "first_name", "last_name", "email"), batch_id, run_ts)
