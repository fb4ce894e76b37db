"""Curated, Gold and mart reports computed straight from the source tables.

These build the same tables a full load writes, without writing them, so an
analyst can inspect any layer over a folder of drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import coerce_money, parse_order_time, standardize_text
from tillroll.operators.dedup import latest_per_key
from tillroll.plans import curated, gold, history, marts
from tillroll.queries.sources import REPORT_BATCH_ID, source


def _fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID)


def _dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.dim_customers(source(spark, source_dir, "customers"), REPORT_BATCH_ID)


def _dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.dim_products(source(spark, source_dir, "products"), REPORT_BATCH_ID)


def row_bound(spark: SparkSession, source_dir: str, name: str) -> int:
    """Rows of a source: a proven upper bound on its dimension (deduplication
    only removes rows), read from Parquet metadata without computing the
    dimension."""
    return source(spark, source_dir, name).count()


def _customer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.reporting_customer_stats(_fact_orders(spark, source_dir), _dim_customers(spark, source_dir),
                                         REPORT_BATCH_ID,
                                         customer_rows=row_bound(spark, source_dir, "customers"))


def _current_orders_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    current = marts.current_orders(source(spark, source_dir, "orders"))
    return current.withColumn("order_date", parse_order_time("order_date"))


# Curated -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, first delivered row winning."""
    return _dim_customers(spark, source_dir)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one row per product id, first delivered catalog row winning."""
    return _dim_products(spark, source_dir)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered order row with its order date parsed."""
    return _fact_orders(spark, source_dir)


def fact_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered order line row, stamped with the batch."""
    return curated.fact_order_lines(source(spark, source_dir, "order_lines"), REPORT_BATCH_ID)


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered payment row, stamped with the batch."""
    return curated.fact_payments(source(spark, source_dir, "payments"), REPORT_BATCH_ID)


# Column functions ----------------------------------------------------------

def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order date text next to its parsed zone-less time."""
    orders = source(spark, source_dir, "orders")
    return orders.select("order_id", F.col("order_date").alias("order_date_text"),
                         parse_order_time("order_date").alias("order_time"))


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payment amount text next to its money value (null when not a plain number)."""
    payments = source(spark, source_dir, "payments")
    return payments.select("order_id", F.col("payment_amount").alias("payment_amount_text"),
                           coerce_money("payment_amount").alias("payment_amount"))


def standardize_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names and places trimmed, space-collapsed and title-cased."""
    customers = source(spark, source_dir, "customers")
    return customers.select("customer_id", *[standardize_text(c).alias(c)
                                             for c in ["first_name", "last_name", "city", "state"]])


# Gold ----------------------------------------------------------------------

def sales_summary_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and order count per calendar day of order time."""
    return gold.sales_summary_daily(_fact_orders(spark, source_dir), REPORT_BATCH_ID)


def reporting_sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with its order, product, customer and payments."""
    return gold.reporting_sales_wide(
        _fact_orders(spark, source_dir), fact_order_lines(spark, source_dir), _dim_products(spark, source_dir),
        _dim_customers(spark, source_dir), fact_payments(spark, source_dir), REPORT_BATCH_ID,
        product_rows=row_bound(spark, source_dir, "products"),
        customer_rows=row_bound(spark, source_dir, "customers"))


def reporting_customer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, lifetime spend and order count per known customer."""
    return _customer_stats(spark, source_dir)


# Marts ---------------------------------------------------------------------

def daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales with distinct buying customers."""
    return marts.daily_unique_customers(_fact_orders(spark, source_dir))


def top_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five days with the highest sales."""
    return marts.top_sales_days(_fact_orders(spark, source_dir), 5)


def daily_sales_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-ordered daily revenue for trend charts."""
    return marts.daily_sales_series(gold.daily_totals(_fact_orders(spark, source_dir))
                                    .withColumn("date", F.col("order_date")))


def product_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category and sub-category."""
    return marts.product_category_performance(fact_order_lines(spark, source_dir),
                                              _dim_products(spark, source_dir),
                                              row_bound(spark, source_dir, "products"))


def category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue ranked from highest to lowest."""
    return marts.category_ranking(product_category_performance(spark, source_dir))


def brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue per brand."""
    return marts.brand_revenue(fact_order_lines(spark, source_dir), _dim_products(spark, source_dir),
                               row_bound(spark, source_dir, "products"))


def customer_churn_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each customer's last order and an at-risk flag (90 days before 2025-01-01)."""
    return marts.customer_churn_recency(_customer_stats(spark, source_dir))


def customer_ltv_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the highest lifetime spend."""
    return marts.customer_ltv_ranking(_customer_stats(spark, source_dir), 100)


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per month of their first order."""
    return marts.new_customers_by_month(_customer_stats(spark, source_dir))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per normalised method."""
    return marts.payment_method_mix(source(spark, source_dir, "payments"))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per normalised status."""
    return marts.order_status_summary(marts.current_orders(source(spark, source_dir, "orders")))


def monthly_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of current orders per customer state (current address)."""
    customers = source(spark, source_dir, "customers")
    current_customers = latest_per_key(customers.where(F.col("customer_id").isNotNull()), "customer_id")
    return marts.monthly_sales_by_state(_current_orders_parsed(spark, source_dir), current_customers,
                                        row_bound(spark, source_dir, "customers"))


def order_payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid amount and balance of every current order."""
    return marts.order_payment_balance(marts.current_orders(source(spark, source_dir, "orders")),
                                       source(spark, source_dir, "payments"))


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales with estimated distinct customers."""
    return marts.approx_daily_unique_customers(_fact_orders(spark, source_dir))


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order count with estimated median and 95th percentile order value."""
    return marts.approx_order_value_percentiles(_current_orders_parsed(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least about 1% of order lines."""
    return marts.approx_top_products(source(spark, source_dir, "order_lines"))


def returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines, units and value per category and sub-category."""
    return marts.returns_by_category(fact_order_lines(spark, source_dir), _dim_products(spark, source_dir),
                                     row_bound(spark, source_dir, "products"))


def repeat_customers_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order: customers won and how many bought again on a later day."""
    return marts.repeat_customers_by_cohort(_customer_stats(spark, source_dir))


def basket_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, lines, units, lines per order and mean order value of current orders."""
    return marts.basket_size_by_month(_current_orders_parsed(spark, source_dir), fact_order_lines(spark, source_dir))


def payment_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts of unpaid, underpaid, overpaid and settled current orders."""
    balance = order_payment_balance(spark, source_dir)
    return marts.payment_status_by_month(balance, _current_orders_parsed(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog revision with the period its price was current."""
    return history.product_price_history(source(spark, source_dir, "products"))


def dimension_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields of customers that changed between delivered versions."""
    return history.dimension_change_log(source(spark, source_dir, "customers"), "customer_id",
                                        ["first_name", "last_name", "email", "city", "state", "segment"])


def discounts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category at list price and as charged."""
    return history.discounts_by_month(source(spark, source_dir, "order_lines"), _current_orders_parsed(spark, source_dir),
                                      source(spark, source_dir, "products"))


def refund_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly returned and cancelled orders and refunded lines, apart from sales."""
    return history.refund_summary(_current_orders_parsed(spark, source_dir), source(spark, source_dir, "order_lines"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs by the orders that hold both, with their lift."""
    return history.products_bought_together(source(spark, source_dir, "order_lines"))


def sales_restated_after_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every closed month as each later monthly report gave them."""
    orders = source(spark, source_dir, "orders")
    return history.sales_restated_after_close(orders.withColumn("order_date", parse_order_time("order_date")))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 on recency, frequency and spend."""
    return marts.customer_rfm_scores(_current_orders_parsed(spark, source_dir))
