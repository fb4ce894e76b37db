"""The single operators the layers are built from, each runnable on its own
over a folder of source tables: scans and writes, lineage stamps,
projections, the joins of the wide table, first-row dedup and day
truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import stages
from tillroll.operators.dedup import first_per_key
from tillroll.operators.joins import hot_keys, join_dimension, join_with_suffix, select_existing
from tillroll.plans import curated, gold
from tillroll.queries.reports import row_bound
from tillroll.queries.runs import RUN_BATCH_ID, new_warehouse
from tillroll.queries.sources import REPORT_BATCH_ID, source, sources


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """A whole source table read with its declared schema."""
    return source(spark, source_dir, "orders")


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a warehouse table twice and read the current version back:
    the second write replaces the first, rows and schema."""
    wh = new_warehouse(spark)
    orders = source(spark, source_dir, "orders")
    wh.replace(orders.limit(0).select("order_id"), "raw", "orders", "first")
    wh.replace(orders, "raw", "orders", "second")
    return wh.read("raw", "orders")


def stamp_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with the Raw lineage columns of a run."""
    ctx = stages.RunContext(new_warehouse(spark), RUN_BATCH_ID)
    return stages.with_lineage(source(spark, source_dir, "orders"), ctx)


def stamp_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts stamped with the batch and the transformation time."""
    return curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID, stamp_time=True)


def stamp_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals stamped with the batch and the aggregation time."""
    daily = gold.daily_totals(curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID))
    return gold.stamp(daily, REPORT_BATCH_ID)


def select_existing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table's keep-list applied to order rows: only the wanted
    columns that exist, in keep-list order."""
    orders = curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID)
    return select_existing(orders, gold.WIDE_COLUMNS)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fixed projection that also copies a column under a second name."""
    daily = gold.daily_totals(curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID))
    return daily.select("order_date", "total_sales", "total_orders", F.col("order_date").alias("date"))


def _facts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    src = sources(spark, source_dir)
    return (curated.fact_orders(src.require("orders"), REPORT_BATCH_ID),
            curated.fact_order_lines(src.require("order_lines"), REPORT_BATCH_ID),
            curated.fact_payments(src.require("payments"), REPORT_BATCH_ID))


def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders inner-joined with their lines (orders without lines drop out)."""
    orders, lines, _ = _facts(spark, source_dir)
    return join_with_suffix(orders.select("order_id", "customer_id", "total_amount"),
                            lines.select("order_id", "product_id", "quantity", "line_total"), "order_id", "inner")


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines inner-joined with the product dimension (unknown products drop out)."""
    _, lines, _ = _facts(spark, source_dir)
    products = curated.dim_products(source(spark, source_dir, "products"), REPORT_BATCH_ID)
    return join_dimension(lines.select("order_id", "product_id", "line_total"),
                          products.select("product_id", "product_name", "category"), "product_id", "inner",
                          dim_rows=row_bound(spark, source_dir, "products"), hot=hot_keys(lines, "product_id"))


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders inner-joined with the customer dimension (unknown customers drop out)."""
    orders, _, _ = _facts(spark, source_dir)
    customers = curated.dim_customers(source(spark, source_dir, "customers"), REPORT_BATCH_ID)
    return join_dimension(orders.select("order_id", "customer_id", "total_amount"),
                          customers.select("customer_id", "first_name", "last_name"), "customer_id", "inner",
                          dim_rows=row_bound(spark, source_dir, "customers"), hot=hot_keys(orders, "customer_id"))


def join_payments_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders left-joined with payments: unpaid orders keep null payment
    columns and an order repeats once per payment."""
    orders, _, payments = _facts(spark, source_dir)
    return orders.select("order_id", "total_amount").join(
        payments.select("order_id", "payment_method", "payment_amount"), "order_id", "left")


def join_with_suffix_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined with payments where clashing names keep the order's
    column and give the payment's a ``_pay`` suffix."""
    orders, _, payments = _facts(spark, source_dir)
    return join_with_suffix(orders.drop("batch_id"), payments.drop("batch_id"), "order_id", "inner", "_pay")


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first delivered row of every customer id, all columns."""
    return first_per_key(source(spark, source_dir, "customers"), "customer_id", "landed_at")


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order times and their calendar days."""
    orders = curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID)
    return orders.select("order_id", F.col("order_date").alias("order_time"),
                         F.to_date("order_date").alias("order_day"))
