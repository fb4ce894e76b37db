"""Cross-layer reconciliation: totals, row counts, lineage and key checks.

Every side is a distributed aggregate reduced to one row; the sides are
combined with a broadcast equi-join on a constant key, so a single row per
check reaches the caller.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach_scalar
from tillroll.operators.quality import union_all

TOLERANCE = Decimal("0.01")


def reconcile_totals(sales_summary: DataFrame, fact_orders: DataFrame,
                     tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Gold daily sales total vs Curated order total; MATCH when the absolute
    difference is strictly below the tolerance.  An empty side totals 0."""
    gold_total = sales_summary.agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(28,2)")
                                   .alias("gold_total"))
    curated_total = fact_orders.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)")
                                    .alias("curated_total"))
    both = attach_scalar(gold_total, curated_total)
    diff = (F.col("gold_total") - F.col("curated_total")).cast("decimal(29,2)")
    return both.select("gold_total", "curated_total", diff.alias("difference"),
                       F.when(F.abs(diff) < F.lit(tolerance), "MATCH").otherwise("MISMATCH").alias("status"))


def reconcile_row_counts(raw_orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Raw vs Curated order rows; a full load neither filters nor deduplicates."""
    raw = raw_orders.agg(F.count(F.lit(1)).alias("raw_count"))
    cur = fact_orders.agg(F.count(F.lit(1)).alias("curated_count"))
    return attach_scalar(raw, cur).select(
        "raw_count", "curated_count", (F.col("raw_count") - F.col("curated_count")).alias("difference"))


LINEAGE_COLUMNS = ["ingestion_timestamp", "batch_id", "source_system", "source_filename"]


def lineage_check(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per Raw table and batch: rows, distinct source files and rows missing lineage."""
    parts = []
    for name, df in raw_tables.items():
        missing = F.lit(False)
        for c in LINEAGE_COLUMNS:
            missing = missing | F.col(c).isNull()
        parts.append(df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("source_filename").alias("files"),
            F.count_if(missing).alias("missing_lineage"),
        ).select(F.lit(name).alias("table_name"), "batch_id", "row_count", "files", "missing_lineage"))
    return union_all(parts)


def _check(name: str, left: DataFrame, right: DataFrame, passed) -> DataFrame:
    both = attach_scalar(left.select(F.col(left.columns[0]).cast("decimal(38,2)").alias("left_value")),
                         right.select(F.col(right.columns[0]).cast("decimal(38,2)").alias("right_value")))
    return both.select(F.lit(name).alias("check_name"), "left_value", "right_value", passed.alias("passed"))


def dimension_key_check(name: str, dim: DataFrame, key: str) -> DataFrame:
    """Dimension rows vs distinct non-null keys (+1 if a null key occurs)."""
    rows = dim.agg(F.count(F.lit(1)).alias("n"))
    keys = dim.agg((F.count_distinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).alias("n"))
    return _check(name, rows, keys, F.col("left_value") == F.col("right_value"))


def verify_load(sales_summary: DataFrame, fact_orders: DataFrame, raw_orders: DataFrame,
                dim_customers: DataFrame, dim_products: DataFrame,
                tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Checks of a finished load, one row per check."""
    sales = _check(
        "sales_totals",
        sales_summary.agg(F.coalesce(F.sum("total_sales"), F.lit(0)).alias("n")),
        fact_orders.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("n")),
        F.abs(F.col("left_value") - F.col("right_value")) < F.lit(tolerance))
    counts = _check("order_counts", raw_orders.agg(F.count(F.lit(1)).alias("n")),
                    fact_orders.agg(F.count(F.lit(1)).alias("n")),
                    F.col("left_value") == F.col("right_value"))
    return union_all([sales, counts,
                      dimension_key_check("customer_keys", dim_customers, "customer_id"),
                      dimension_key_check("product_keys", dim_products, "product_id")])
