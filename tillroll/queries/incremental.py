"""Incremental-load reports over a folder of source tables.

Where a report needs an earlier state, that state is the table as it stood
at a cutoff landing time: rows landed before it form the current table and
rows landed from it on form the delta.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import ntz
from tillroll.operators import merge
from tillroll.operators.dedup import first_per_key, latest_per_key
from tillroll.plans import audit, incremental
from tillroll.queries.sources import source, table

CUSTOMER_CUTOFF = datetime(2024, 1, 1)
ORDER_CUTOFF = datetime(2024, 7, 1)


def _before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.where(F.col("landed_at") < ntz(cutoff))


def _from(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.where(F.col("landed_at") >= ntz(cutoff))


def fact_bookmark(spark: SparkSession, source_dir: str) -> datetime:
    """The Load_Facts bookmark (1900-01-01 when none is set)."""
    marks = audit.watermark_read(table(spark, source_dir, "bookmarks"))
    row = marks.where(F.col("process_name") == "Load_Facts").select("last_processed_timestamp").first()
    return row[0] if row and row[0] else audit.INITIAL_BOOKMARK


def delta_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that landed after the fact-loading bookmark."""
    return incremental.delta_extract(source(spark, source_dir, "orders"), fact_bookmark(spark, source_dir))


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that landed more than two days after their order time."""
    return incremental.late_arriving_orders(source(spark, source_dir, "orders"), 48)


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order id with its latest delivered version."""
    orders = source(spark, source_dir, "orders")
    current = latest_per_key(_before(orders, ORDER_CUTOFF), "order_id")
    return merge.upsert_by_key(current, _from(orders, ORDER_CUTOFF), "order_id")


def scd1_merge(spark: SparkSession, source_dir: str, cutoff: datetime = CUSTOMER_CUTOFF) -> DataFrame:
    """The customer dimension as of ``cutoff`` merged Type 1 with the changes since."""
    cols = ["customer_id", "first_name", "last_name", "email", "city", "state", "segment", "landed_at"]
    customers = source(spark, source_dir, "customers").select(*cols)
    keyed = customers.where(F.col("customer_id").isNotNull())
    current = latest_per_key(_before(keyed, cutoff), "customer_id")
    return merge.scd1_merge(current, _from(customers, cutoff), "customer_id")


def append_new_facts(spark: SparkSession, source_dir: str, cutoff: datetime = ORDER_CUTOFF) -> DataFrame:
    """Orders as first loaded before ``cutoff``, plus only the unseen orders since."""
    orders = source(spark, source_dir, "orders")
    current = first_per_key(_before(orders, cutoff), "order_id")
    return merge.append_new(current, _from(orders, cutoff), "order_id")


def refresh_gold_period(spark: SparkSession, source_dir: str, cutoff: datetime = ORDER_CUTOFF) -> DataFrame:
    """Daily summary as of ``cutoff`` refreshed for the days the later rows touch."""
    orders = source(spark, source_dir, "orders")
    current = latest_per_key(_before(orders, cutoff), "order_id")
    summary = incremental.daily_current_summary(current)
    refreshed, _ = incremental.refresh_gold_period(summary, current, _from(orders, cutoff))
    return refreshed
