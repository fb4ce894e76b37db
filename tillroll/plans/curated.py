"""Curated layer: deduplicated dimensions and unfiltered facts.

Dimensions keep one row per natural key, the first delivered row (earliest
``landed_at``) winning; null keys form one group.  Facts keep every delivered
row - exact copies and restatements included - and only parse the order
date.  Values are not cleaned here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import ntz
from tillroll.functions.text import parse_order_time
from tillroll.operators.dedup import first_per_key
from tillroll.sources.drops import FILE_POSITION

DIM_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "segment"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category", "brand",
                       "unit_price", "status"]


def run_time(ts: datetime | None) -> Column:
    """The run's timestamp as a literal, or the query's local time when not fixed."""
    if ts is None:
        return F.localtimestamp()
    return ntz(ts)


def _present(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


def _stamp(df: DataFrame, batch_id: str, run_ts: datetime | None, stamp_time: bool,
           time_column: str = "transformation_timestamp") -> DataFrame:
    df = df.withColumn("batch_id", F.lit(batch_id))
    return df.withColumn(time_column, run_time(run_ts)) if stamp_time else df


def _first_delivered(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The first delivered row per key; file order decides between rows that share their file's landing time."""
    order = ["file_name", FILE_POSITION] if FILE_POSITION in df.columns else []
    return first_per_key(df.select(*columns, "landed_at", *order), key, "landed_at", ["landed_at", *order, *columns])


def dim_customers(customers: DataFrame, batch_id: str, run_ts: datetime | None = None,
                  stamp_time: bool = False, keep_landed_at: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer_id, first delivered row winning, plus batch_id and
    process_name ('Load_Dimensions').  ``keep_landed_at`` carries the winning
    row's landing time, which later Type 1 merges compare against; ``carry``
    names extra input columns to keep."""
    cols = _present(customers, DIM_CUSTOMER_COLUMNS) + list(carry)
    kept = cols + (["landed_at"] if keep_landed_at else [])
    dim = _first_delivered(customers, "customer_id", cols).select(*kept)
    dim = _stamp(dim, batch_id, run_ts, stamp_time).withColumn("process_name", F.lit("Load_Dimensions"))
    return dim.select(*cols, "batch_id", "process_name",
                      *(["transformation_timestamp"] if stamp_time else []), *kept[len(cols):])


def dim_products(products: DataFrame, batch_id: str, run_ts: datetime | None = None,
                 stamp_time: bool = False, keep_landed_at: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per product_id, first delivered catalog row winning, plus batch_id.
    Later catalog revisions are ignored in a full load.  ``carry`` as for customers."""
    cols = _present(products, DIM_PRODUCT_COLUMNS) + list(carry)
    kept = cols + (["landed_at"] if keep_landed_at else [])
    dim = _first_delivered(products, "product_id", cols).select(*kept)
    return _stamp(dim, batch_id, run_ts, stamp_time)


def fact_orders(orders: DataFrame, batch_id: str, run_ts: datetime | None = None,
                stamp_time: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every order row with order_date parsed to a zone-less timestamp (``carry``
    names extra input columns to keep).

    A date that is neither a null token nor a valid time fails the query."""
    cols = [c for c in ["order_id", "customer_id", "order_date", "status", "total_amount",
                        "file_name", "landed_at"] if c in orders.columns]
    parsed = orders.select(*[parse_order_time("order_date").alias("order_date") if c == "order_date"
                             else F.col(c) for c in cols], *carry)
    return _stamp(parsed, batch_id, run_ts, stamp_time)


def fact_order_lines(lines: DataFrame, batch_id: str, run_ts: datetime | None = None,
                     stamp_time: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every order line row unchanged, stamped with the batch (``carry``
    names extra input columns to keep)."""
    cols = _present(lines, ["order_id", "product_id", "quantity", "line_total", "file_name", "landed_at"])
    return _stamp(lines.select(*cols, *carry), batch_id, run_ts, stamp_time)


def fact_payments(payments: DataFrame, batch_id: str, run_ts: datetime | None = None,
                  stamp_time: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every payment row unchanged (amount kept as raw text), stamped with the
    batch (``carry`` names extra input columns to keep)."""
    cols = _present(payments, ["order_id", "payment_method", "payment_amount", "file_name", "landed_at"])
    return _stamp(payments.select(*cols, *carry), batch_id, run_ts, stamp_time)
