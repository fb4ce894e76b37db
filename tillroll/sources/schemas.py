"""Declared schemas of the five sales sources and the two system tables.

Every source row carries ``file_name`` (the drop file it came in) and
``landed_at`` (when that file landed).  Ids are text, money is
``decimal(18,2)``; raw text that still needs parsing (order dates, payment
amounts) stays text until the Curated layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)

LINEAGE_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + LINEAGE_FIELDS)


@dataclass(frozen=True)
class SourceSpec:
    """One source: its Raw table name, declared schema, key and required columns."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CUSTOMERS = SourceSpec(
    "customers",
    _struct(("customer_id", T.StringType()), ("first_name", T.StringType()),
            ("last_name", T.StringType()), ("email", T.StringType()), ("city", T.StringType()),
            ("state", T.StringType()), ("segment", T.StringType())),
    key="customer_id",
    required=("customer_id", "first_name", "last_name", "email"),
)
PRODUCTS = SourceSpec(
    "products",
    _struct(("product_id", T.StringType()), ("product_name", T.StringType()),
            ("category", T.StringType()), ("sub_category", T.StringType()),
            ("brand", T.StringType()), ("unit_price", MONEY), ("status", T.StringType())),
    key="product_id",
    required=("product_id",),
)
ORDERS = SourceSpec(
    "orders",
    _struct(("order_id", T.StringType()), ("customer_id", T.StringType()),
            ("order_date", T.StringType()), ("status", T.StringType()), ("total_amount", MONEY)),
    key="order_id",
    required=("order_id", "customer_id", "order_date", "total_amount"),
)
ORDER_LINES = SourceSpec(
    "order_lines",
    _struct(("order_id", T.StringType()), ("product_id", T.StringType()),
            ("quantity", T.LongType()), ("line_total", MONEY)),
    key="order_id",
    required=("order_id", "product_id"),
)
PAYMENTS = SourceSpec(
    "payments",
    _struct(("order_id", T.StringType()), ("payment_method", T.StringType()),
            ("payment_amount", T.StringType())),
    key="order_id",
    required=("order_id",),
)

# Load order of the Raw stage.
SOURCES: dict[str, SourceSpec] = {
    s.name: s for s in (CUSTOMERS, ORDERS, ORDER_LINES, PAYMENTS, PRODUCTS)
}

# Append-only stage event ledger: a STARTED event and, once the stage ends,
# a SUCCESS or FAILED event per execution.
STAGE_EVENTS = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

# Append-only bookmark history; the latest row per process is current.
BOOKMARKS = T.StructType([
    T.StructField("process_name", T.StringType()),
    T.StructField("last_processed_timestamp", T.TimestampNTZType()),
    T.StructField("last_batch_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Append-only record of loaded drop files; the latest row per source and path is current.
LOADED_FILES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The four audited stages and their layers, in run order.
STAGES = [
    ("Extract_Source_to_Raw", "Raw"),
    ("Load_Dimensions", "Curated"),
    ("Load_Facts", "Curated"),
    ("Aggregate_Gold", "Gold"),
]
