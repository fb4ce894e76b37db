"""Continuously maintained order tables fed by the order drop stream.

* ``daily_sales``      - revenue and rows per order day; late rows update
                         their own day (complete output, one row per day).
* ``current_orders``   - the latest landed row per order id (an upsert).
* ``customer_stats``   - lifetime figures per customer.
* ``drop_copies``      - each distinct row passes once.
* ``late_daily_sales`` - per-day sales finalised by an event-time watermark;
                         rows later than the watermark are dropped.

Keyed tables are written as a change log: every micro-batch appends the new
values of the keys it changed, as its own ``batch_id`` partition (replaying
a micro-batch replaces its partition), and the current table is the latest
change per key.  Stream state and progress live in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import ntz
from tillroll.functions.text import parse_order_time
from tillroll.operators.dedup import latest_per_key
from tillroll.plans.gold import money_sum
from tillroll.sources.schemas import ORDERS
from tillroll.sources.warehouse import Warehouse


_EPOCH = datetime(1970, 1, 1)


def _run(query_builder, checkpoint_dir: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def replace_each_batch(warehouse: Warehouse, zone: str, table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete output: each micro-batch's result
    becomes the table's new version."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        warehouse.replace(batch, zone, table, _epoch(epoch_id))
    return sink


def append_changes(warehouse: Warehouse, zone: str, table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for update output: the changed keys of a micro-batch
    are appended as that micro-batch's partition of a change log."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        warehouse.append_batch(batch, zone, table, _epoch(epoch_id))
    return sink


def current_from_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest change per key of a change log."""
    return latest_per_key(changes, keys, "batch_id").drop("batch_id")


# -- transformations ------------------------------------------------------------

def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order day: total_sales and total_orders (every row counts)."""
    day = F.to_date(parse_order_time("order_date")).alias("order_date")
    return (orders.select(day, "total_amount").where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(money_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("total_orders")))


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest landed row per order id, kept as streaming aggregation state."""
    carried = [c for c in ORDERS.columns if c not in ("order_id", "landed_at")]
    latest = orders.groupBy("order_id").agg(F.max(F.struct("landed_at", *carried)).alias("_row"))
    return latest.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in carried],
                         F.col("_row.landed_at").alias("landed_at")).select(*ORDERS.columns)


def customer_stats(orders: DataFrame) -> DataFrame:
    """Per non-null customer id: first/last order time, spend and rows."""
    parsed = orders.select("customer_id", parse_order_time("order_date").alias("order_time"), "total_amount")
    return (parsed.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("order_time").alias("first_order"), F.max("order_time").alias("last_order"),
                 money_sum("total_amount").alias("total_spend"), F.count(F.lit(1)).alias("orders_count")))


def drop_copies(orders: DataFrame, copy_window: str | None = None) -> DataFrame:
    """Each distinct row once.

    Without ``copy_window`` the stream remembers every distinct row (exact,
    state grows with the data).  With a window such as ``"2 days"`` state is
    bounded by an event-time watermark on ``landed_at``; exact copies share
    their landing time, so this stays exact as long as drop files arrive at
    most that long out of landing order."""
    if copy_window is None:
        return orders.dropDuplicates()
    return orders.withWatermark("landed_at", copy_window).dropDuplicates()


def late_daily_sales(orders: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per order day, emitted once the watermark on order time passes the day;
    rows arriving more than ``lateness`` behind the latest order time seen are
    dropped."""
    # Watermarks need an instant: the zone-less order time is read as a UTC
    # instant, so day windows (aligned on UTC days) are exactly wall-clock
    # days whatever the session time zone.
    micros = F.timestamp_diff("MICROSECOND", ntz(_EPOCH), F.col("order_time"))
    parsed = (orders.select(parse_order_time("order_date").alias("order_time"), "total_amount")
              .where(F.col("order_time").isNotNull())
              .select(F.timestamp_micros(micros).alias("event_time"), "total_amount"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / 86_400_000_000).cast("int"))
    return (parsed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(money_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
            .select(day.alias("order_date"), "total_sales", "total_orders"))


# -- runners --------------------------------------------------------------------

def run_daily_sales(spark: SparkSession, orders: DataFrame, warehouse: Warehouse, checkpoint_dir: str) -> DataFrame:
    """Process the available drops into gold.stream_daily_sales; returns the table."""
    _run(daily_sales(orders).writeStream.outputMode("complete")
         .foreachBatch(replace_each_batch(warehouse, "gold", "stream_daily_sales")), checkpoint_dir)
    return warehouse.read("gold", "stream_daily_sales")


def run_current_orders(spark: SparkSession, orders: DataFrame, warehouse: Warehouse,
                       checkpoint_dir: str) -> DataFrame:
    """Upsert the available drops into curated.current_orders; returns the current rows."""
    _run(current_orders(orders).writeStream.outputMode("update")
         .foreachBatch(append_changes(warehouse, "curated", "current_orders_changes")), checkpoint_dir)
    return current_from_changes(warehouse.read("curated", "current_orders_changes"), ["order_id"])


def run_customer_stats(spark: SparkSession, orders: DataFrame, warehouse: Warehouse,
                       checkpoint_dir: str) -> DataFrame:
    """Fold the available drops into gold.stream_customer_stats; returns the current rows."""
    _run(customer_stats(orders).writeStream.outputMode("update")
         .foreachBatch(append_changes(warehouse, "gold", "stream_customer_stats_changes")), checkpoint_dir)
    return current_from_changes(warehouse.read("gold", "stream_customer_stats_changes"), ["customer_id"])


def run_drop_copies(spark: SparkSession, orders: DataFrame, out_dir: str, checkpoint_dir: str,
                    copy_window: str | None = None) -> DataFrame:
    """Append each distinct order row once to the Parquet table at ``out_dir``."""
    _run(drop_copies(orders, copy_window).writeStream.format("parquet").outputMode("append")
         .option("path", out_dir), checkpoint_dir)
    return spark.read.parquet(out_dir)


def run_late_daily_sales(spark: SparkSession, orders: DataFrame, out_dir: str, checkpoint_dir: str,
                         lateness: str = "3 days") -> DataFrame:
    """Append finalised days to the Parquet table at ``out_dir``."""
    _run(late_daily_sales(orders, lateness).writeStream.format("parquet").outputMode("append")
         .option("path", out_dir), checkpoint_dir)
    return spark.read.parquet(out_dir)
