"""Data quality, audit and bookmark reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import coerce_money, is_null_token
from tillroll.operators import quality
from tillroll.plans import audit, curated, gold, reconcile
from tillroll.queries.sources import REPORT_BATCH_ID, source, table
from tillroll.sources.schemas import SOURCES

# The key checked for null and repeated values in each source.
SOURCE_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
               "order_lines": "order_id", "payments": "order_id"}
# Child key -> parent key relations an inner join relies on.
RELATIONS = [
    ("orders.customer_id", "orders", "customer_id", "customers", "customer_id"),
    ("order_lines.order_id", "order_lines", "order_id", "orders", "order_id"),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id"),
    ("payments.order_id", "payments", "order_id", "orders", "order_id"),
]


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table and of the audit tables."""
    frames = [source(spark, source_dir, name) for name in SOURCES]
    names = [f"shop_{name}" for name in SOURCES] + ["stage_events", "bookmarks"]
    frames += [table(spark, source_dir, "stage_events"), table(spark, source_dir, "bookmarks")]
    return quality.union_all([f.agg(F.count(F.lit(1)).alias("row_count"))
                              .select(F.lit(n).alias("table_name"), "row_count")
                              for n, f in zip(names, frames)])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies per source table."""
    return quality.union_all([quality.exact_duplicate_rows(source(spark, source_dir, n), f"shop_{n}")
                              for n in SOURCES])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of customers, products and orders occurring on more than one row."""
    return quality.union_all([quality.duplicate_keys(source(spark, source_dir, n), SOURCE_KEYS[n], f"shop_{n}")
                              for n in ("customers", "products", "orders")])


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values an inner join would lose, per relation."""
    return quality.union_all([
        quality.orphan_records(source(spark, source_dir, child), ck, source(spark, source_dir, parent), pk, rel)
        for rel, child, ck, parent, pk in RELATIONS])


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders no order line carries."""
    return quality.orders_without_lines(source(spark, source_dir, "orders"),
                                        source(spark, source_dir, "order_lines"))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known defects per source: null keys, repeated keys, exact copies, orphans,
    unusable dates and amounts.

    One scan per table finds all defects but orphans, which need the keys of two
    tables each."""
    frames = {n: source(spark, source_dir, n) for n in SOURCES}
    bad_values = {
        "orders": {"bad_date": is_null_token("order_date"), "bad_amount": F.col("total_amount").isNull()},
        "payments": {"bad_amount": coerce_money("payment_amount").isNull()},
    }
    defects = quality.union_all([
        quality.table_defects(df, SOURCE_KEYS[n], bad_values.get(n)).withColumn("table_name", F.lit(n))
        for n, df in frames.items()])
    # An order has many lines and payments: there a repeated key is no defect.
    defects = defects.where((F.col("check") != "repeated_key") | ~F.col("table_name").isin("order_lines", "payments"))
    orphans = quality.union_all([
        quality.orphan_rows({"orders": frames["orders"]}, "customer_id", frames["customers"], "customer_id"),
        quality.orphan_rows({n: frames[n] for n in ("order_lines", "payments")}, "order_id", frames["orders"], "order_id"),
        quality.orphan_rows({"order_lines": frames["order_lines"]}, "product_id", frames["products"], "product_id"),
    ]).groupBy("table_name").agg(F.sum("bad_rows").alias("bad_rows")).withColumn("check", F.lit("orphan"))
    return defects.unionByName(orphans).select(
        F.concat(F.lit("shop_"), "table_name").alias("table_name"), "check", F.col("bad_rows").cast("bigint"))


# Audit ledger --------------------------------------------------------------

def execution_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stage execution folded from the event ledger."""
    return audit.execution_log(table(spark, source_dir, "stage_events"))


def recent_stage_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recently started stage executions."""
    return audit.recent_stage_runs(execution_log(spark, source_dir), 5)


def stage_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stage: executions by outcome, mean duration, rows of successful runs."""
    return audit.stage_health_summary(execution_log(spark, source_dir))


def watermark_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bookmark of each stage."""
    return audit.watermark_read(table(spark, source_dir, "bookmarks"))


# Reconciliation ------------------------------------------------------------

def global_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total of order amounts over all Curated order rows, and the rows summed."""
    facts = curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID)
    return facts.agg(F.sum("total_amount").cast("decimal(28,2)").alias("total_amount_sum"),
                     F.count(F.lit(1)).alias("rows"))


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold daily sales total against the Curated order total."""
    facts = curated.fact_orders(source(spark, source_dir, "orders"), REPORT_BATCH_ID)
    return reconcile.reconcile_totals(gold.daily_totals(facts), facts)
