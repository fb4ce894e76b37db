"""Job runs over a folder of source tables, each into a fresh warehouse.

The warehouse is created under the session's shared checkpoint folder
(``spark.checkpoint.dir``).  Each function runs the stages it needs and
returns what the job reports, read back from the warehouse.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import quarantine, stages
from tillroll.jobs.audit_log import AuditLog
from tillroll.operators.quality import union_all
from tillroll.plans import audit, browse, reconcile
from tillroll.queries import reports
from tillroll.queries.sources import sources, table
from tillroll.session import new_work_dir
from tillroll.sources.warehouse import Warehouse

# Batch id of the runs started by these functions.
RUN_BATCH_ID = "initial-load"
# Catch-up runs of the incremental job take up to this many landing days each.
CATCH_UP_DAYS = 366


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def _context(spark: SparkSession, batch_id: str = RUN_BATCH_ID) -> stages.RunContext:
    return stages.RunContext(new_warehouse(spark), batch_id)


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five sources into Raw; one row per Raw table written."""
    ctx = _context(spark)
    report = stages.extract_to_raw(ctx, sources(spark, source_dir))
    return report.to_frame(spark, ctx.batch_id)


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, then the two dimensions; one row per dimension written."""
    ctx = _context(spark)
    stages.extract_to_raw(ctx, sources(spark, source_dir))
    return stages.load_dimensions(ctx).to_frame(spark, ctx.batch_id)


def load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, then the three fact tables; one row per fact table written."""
    ctx = _context(spark)
    stages.extract_to_raw(ctx, sources(spark, source_dir))
    return stages.load_facts(ctx).to_frame(spark, ctx.batch_id)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, Curated, then the three Gold tables; one row per Gold table written."""
    ctx = _context(spark)
    stages.extract_to_raw(ctx, sources(spark, source_dir))
    stages.load_dimensions(ctx)
    stages.load_facts(ctx)
    return stages.aggregate_gold(ctx).to_frame(spark, ctx.batch_id)


def full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full audited run into an empty warehouse; the run's execution log."""
    ctx = _context(spark)
    return stages.full_run(ctx, sources(spark, source_dir))


def _after_full_run(spark: SparkSession, source_dir: str) -> stages.RunContext:
    ctx = _context(spark)
    stages.full_run(ctx, sources(spark, source_dir))
    return ctx


def stage_row_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written by each stage of a full run."""
    ctx = _after_full_run(spark, source_dir)
    return stages.run_log(ctx.audit, ctx.batch_id).select("process_name", "rows_processed")


def inventory(wh: Warehouse) -> DataFrame:
    """Every table of every zone with its row count."""
    log = AuditLog(wh)
    parts = []
    for zone, names in (("Raw", stages.RAW_TABLES), ("Curated", stages.CURATED_TABLES),
                        ("Gold", stages.GOLD_TABLES)):
        for name in names:
            df = wh.read_optional(zone.lower(), name)
            if df is not None:
                parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "row_count"))
    for name, df in (("pipeline_execution_log", log.execution_log()), ("pipeline_watermark", log.bookmarks())):
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit("System").alias("zone"), F.lit(name).alias("table_name"), "row_count"))
    return union_all(parts)


def zone_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every table in every zone after a full run."""
    return inventory(_after_full_run(spark, source_dir).warehouse)


def verify_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of a finished full load, one row per check.

    Also shows the lineage of the latest Raw batch, the five latest stage
    runs and the current bookmarks."""
    ctx = _after_full_run(spark, source_dir)
    wh = ctx.warehouse
    log = ctx.audit
    raw = {n: wh.read("raw", n) for n in stages.RAW_TABLES}
    reconcile.lineage_check(raw).where(F.col("batch_id") == ctx.batch_id).show(truncate=False)
    audit.recent_stage_runs(log.execution_log(), 5).show(truncate=False)
    log.bookmarks().show(truncate=False)
    return reconcile.verify_load(wh.read("gold", "sales_summary_daily"), wh.read("curated", "fact_orders"),
                                 raw["orders"], wh.read("curated", "dim_customers"),
                                 wh.read("curated", "dim_products"))


def lineage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage completeness per Raw table and batch after one Raw load."""
    ctx = _context(spark)
    stages.extract_to_raw(ctx, sources(spark, source_dir))
    return reconcile.lineage_check({n: ctx.warehouse.read("raw", n) for n in stages.RAW_TABLES})


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw against Curated order rows after a load."""
    ctx = _context(spark)
    stages.extract_to_raw(ctx, sources(spark, source_dir))
    stages.load_facts(ctx)
    return reconcile.reconcile_row_counts(ctx.warehouse.read("raw", "orders"),
                                          ctx.warehouse.read("curated", "fact_orders"))


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch-up incremental load of all landing days into an empty warehouse;
    the final daily summary over current orders."""
    wh = new_warehouse(spark)
    return stages.incremental_run(spark, sources(spark, source_dir), wh, days_per_run=CATCH_UP_DAYS)


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all sources with unusable rows set aside; rows per drop file by what became of them."""
    return quarantine.load_with_quarantine(_context(spark), sources(spark, source_dir))


def watermark_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order delta after the recorded Load_Facts bookmark and advance it.

    The warehouse starts from the folder's bookmark history; the delta's fact
    rows are merged into fact_orders before the bookmark moves."""
    ctx = _context(spark, "delta-load")
    wh = ctx.warehouse
    wh.append_rows(table(spark, source_dir, "bookmarks").select(
        "process_name", "last_processed_timestamp", "last_batch_id", "updated_at"), "system", "bookmarks")
    stages.load_fact_delta(ctx, sources(spark, source_dir).require("orders"))
    return ctx.audit.bookmarks()


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recently landed order rows."""
    orders = sources(spark, source_dir).require("orders")
    return browse.table_preview(orders, 5, [F.desc("landed_at"), F.asc("order_id")])


# An analyst's question over the sources: orders and buyers per normalised status.
ANALYST_SQL = resources.files("tillroll.queries").joinpath("sql", "zone_sql.sql").read_text()


def zone_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """An analyst's SQL over the source, Curated and daily Gold tables, all exposed by name."""
    src = sources(spark, source_dir)
    tables = {f"shop_{n}": src.require(n) for n in stages.RAW_TABLES}
    tables |= {build.__name__: build(spark, source_dir) for build in (
        reports.dim_customers, reports.dim_products, reports.fact_orders, reports.fact_order_lines,
        reports.fact_payments, reports.sales_summary_daily)}
    return browse.zone_sql(spark, tables, ANALYST_SQL)
