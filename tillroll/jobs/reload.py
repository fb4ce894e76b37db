"""Loading drop files that may come again with corrected content.

The warehouse records which files it has loaded, with their modification time and
length.  A run finds the files that are new or differ from that record and replaces all
their earlier rows, so that a correction counts once.  Orders that a corrected file no
longer holds fall back to their latest version in another file, or disappear.  Files are
recorded last: a run that stopped is repeated whole, which changes nothing that it had done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs import stages
from tillroll.jobs.audit_log import StageOutcome
from tillroll.operators import merge
from tillroll.operators.dedup import latest_per_key
from tillroll.plans import curated, gold
from tillroll.sources.drops import csv_scan, literal_path
from tillroll.sources.schemas import LOADED_FILES, SOURCES
from tillroll.streaming.ingest import FILE_LISTING

_FACTS = {"order_lines": ("fact_order_lines", curated.fact_order_lines), "payments": ("fact_payments", curated.fact_payments)}
_DIMENSIONS = {"customers": "dim_customers", "products": "dim_products"}


def modified_files(ctx: stages.RunContext, landing_dir: str, source: str) -> DataFrame:
    """Drop files of a source that are new or differ from what was last loaded under their path."""
    spark = ctx.spark
    folder = f"{landing_dir.rstrip('/')}/{source}"
    if not ctx.warehouse.path_exists(folder):
        return spark.createDataFrame([], LOADED_FILES).drop("loaded_at")
    present = (spark.read.schema(FILE_LISTING).format("binaryFile").option("recursiveFileLookup", True).load(folder)
               .select(F.lit(source).alias("source"), "path", F.col("modificationTime").alias("modified_at"), "length"))
    known = latest_per_key(ctx.warehouse.read_rows("system", "loaded_files", LOADED_FILES), ["source", "path"], "loaded_at")
    return present.join(known, ["source", "path", "modified_at", "length"], "left_anti")


def _without(table: DataFrame | None, files: DataFrame, like: DataFrame) -> DataFrame:
    """The table's rows that came from none of the files; no rows if it does not exist yet."""
    return like.limit(0) if table is None else table.join(files, "file_name", "left_anti").select(*like.columns)


def reload_modified_files(ctx: stages.RunContext, landing_dir: str, sources: Sequence[str] = tuple(SOURCES)) -> DataFrame:
    """Load new and modified CSV drop files and bring all tables in step; returns the run's log.

    ``landing_dir`` has a folder of headed CSV files for each source.  Curated orders,
    customers and products hold the latest landed row per key; the daily summary is
    refreshed for the days of affected orders, and the other Gold tables are rebuilt once
    all sources are loaded.  Without modified files only the log grows.
    """
    wh = ctx.warehouse
    found = {name: modified_files(ctx, landing_dir, name).collect() for name in sources}
    found = {name: files for name, files in found.items() if files}
    rows, names = {}, {}
    for name, files in found.items():
        rows[name] = stages.with_lineage(csv_scan(ctx.spark, [literal_path(f.path) for f in files], SOURCES[name]), ctx)
        listed = ctx.spark.createDataFrame([(f.path,) for f in files], "path string")
        names[name] = listed.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))

    def raw_work() -> StageOutcome:
        tables = {name: _without(wh.read_optional("raw", name), names[name], new).unionByName(new) for name, new in rows.items()}
        return stages._write_all(ctx, stages.StageReport("Extract_Source_to_Raw"), "raw", tables)

    def dimension_work() -> StageOutcome:
        tables = {}
        for name in _DIMENSIONS.keys() & rows.keys():
            key, dim = SOURCES[name].key, _DIMENSIONS[name]
            delivered = stages._dim_rows(wh.read("raw", name), dim, ctx)
            tables[dim] = merge.marked_latest(latest_per_key(delivered.where(F.col(key).isNotNull()), key), key)
        return stages._write_all(ctx, stages.StageReport("Load_Dimensions"), "curated", tables)

    before = wh.read_optional("curated", "fact_orders")
    touched = None
    if "orders" in rows:
        # Curated rows name their file, so a repeated run finds the same orders.
        touched = rows["orders"].select("order_id")
        if before is not None:
            touched = touched.unionByName(before.join(names["orders"], "file_name", "left_semi").select("order_id"))
        touched = touched.distinct()

    def fact_work() -> StageOutcome:
        tables = {}
        if touched is not None:
            delivered = wh.read("raw", "orders").join(touched, "order_id", "left_semi")
            current = latest_per_key(curated.fact_orders(delivered, ctx.batch_id, ctx.run_ts, True), "order_id")
            kept = current.limit(0) if before is None else before.join(touched, "order_id", "left_anti").select(*current.columns)
            tables["fact_orders"] = merge.marked_latest(latest_per_key(kept.unionByName(current), "order_id"), "order_id")
        for name in _FACTS.keys() & rows.keys():
            fact, build = _FACTS[name]
            new = build(rows[name], ctx.batch_id, ctx.run_ts, True)
            tables[fact] = _without(wh.read_optional("curated", fact), names[name], new).unionByName(new)
        return stages._write_all(ctx, stages.StageReport("Load_Facts"), "curated", tables)

    def gold_work() -> StageOutcome:
        tables, orders = {}, wh.read_optional("curated", "fact_orders")
        summary = wh.read_optional("gold", "sales_summary_daily")
        if touched is not None:
            if summary is None or not merge.holds_latest(before, "order_id"):
                tables["sales_summary_daily"] = gold.sales_summary_daily(orders, ctx.batch_id, ctx.run_ts)
            else:
                both = before.select("order_id", "order_date").unionByName(orders.select("order_id", "order_date"))
                days = (both.join(touched, "order_id", "left_semi").select(F.to_date("order_date").alias("order_date"))
                        .where("order_date IS NOT NULL").distinct())
                on_days = orders.join(days.withColumnRenamed("order_date", "day"), F.to_date("order_date") == F.col("day"), "left_semi")
                renewed = gold.sales_summary_daily(on_days, ctx.batch_id, ctx.run_ts)
                tables["sales_summary_daily"] = summary.join(days, "order_date", "left_anti").select(*renewed.columns).unionByName(renewed)
        if rows and all(wh.exists("curated", name) for name in stages.CURATED_TABLES):
            built = stages.gold_tables(wh, ctx.batch_id, ctx.run_ts)
            tables |= {name: built[name] for name in ("reporting_sales_wide", "reporting_customer_stats")}
            tables["reporting_sales_wide"] = merge.marked_latest(tables["reporting_sales_wide"], "order_id")
        return stages._write_all(ctx, stages.StageReport("Aggregate_Gold"), "gold", tables,
                                 until=stages.recorded_max_landed(wh, "raw", stages.RAW_TABLES))

    work = {"Extract_Source_to_Raw": raw_work, "Load_Dimensions": dimension_work, "Load_Facts": fact_work, "Aggregate_Gold": gold_work}
    for process, step in work.items():
        ctx.audit.run_stage(process, stages.LAYERS[process], ctx.batch_id, step)
    if found:
        loaded = [(*file, ctx.run_ts) for files in found.values() for file in files]
        wh.append_rows(ctx.spark.createDataFrame(loaded, LOADED_FILES), "system", "loaded_files")
    return stages.run_log(ctx.audit, ctx.batch_id)
