"""Loading plain CSV drops: files that hold data and nothing about their own origin.

File name and landing time come from the file itself, and columns that no schema
declares stay with their rows up to Curated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs import stages
from tillroll.jobs.audit_log import StageOutcome
from tillroll.plans import curated
from tillroll.sources.drops import FILE_POSITION, SourceSet
from tillroll.sources.schemas import SOURCES

_UNKNOWN = "_unknown"
# Curated tables by stage, each with the source it is built from.
CURATED: dict[str, dict[str, tuple[str, Callable[..., DataFrame]]]] = {
    "Load_Dimensions": {"dim_customers": ("customers", curated.dim_customers), "dim_products": ("products", curated.dim_products)},
    "Load_Facts": {"fact_orders": ("orders", curated.fact_orders), "fact_order_lines": ("order_lines", curated.fact_order_lines),
                   "fact_payments": ("payments", curated.fact_payments)},
}


def _with_all_columns(build: Callable[..., DataFrame], raw: DataFrame, source: str, ctx: stages.RunContext) -> DataFrame:
    """A Curated table with its source file and all columns that the source's schema lacks.

    They travel as one value, so their names and number don't matter to what builds the table."""
    known = {*SOURCES[source].columns, FILE_POSITION, "ingestion_timestamp", "batch_id", "source_system", "source_filename"}
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in raw.columns if c not in known]
    rows = raw.withColumn(_UNKNOWN, F.struct(*kept, "source_filename"))
    landed = {"keep_landed_at": True} if source in ("customers", "products") else {}
    table = build(rows, ctx.batch_id, ctx.run_ts, True, carry=(_UNKNOWN,), **landed)
    return table.select(*[c for c in table.columns if c != _UNKNOWN], f"{_UNKNOWN}.*")


def load_plain_drops(ctx: stages.RunContext, landing_dir: str) -> list[stages.StageReport]:
    """Load the CSV folders ``customers``, ``products``, ``orders``, ``order_lines`` and ``payments`` through Raw into Curated.

    Folders that don't exist are skipped.  Raw keeps every line and column.  A dimension
    keeps the first line of the earliest file for each key.  Every stage's bookmark moves
    to the latest landing time.  A line with more fields than its header fails the load
    and names the file."""
    reports = [stages.extract_to_raw(ctx, SourceSet(ctx.spark, landing_dir.rstrip("/"), fmt="csv"))]
    arrived = {name for name, _ in reports[0].tables}
    for stage, tables in CURATED.items():
        built = {table: (source, build) for table, (source, build) in tables.items() if source in arrived}
        if not built:
            continue
        report = stages.StageReport(stage)

        def work(built=built, report=report) -> StageOutcome:
            frames = {table: _with_all_columns(build, ctx.warehouse.read("raw", source), source, ctx)
                      for table, (source, build) in built.items()}
            written = stages._write_all(ctx, report, "curated", frames)
            return StageOutcome(written.rows, stages.recorded_max_landed(ctx.warehouse, "raw", [source for source, _ in built.values()]))

        ctx.audit.run_stage(stage, "Curated", ctx.batch_id, work)
        reports.append(report)
    return reports
