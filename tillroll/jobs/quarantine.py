"""A load that sets unusable rows aside with their reasons.

Every delivered row goes to Raw with the list of reasons why it cannot be used, found in
the same pass that writes it.  Rows with a reason are also written to a quarantine table
of their own; the Curated tables are built from the others, so no bad date stops the load
and no row vanishes in a join unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import coerce_money, is_unusable_order_time
from tillroll.jobs import stages
from tillroll.jobs.audit_log import StageOutcome
from tillroll.operators.joins import hot_keys, join_dimension
from tillroll.operators.quality import union_all
from tillroll.sources.schemas import SOURCES

REASONS = "quarantine_reasons"
USABLE = f"size({REASONS}) = 0"
# Keys that must occur in another source: column, source and the column there.
PARENTS = {
    "orders": [("customer_id", "customers", "customer_id")],
    "order_lines": [("order_id", "orders", "order_id"), ("product_id", "products", "product_id")],
    "payments": [("order_id", "orders", "order_id")],
}


def _bad_values(source: str) -> dict[str, F.Column]:
    if source == "orders":
        return {"bad_date": is_unusable_order_time("order_date"), "bad_amount": F.col("total_amount").isNull()}
    return {"bad_amount": coerce_money("payment_amount").isNull()} if source == "payments" else {}


def with_reasons(source: str, frames: dict[str, DataFrame]) -> DataFrame:
    """The rows of a source, each with all reasons why it is unusable (none: an empty list).

    ``null_key``: its key is null; ``orphan``: a key it refers to is null or was never
    delivered; ``bad_date`` and ``bad_amount``: the value cannot be read."""
    rows, orphan = frames[source], F.lit(False)
    reasons = {"null_key": F.col(SOURCES[source].key).isNull()} | _bad_values(source)
    for number, (column, parent, key) in enumerate(PARENTS.get(source, [])):
        known = (frames[parent].where(F.col(key).isNotNull()).select(F.col(key).alias(column)).distinct()
                 .withColumn(f"_known_{number}", F.lit(True)))
        rows = join_dimension(rows, known, column, "left", hot=hot_keys(frames[source], column))
        orphan = orphan | F.col(f"_known_{number}").isNull()
    reasons["orphan"] = orphan
    found = F.array_compact(F.array(*[F.when(is_bad, F.lit(reason)) for reason, is_bad in reasons.items()]))
    return rows.withColumn(REASONS, found).select(*frames[source].columns, REASONS)


def load_with_quarantine(ctx: stages.RunContext, sources) -> DataFrame:
    """Load all sources; per table and drop file, the rows delivered, loaded and quarantined.

    Writes Raw, a Raw table ``quarantined_<source>`` of the unusable rows as delivered
    with their reasons, and the Curated tables of all other rows."""
    wh = ctx.warehouse
    frames = {name: sources.require(name) for name in SOURCES}

    def raw_work() -> StageOutcome:
        report = stages.StageReport("Extract_Source_to_Raw")
        judged = {name: stages.with_lineage(with_reasons(name, frames), ctx) for name in SOURCES}
        outcome = stages._write_all(ctx, report, "raw", judged)
        unusable = {f"quarantined_{name}": wh.read("raw", name).where(f"NOT ({USABLE})") for name in SOURCES}
        stages._write_all(ctx, report, "raw", unusable)
        return outcome

    ctx.audit.run_stage("Extract_Source_to_Raw", "Raw", ctx.batch_id, raw_work)
    stages.load_dimensions(ctx, USABLE)
    stages.load_facts(ctx, USABLE)
    counts = [wh.read("raw", name).groupBy("file_name").agg(
        F.count("*").alias("delivered"), F.count_if(F.expr(USABLE)).alias("loaded"),
        F.count_if(F.expr(f"NOT ({USABLE})")).alias("quarantined")).select(F.lit(f"shop_{name}").alias("table_name"), "*") for name in SOURCES]
    return union_all(counts)
