"""Loading CSV sources without a declared schema.

A column's type follows from all its values, found by one aggregate per source.  It
merges across tasks, so neither the order of rows nor that of files matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import null_if_token
from tillroll.jobs import stages
from tillroll.jobs.audit_log import StageOutcome
from tillroll.sources.drops import csv_scan
from tillroll.sources.schemas import SourceSpec

# The first type that fits every value of a column is its type; text fits always.
TYPE_PATTERNS = {"bigint": r"^-?[0-9]+\z", "double": r"^-?[0-9]+([.][0-9]+)?\z", "boolean": r"^(?i:true|false)\z"}


def _quoted(name: str) -> F.Column:
    return F.col("`" + name.replace("`", "``") + "`")


def inferred_types(rows: DataFrame) -> dict[str, tuple[str, int]]:
    """Type and number of values of every text column; one without values is a string."""
    def facts(name: str) -> F.Column:
        fits = [F.coalesce(F.bool_and(_quoted(name).rlike(pattern)), F.lit(False)).alias(kind) for kind, pattern in TYPE_PATTERNS.items()]
        return F.struct(F.count(_quoted(name)).alias("filled"), *fits)

    found = rows.agg(*[facts(name).alias(f"c{at}") for at, name in enumerate(rows.columns)]).first()
    return {name: (next((kind for kind in TYPE_PATTERNS if own[kind]), "string"), own["filled"])
            for name, own in zip(rows.columns, found, strict=True)}


def load_undeclared_sources(ctx: stages.RunContext, landing_dir: str, names: Sequence[str]) -> DataFrame:
    """Load the CSV files in ``landing_dir/<name>`` into Raw with inferred types.

    Null tokens are null.  A source without a column ``file_name`` gets that of its files.
    No column is known to hold landing times, so the stage's bookmark stays where it is.
    Returns ``source``, ``column_name``, ``data_type`` and ``filled`` (non-null values)."""
    columns = []

    def work() -> StageOutcome:
        tables = {}
        for name in names:
            spec = SourceSpec(name, T.StructType([T.StructField("file_name", T.StringType())]), key="", required=())
            rows = csv_scan(ctx.spark, f"{landing_dir.rstrip('/')}/{name}", spec)
            rows = rows.select(*[null_if_token(_quoted(c)).alias(c) for c in rows.columns])
            types = inferred_types(rows)
            columns.extend((name, column, kind, filled) for column, (kind, filled) in types.items())
            tables[name] = stages.with_lineage(rows.select(*[_quoted(c).cast(types[c][0]).alias(c) for c in rows.columns]), ctx)
        written = stages._write_all(ctx, stages.StageReport("Extract_Source_to_Raw"), "raw", tables)
        return StageOutcome(written.rows, None)

    ctx.audit.run_stage("Extract_Source_to_Raw", "Raw", ctx.batch_id, work)
    return ctx.spark.createDataFrame(columns, "source string, column_name string, data_type string, filled long")
