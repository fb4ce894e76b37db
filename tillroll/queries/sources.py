"""Opening the source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.drops import SourceSet

# Batch id stamped by reports that build Curated or Gold rows outside a job run.
REPORT_BATCH_ID = "report"


def sources(spark: SparkSession, source_dir: str) -> SourceSet:
    return SourceSet(spark, source_dir.rstrip("/"), fmt="parquet")


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One declared source (customers, products, orders, order_lines, payments)."""
    return sources(spark, source_dir).require(name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any other table of the folder, read as stored."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
