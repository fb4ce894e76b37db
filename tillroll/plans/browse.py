"""Browsing helpers: previews and ad-hoc SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

PREVIEW_SIZES = (1, 3, 5, 10)


def table_preview(df: DataFrame, n: int = 5, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table, optionally in a given order.

    Without an order this is a plain ``limit`` (any n rows, read from as few
    partitions as needed); with one it is a distributed top-n."""
    if n not in PREVIEW_SIZES:
        raise ValueError(f"preview size must be one of {PREVIEW_SIZES}")
    return (df.orderBy(*order) if order else df).limit(n)


def zone_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run free SQL text over tables exposed as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
