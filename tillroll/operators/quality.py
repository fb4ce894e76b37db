"""Data quality checks that return DataFrames (they never only print).

All checks pre-aggregate before any join, so a key that carries a large
share of the rows is reduced map-side first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts_with_distinct(df: DataFrame) -> DataFrame:
    """One row: rows and distinct rows (all columns compared, nulls equal)."""
    copies = df.groupBy(*df.columns).count()
    return copies.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"))


def exact_duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and surplus (= rows that repeat another row exactly)."""
    counts = row_counts_with_distinct(df)
    return counts.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("surplus"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-null key values on more than one row: occurrences and distinct versions."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).count()
    return (versions.groupBy(key)
            .agg(F.sum("count").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "occurrences", "versions"))


def orphan_records(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                   relation: str) -> DataFrame:
    """Child key values an inner join to the parent would lose, with their row counts.

    Null child keys are always lost.  The child is reduced to one row per key
    value before the anti-join against the distinct non-null parent keys."""
    per_key = child.groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("key_value")).distinct()
    return (per_key.join(parents, "key_value", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("key_value").cast("string"), "rows"))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that no order line carries, with their order row counts."""
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    carried = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.where(F.col("order_id").isNotNull()).join(carried, "order_id", "left_anti")


def table_defects(df: DataFrame, key: str, bad_values: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows with each defect (``check``, ``bad_rows``), all from one scan.

    ``null_key``: the key is null; ``repeated_key``: a non-null key is on more than one
    row; ``exact_copy``: surplus rows that repeat another one; and one check per
    condition of ``bad_values``.  Equal rows are counted together first, then keys."""
    bad_values = dict(bad_values or {})
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy(F.col(key).alias("_key")).agg(
        F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") - 1).alias("_copies"),
        *[F.sum(F.when(is_bad, F.col("_rows"))).alias(check) for check, is_bad in bad_values.items()])
    has_key = F.col("_key").isNotNull()
    checks = {"null_key": F.when(~has_key, F.col("_rows")),
              "repeated_key": F.when(has_key & (F.col("_rows") > 1), F.col("_rows")),
              "exact_copy": F.col("_copies")} | {check: F.col(check) for check in bad_values}
    totals = per_key.agg(*[F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(check) for check, rows in checks.items()])
    return totals.unpivot([], list(checks), "check", "bad_rows")


def orphan_rows(children: Mapping[str, DataFrame], child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of each child table that an inner join to the parent would lose (``table_name``, ``bad_rows``).

    The children are counted by key together, so the parent is read once for all.
    Spark would move an anti-join below that count and read it once per child."""
    keys = union_all([df.select(F.col(child_key).alias("_key"), *[F.lit(int(n == name)).alias(n) for n in children])
                      for name, df in children.items()])
    parents = (parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_key")).distinct()
               .withColumn("_known", F.lit(True)))
    lost = (keys.groupBy("_key").agg(*[F.sum(n).alias(n) for n in children])
            .join(parents, "_key", "left").where(F.col("_known").isNull()))
    return (lost.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in children])
            .unpivot([], list(children), "table_name", "bad_rows"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
