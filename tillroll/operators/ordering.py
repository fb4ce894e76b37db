"""Positions in a global order without funnelling rows through one task.

A ``row_number`` window without ``partitionBy`` moves every row into a
single partition.  ``with_position`` instead sorts with range partitioning,
counts rows per sorted partition (one small row per partition), turns those
counts into offsets and adds each row's index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (include a unique tie-breaker); the sorted
    rows are checkpointed to the shared checkpoint folder so both passes see
    the same partitioning.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_part").count()
        .withColumn("_offset", F.coalesce(
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .drop("count")
    )
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("int"))
        .drop("_part", "_row_id", "_offset")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most n rows per partition; numbering then runs over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
