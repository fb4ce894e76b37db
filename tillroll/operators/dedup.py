"""Pick one row per key by an ordering column.

Implemented as a grouped ``min``/``max`` over a struct that leads with the
ordering column, not as a ``row_number`` window: the aggregate combines
map-side, so a key holding a large share of all rows is reduced inside each
map task before the shuffle instead of landing whole in one task.  Ties on
the ordering column are broken by the remaining columns, so the pick is
deterministic, and exact copies collapse to one row.  Null keys form one
group, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, pick, columns: Sequence[str] | None):
    keys = list(keys)
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in carried])
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    out: list[Column] = []
    for c in columns:
        out.append(F.col(c) if c in keys else F.col(f"_best.{c}").alias(c))
    return best.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str = "landed_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (first delivered)."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order_col, F.min, columns)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str = "landed_at",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (latest delivered)."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order_col, F.max, columns)
