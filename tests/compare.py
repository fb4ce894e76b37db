"""Comparing a Spark result with rows computed another way (DuckDB SQL or
plain Python), as multisets with money compared to the cent."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_lines", "shop_payments",
                 "stage_events", "bookmarks"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, f"{v:.2f}")
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (2, f"{v:.6g}")
    if isinstance(v, int):
        return (2, f"{Decimal(v):.2f}")
    if isinstance(v, datetime):
        return (3, v.isoformat())
    if isinstance(v, date):
        return (3, v.isoformat())
    return (4, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, expected_rows, columns: list[str] | None = None):
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
