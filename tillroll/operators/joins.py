"""Join helpers: suffixing name clashes, keeping existing columns, and
dimension joins that stay safe when the dimension is large or a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when a count proves it has at most this many
# rows; beyond it the join shuffles both sides.  A broadcast passes whole through
# the driver, several at a time in some jobs, so they stay at some tens of MB.
# Spark judges by compressed file size, and by itself would broadcast a million
# customers from a 10 MB file, so larger dimensions ask for a merge join.
BROADCAST_ROW_LIMIT = 100_000
# A key on at least this many fact rows is treated as hot and salted.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 32


def join_with_suffix(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
                     how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Equi-join where, on a name clash, the left column keeps its name and the
    right one gets ``suffix``.  Null keys match nothing (SQL semantics)."""
    on = [on] if isinstance(on, str) else list(on)
    clashes = {c: c + suffix for c in right.columns if c in left.columns and c not in on}
    return left.join(right.withColumnsRenamed(clashes) if clashes else right, on, how)


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys carried by at least ``min_rows`` rows.  At most rows/min_rows keys
    can qualify, so the result is small by construction."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= min_rows).select(key))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   broadcast_limit: int = BROADCAST_ROW_LIMIT,
                   hot: DataFrame | None = None, salt_buckets: int = SALT_BUCKETS,
                   dim_rows: int | None = None) -> DataFrame:
    """Join a fact to a dimension holding at most one row per ``key``.

    * A dimension proven small by a count is broadcast: no shuffle of the fact
      and no skew, however hot a key is.
    * A larger dimension is shuffle-joined.  When ``hot`` lists hot keys (see
      ``hot_keys``), fact rows of those keys are spread over ``salt_buckets``
      salts and the matching dimension rows are replicated once per salt, so
      no single task receives a hot key's rows whole.

    ``dim_rows`` is the dimension's row count when already known (e.g. recorded
    when it was written); otherwise it is counted.
    """
    if (dim.count() if dim_rows is None else dim_rows) <= broadcast_limit:
        return fact.join(F.broadcast(dim), key, how)
    if hot is None or hot.isEmpty():
        return fact.join(dim.hint("merge"), key, how)
    flagged = F.broadcast(hot.select(F.col(key).alias("_hot_key")).withColumn("_is_hot", F.lit(True)))
    salted_fact = (
        fact.join(flagged, fact[key] == flagged["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_is_hot"),
                                    F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)))
                    .otherwise(F.lit(0)).cast("int"))
        .drop("_hot_key", "_is_hot")
    )
    salted_dim = (
        dim.join(flagged, dim[key] == flagged["_hot_key"], "left")
        .withColumn("_salt", F.explode(
            F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
            .otherwise(F.array(F.lit(0)))))
        .drop("_hot_key", "_is_hot")
    )
    return salted_fact.join(salted_dim.hint("merge"), [key, "_salt"], how).drop("_salt")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (e.g. a grand total) to every row,
    as a broadcast equi-join on a constant key."""
    left = df.withColumn("_scalar_key", F.lit(1))
    right = F.broadcast(one_row.withColumn("_scalar_key", F.lit(1)))
    return left.join(right, "_scalar_key").drop("_scalar_key")
