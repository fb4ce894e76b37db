"""Steps that several operators share: saved tables, bounded key bitmaps and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillroll.session import new_work_dir

BITMAP_BITS = 24


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that lost executors cost no recomputation."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without a ``doc_id`` (a long) one made from their text: equal texts get equal ids, of 2**62 or more."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def unused_name(df: DataFrame) -> str:
    """A column name that the table does not have: one longer than all of its own."""
    return "_" + max(df.columns, key=len)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows with the same ``doc_id``, keep the smallest by all columns in order.

    Only repeated rows are grouped; a table without any is returned as it is.
    """
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if not repeated.head(1):
        return docs
    row = F.min(F.struct(*[c for c in docs.columns if c != "doc_id"])).alias("row")
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row).select("doc_id", "row.*")
    return saved(docs.join(repeated, "doc_id", "left_anti").unionByName(chosen).select(docs.columns), "unique")


def key_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bit for each value of the low ``bits`` bits that occurs in a column of longs.

    Its size is fixed at 2**bits / 8 bytes however many keys there are.  It only
    thins out rows ahead of an exact join: a set bit may be another key's.
    """
    low = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (keys.where(F.col(column).isNotNull())
             .select(F.bitmap_bucket_number(low).alias("bucket"), F.bitmap_bit_position(low).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for part in parts:
        start = (part.bucket - 1) * 4096
        bitmap[start:start + 4096] = np.frombuffer(bytes(part.bits), np.uint8)[:len(bitmap) - start]
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    low = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table (longs ``a``, ``b``) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest one, then its smaller neighbours.  Each step groups
    with partial aggregation and joins on the node; the number of rounds grows
    with the logarithm of the longest path.  The smallest neighbours are written
    before each join: its sides are then plain shuffles, and Spark splits a node
    that holds a large share of all edges.  Returns ``node``, ``component``;
    nodes without an edge to another node are absent.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(saved(lowest(both), "lowest"), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        larger = saved(larger.distinct(), "edges")
        low = saved(lowest(larger), "lowest")
        smaller = (larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(low.withColumnRenamed("low", "b")))
        edges = saved(smaller.distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
