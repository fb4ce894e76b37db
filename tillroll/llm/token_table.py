"""Token ids of documents as Parquet list columns that can be read selectively.

Rows are in ascending ``doc_id`` order over all files, so a range of documents is
a range of pages, which Parquet's page indexes find.  Ids are dictionary-encoded;
``doc_id`` and ``n_tokens`` are delta-encoded and can be read without the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.encoding import BLOCK_BYTES, encoder, read_vocabulary
from tillroll.llm.textarrays import text_blocks

SCHEMA = "doc_id long, n_tokens int, tokens array<int>, shard int"
LAYOUT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.row.count.limit": "2000",
}


def _encode(vocabulary, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary.value)
        for part, block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            ids, bounds = tokens.encode_block(block)
            if end_id is not None:
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_tokens": np.diff(bounds).astype(np.int32),
                                              "tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))})
    return run


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                      layout: dict[str, str] | None = None) -> None:
    """Encode every whole text and write it to a new folder, one row per document in ``doc_id`` order.

    Takes ``doc_id`` and ``text`` and ignores other columns.  A null or empty text
    has no ids but the ``end_id``, which follows every document if given.
    Documents without an id come first.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(_encode(vocabulary, end_id), "doc_id long, n_tokens int, tokens array<int>"))
    rows.withColumn("shard", F.spark_partition_id()).write.options(**LAYOUT | (layout or {})).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; select only the columns needed."""
    return spark.read.schema(SCHEMA).parquet(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        bounds = lists.offsets.to_numpy()
        data = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(data[a * 4:b * 4]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds).astype(np.int64),
                                          "shard": batch.column("shard"), "ids_crc32": pa.array(sums, pa.int64())})


def token_digests(table: DataFrame) -> DataFrame:
    """Per document: where its ids start in the sequence of all ids, how many they are, and their CRC-32."""
    rows = table.select("doc_id", "shard", "tokens").mapInArrow(
        _digest, "doc_id long, n_tokens long, shard int, ids_crc32 long")
    sizes = table.groupBy("shard").agg(F.sum(F.col("n_tokens").cast("long")).alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc_id", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return (rows.withColumn("inside", inside).join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
