"""Search for short test items inside long documents by MinHash containment.

Items are partitioned by their number of shingles.  For each size class a
document is cut into windows of about an item's size, whose MinHash values are
compared with the items' one by one.  If a document contains the share ``t`` of an
item of ``m`` shingles, wherever they stand, one of its windows of ``w`` <= 2 m has
the item's minimum with probability t m / (m + w) or more: with 48 hashes and
t = 0.8 fewer than one pair in a million is missed.  Candidates are verified by
exact containment, word for word.  An item with fewer words than a shingle is looked
up as it stands, among the runs of as many words in every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.shared import in_bitmap, key_bitmap, saved
from tillroll.llm.textarrays import LOWER, TextBlock, distinct_in_documents, mix, text_blocks

HASHES = 48
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _key(minima: np.ndarray, number: int, size_class) -> np.ndarray:
    return mix(minima.astype(np.uint64) | np.uint64(number << 32) | np.asarray(size_class, np.uint64) << np.uint64(40))


def _item_keys(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, replace=LOWER):
            hashes, at = block.shingles(width)
            hashes, items = distinct_in_documents(hashes, block.document_of(at))
            if not len(hashes):
                continue
            firsts = np.flatnonzero(np.diff(items, prepend=-1))
            sizes = np.diff(np.append(firsts, len(items)))
            classes = np.floor(np.log2(sizes)).astype(np.int64)
            ids = part.column("item_id").to_numpy()[items[firsts]]
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            keys = np.concatenate([_key(np.minimum.reduceat(short * f, firsts), k, classes) for k, f in enumerate(_FACTORS)])
            yield pa.RecordBatch.from_pydict({
                "item_id": np.tile(ids, HASHES), "size": np.tile(sizes.astype(np.int64), HASHES),
                "size_class": np.tile(classes, HASHES), "minhash": keys.view(np.int64)})
    return run


def _window_keys(block: TextBlock, width: int, classes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """MinHash keys of every window of every document, with the window's document."""
    hashes, at = block.shingles(width)
    if not len(hashes):
        return
    documents = block.document_of(at)
    place = at - block.words[2][documents]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(place % (2 << classes[0]) == 0)
    levels, window = [], place[cuts] >> (classes[0] + 1)
    for size_class in range(classes[0], classes[-1] + 1):
        levels.append((size_class, cuts if not levels else np.flatnonzero(window % 2 == 0)))
        if len(levels) > 1:
            documents, window = documents[levels[-1][1]], window[levels[-1][1]] >> 1
        else:
            documents = documents[cuts]
        levels[-1] += (documents,)
    for number, factor in enumerate(_FACTORS):
        minima = short * factor
        for size_class, starts, owners in levels:
            minima = np.minimum.reduceat(minima, starts)
            if size_class in classes:
                yield _key(minima, number, size_class), owners


def _find_windows(width: int, classes: list[int], items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, replace=LOWER):
            ids = part.column("doc_id").to_numpy()
            for keys, owners in _window_keys(block, width, classes):
                met = np.flatnonzero(in_bitmap(items.value, keys))
                if len(met):
                    yield pa.RecordBatch.from_pydict({"doc_id": ids[owners[met]], "minhash": keys[met].view(np.int64)})
    return run


def _shingle_texts(column: str, widths: Iterable[int], documents=None, shingles=None, whole: bool = False):
    """Shingles as text (words joined by single blanks); bitmaps may thin out documents and shingles.

    With ``whole``, only those that make up their whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if documents is not None:
                batch = batch.filter(pa.array(in_bitmap(documents.value, batch.column(column).to_numpy())))
            for part, block in text_blocks(iter([batch]), replace=LOWER):
                starts, ends, _ = block.words
                for width in widths:
                    hashes, at = block.shingles(width)
                    met = in_bitmap(shingles.value, hashes) if shingles is not None else np.ones(len(hashes), bool)
                    if whole:
                        met &= block.word_counts[block.document_of(at)] == width
                    hashes, at = hashes[met], at[met]
                    texts = [b" ".join(block.data[starts[k]:ends[k + width - 1]].tobytes().split()).decode() for k in at.tolist()]
                    yield pa.RecordBatch.from_pydict({
                        column: part.column(column).take(pa.array(block.document_of(at))),
                        "shingle": pa.array(texts, pa.string()), "hash": hashes.view(np.int64)})
    return run


def _find_short_items(docs: DataFrame, items: DataFrame, width: int) -> DataFrame | None:
    """Documents that hold an item of fewer than ``width`` words; None without such items."""
    short = saved(items.mapInArrow(_shingle_texts("item_id", range(1, width), whole=True),
                                   "item_id long, shingle string, hash long").distinct(), "short-items")
    widths = [row.words for row in short.select(F.size(F.split("shingle", " ")).alias("words")).distinct().collect()]
    if not widths:
        return None
    known = docs.sparkSession.sparkContext.broadcast(key_bitmap(short, "hash"))
    held = docs.mapInArrow(_shingle_texts("doc_id", widths, shingles=known), "doc_id long, shingle string, hash long")
    return (held.select("doc_id", "shingle").distinct().join(short, "shingle")
            .select("doc_id", "item_id", F.lit(1.0).alias("containment")))


def find_contained_items(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item of whose ``width``-word shingles it has the share ``least`` or more.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of items, and
    ignores other columns.  Case of A-Z and white space don't matter.  Returns
    ``doc_id``, ``item_id``, ``containment``, one row per pair however often rows
    repeat.  An item of fewer than ``width`` words counts as one shingle.  Texts that are
    null or have no word and rows without an id are in no pair.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    keys = saved(items.mapInArrow(_item_keys(width), "item_id long, size long, size_class long, minhash long"), "item-keys")
    classes = sorted(row.size_class for row in keys.select("size_class").distinct().collect())
    short = _find_short_items(docs, items, width)
    if not classes:
        return short if short is not None else docs.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("containment"))
    bitmap = context.broadcast(key_bitmap(keys, "minhash"))
    found = docs.mapInArrow(_find_windows(width, classes, bitmap), "doc_id long, minhash long").distinct()
    pairs = saved(found.join(keys, "minhash").select("doc_id", "item_id").distinct(), "pairs")

    parts = saved(items.mapInArrow(_shingle_texts("item_id", [width]), "item_id long, shingle string, hash long").distinct(), "item-shingles")
    known, suspects = context.broadcast(key_bitmap(parts, "hash")), context.broadcast(key_bitmap(pairs, "doc_id"))
    held = docs.mapInArrow(_shingle_texts("doc_id", [width], suspects, known), "doc_id long, shingle string, hash long").distinct()
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("size"))
    # Candidate pairs decide which shingles meet, so a phrase common to many items and documents adds no others.
    common = (pairs.join(parts.select("item_id", "shingle"), "item_id").join(held.select("doc_id", "shingle"), ["doc_id", "shingle"])
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("common")))
    found = (common.join(sizes, "item_id").withColumn("containment", F.col("common") / F.col("size"))
             .where(F.col("containment") >= least).select("doc_id", "item_id", "containment"))
    return found if short is None else found.unionByName(short)
