"""Near-duplicates by SimHash fingerprints that differ in at most three bits.

Fingerprints are compared through deletion-variant signatures.  A fingerprint of 64
bits is cut into two halves.  Three differing bits fall on both, so one half differs in
at most one bit.  Each half is indexed 32 times, each time with another bit left out:
halves that differ in one bit are equal without it, and equal halves always are.

Fingerprints that share a signature are compared exactly.  Where more than
``MOST_COMPARED`` different ones share it, the other half is cut and indexed the same
way, and then a half of that.  After the third cut no more than 2**11 different
fingerprints can agree, so no comparison grows with the table and none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.shared import connected_components, saved
from tillroll.operators.joins import join_dimension

MOST_BITS = 3
MOST_COMPARED = 2048
MOST_SENT = 1_000_000
SEED = 42
_CHUNK = 1 << 15


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words of one text, in chunks; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    for at in range(0, len(words) - width + 1, _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at + width - 1:at + width - 1 + _CHUNK].tolist())
        yield np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans], np.uint64)


def fingerprint(text: bytes | None, width: int) -> int:
    """Bit by bit, the majority of a text's shingle hashes; 0 for a text without words."""
    ones, count = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or b"", width):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _read_fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), width) for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": pa.array(prints, pa.int64())})
        pa.default_memory_pool().release_unused()
    return run


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """One row for each bit left out of either half of ``free``, the last ``width`` bits not yet indexed.

    ``rows`` has ``bits``, ``free`` and the ``signature`` they share so far.
    """
    half = width // 2
    low = f"free & {(1 << half) - 1}L"
    high = f"shiftrightunsigned(free, {half}) & {(1 << half) - 1}L"
    cut = rows.select("bits", "free", "signature", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("at"))
    cut = cut.select("bits", "signature", "at", F.expr(f"if(at < {half}, {low}, {high})").alias("part"),
                     F.expr(f"if(at < {half}, {high}, {low})").alias("free"))
    known = F.expr(f"part & ~shiftleft(1L, at % {half})")
    return cut.select("bits", "free", F.xxhash64("signature", "at", known).alias("signature"))


def _link_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie linked fingerprints of each signature to the first of their group; rows come sorted by signature."""
    def ties(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        bits = np.unique(np.concatenate(parts))
        waiting, a, b = np.ones(len(bits), dtype=bool), [], []
        while waiting.any():
            first = int(np.argmax(waiting))
            reached = np.array([first])
            waiting[first] = False
            while len(reached):
                near = np.zeros(len(bits), dtype=bool)
                for part in np.array_split(reached, len(reached) // 256 + 1):
                    near |= (np.bitwise_count(bits[part, None] ^ bits[None, :]) <= MOST_BITS).any(axis=0)
                reached = np.flatnonzero(near & waiting)
                waiting[reached] = False
                a.append(bits[reached])
                b.append(np.full(len(reached), bits[first]))
        return np.concatenate(a), np.concatenate(b)

    signature, parts = None, []
    for batch in batches:
        found, bits = batch.column("signature").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(found)) + 1
        a, b = [], []
        for start, end in zip([0, *cuts], [*cuts, len(found)]):
            if start == end:
                continue
            if found[start] != signature:
                if parts:
                    for side, values in zip((a, b), ties(parts)):
                        side.append(values)
                signature, parts = found[start], []
            parts.append(bits[start:end])
        if a:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
    if parts:
        a, b = ties(parts)
        yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})


def link_fingerprints(prints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Ties (``a``, ``b``) that join all fingerprints linked by up to three differing bits.

    ``prints`` has different longs ``bits``.  Not every linked pair is returned, but
    every one is connected by the ties.
    """
    rows, ties = prints.select("bits", F.col("bits").alias("free"), F.lit(0).cast("long").alias("signature")), []
    for width in (64, 32, 16):
        variants = _variants(rows, width)
        shared = saved(variants.groupBy("signature").agg(F.count("*").alias("sharing"), F.min("bits").alias("a"), F.max("bits").alias("b"))
                       .where("sharing > 1"), "signatures")
        ties.append(shared.where(f"sharing = 2 AND bit_count(a ^ b) <= {MOST_BITS}").select("a", "b"))
        last = width == 16
        compared = shared.where("sharing > 2" if last else f"sharing BETWEEN 3 AND {most_compared}").select("signature")
        # Few signatures are sent to all tasks, which spares a second shuffle of the variants.
        ties.append(join_dimension(variants, compared, "signature", broadcast_limit=MOST_SENT).select("signature", "bits").repartition("signature")
                    .sortWithinPartitions("signature").mapInArrow(_link_within, "a long, b long"))
        crowded = shared.where(f"sharing > {most_compared}").select("signature")
        if last or not crowded.head(1):
            break
        rows = saved(variants.join(crowded, "signature"), "crowded")
    linked = ties[0]
    for more in ties[1:]:
        linked = linked.unionByName(more)
    return linked


def simhash_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """Fingerprint every document and link those that differ in at most three bits.

    Takes ``doc_id`` (a long) and ``text`` and ignores other columns.  Returns one row per
    document: ``doc_id``, ``bits`` (the fingerprint as a long) and ``component_id``, the
    smallest id reachable by links, the own one included.  Words are lower-cased (A-Z)
    and cut at ASCII white space.  A text of fewer words than ``width`` is one shingle as a
    whole; a null text or one without words has fingerprint 0, which links like any
    other.  Rows without an id are left out; repeated rows count once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    members = saved(texts.mapInArrow(_read_fingerprints(width), "doc_id long, bits long").distinct(), "fingerprints")
    firsts = saved(members.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "different")
    groups = connected_components(link_fingerprints(firsts.select("bits")))
    labels = (firsts.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
              .select("bits", "doc_id", F.coalesce("component", "bits").alias("component")))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = saved(labels.join(smallest, "component").select("bits", "component_id"), "labels")
    return members.join(labels, "bits").select("doc_id", "bits", "component_id")
