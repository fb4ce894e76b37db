"""Hard negatives for contrastive training: rows of other labels whose scores lie in a window below a positive's.

Candidates are sorted along a Hilbert curve and written as blocks of neighbouring rows,
each with the least and greatest value of every dimension.  From these, interval
arithmetic bounds the scores that an anchor can have with any row of a block.  A block is
read only if its bounds meet a window of some anchor, and compared only with those
anchors whose windows they meet; windows narrow as better rows are found.

Anchors are taken in waves of at most ``WAVE_BLOCKS`` blocks, so what is sent to the
tasks has a fixed size and every task holds one block of candidates at a time.  Scores are
exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.shared import one_row_per_id, saved
from tillroll.session import new_work_dir

BLOCK_ROWS = 1024
WAVE_BLOCKS = 16
ANCHORS_AT_ONCE = 256
LARGEST = 1 << 25
_NONE = np.iinfo(np.int64).min
_BLOCK = "region int, block long, low binary, high binary, ids binary, labels binary, vectors binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """First 63 bits of the place of each point on the Hilbert curve through a cube of side ``2**bits``."""
    axes = np.ascontiguousarray(points.T).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    key, used = np.zeros(axes.shape[1], np.int64), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes[:63 - used]:
            key = key << 1 | (axis >> bit & 1)
        used += min(len(axes), 63 - used)
    return key


def _components(vectors: pa.ListArray, scale: int, dims: int) -> np.ndarray:
    """Vectors as rows of integers, floor(scale * x); shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(vectors), dims), np.int32)
    out[np.arange(dims) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int32)
    return out


def _place(scale: int, dims: int, extent: int):
    """Add each row's integers and its place on the curve."""
    bits = max(1, min(64 // dims, extent.bit_length() + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _components(batch.column("embedding"), scale, dims)
            cells = (vectors.astype(np.int64) + extent) * (1 << bits) // (2 * extent + 1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"), "place": hilbert_keys(cells, bits),
                "vector": pa.array([row.tobytes() for row in vectors], pa.binary())})
    return run


def _pack(dims: int):
    """Blocks of up to ``BLOCK_ROWS`` neighbouring rows with the range of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, count, waiting = TaskContext.get().partitionId(), 0, None

        def block(rows: pa.Table) -> pa.RecordBatch:
            vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int32).reshape(-1, dims)
            columns = {"low": vectors.min(axis=0), "high": vectors.max(axis=0), "ids": rows["vec_id"].to_numpy(),
                       "labels": rows["label"].to_numpy(), "vectors": vectors}
            return pa.RecordBatch.from_pydict(
                {"region": pa.array([region], pa.int32()), "block": [(region << 32) + count]}
                | {name: pa.array([np.ascontiguousarray(column).tobytes()], pa.binary()) for name, column in columns.items()})

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting else rows
            while waiting.num_rows >= BLOCK_ROWS:
                yield block(waiting.slice(0, BLOCK_ROWS))
                waiting, count = waiting.slice(BLOCK_ROWS), count + 1
        if waiting:
            yield block(waiting)
    return run


def write_blocks(rows: DataFrame, dims: int) -> DataFrame:
    """Write rows along the curve as blocks, in one folder for each stretch of it."""
    path = new_work_dir(rows.sparkSession, "blocks")
    blocks = (rows.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
              .select("vec_id", "label", "vector").mapInArrow(_pack(dims), _BLOCK))
    blocks.write.partitionBy("region").parquet(path)
    return rows.sparkSession.read.schema(_BLOCK).parquet(path)


@dataclass
class Windows:
    """For each anchor (``ids``, ``labels``, ``vectors``), equally many windows of scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score each vector can have with vectors between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0).astype(np.int64), np.minimum(vectors, 0).astype(np.int64)
    low, high = low.astype(np.int64), high.astype(np.int64)
    return up @ low + down @ high, up @ high + down @ low


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where all sums are small enough for it."""
    norms = [np.sqrt((v.astype(np.float64)**2).sum(axis=1).max()) for v in (anchors, rows)]
    kind = next(kind for kind, most in ((np.float32, 2.0**23), (np.float64, 2.0**52), (np.int64, np.inf)) if norms[0] * norms[1] < most)
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _regions_to_read(windows):
    """Regions with a block whose bounds meet a window; reads the ranges alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found = windows.value, set()
        for batch in batches:
            for region, low, high in zip(*(batch.column(k).to_pylist() for k in ("region", "low", "high"))):
                if region not in found:
                    least, most = _bounds(own.vectors, np.frombuffer(low, np.int32), np.frombuffer(high, np.int32))
                    if ((own.low <= most[:, None]) & (own.high >= least[:, None]) & (own.low <= own.high)).any():
                        found.add(region)
        yield pa.RecordBatch.from_pydict({"region": pa.array(sorted(found), pa.int32())})
    return run


_FOUND = "anchor int, window int, vec_id long, score long"


def _search(windows):
    """The best rows of this task's blocks in each window, ties by smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Windows = windows.value
        count, each = own.low.shape
        scores, ids = np.full((count * each, own.best), _NONE), np.zeros((count * each, own.best), np.int64)
        least = own.low.copy()

        def keep(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
            """Merge rows found with the best so far, and raise the scores that windows still ask for."""
            changed = np.unique(window)
            old = np.repeat(changed, own.best), scores[changed].ravel(), ids[changed].ravel()
            window, score, vec_id = (np.concatenate(pair) for pair in zip(old, (window, score, vec_id)))
            real = np.flatnonzero(score != _NONE)
            order = real[np.lexsort((vec_id[real], -score[real], window[real]))]
            window, score, vec_id = window[order], score[order], vec_id[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            top = rank < own.best
            scores[changed] = _NONE
            scores[window[top], rank[top]], ids[window[top], rank[top]] = score[top], vec_id[top]
            flat = least.reshape(-1)
            flat[changed] = np.maximum(flat[changed], scores[changed, -1])

        for batch in batches:
            for low, high, *rows in zip(*(batch.column(k).to_pylist() for k in ("low", "high", "ids", "labels", "vectors"))):
                row_ids, labels, vectors = (np.frombuffer(data, kind) for data, kind in zip(rows, (np.int64, np.int64, np.int32)))
                vectors = vectors.reshape(len(row_ids), -1)
                below, above = _bounds(own.vectors, np.frombuffer(low, np.int32), np.frombuffer(high, np.int32))
                meets = ((least <= above[:, None]) & (own.high >= below[:, None]) & (least <= own.high)).any(axis=1)
                chosen = np.flatnonzero(meets)
                for start in range(0, len(chosen), ANCHORS_AT_ONCE):
                    part = chosen[start:start + ANCHORS_AT_ONCE]
                    score = _scores(own.vectors[part], vectors)
                    fits = (own.labels[part, None] == labels) == own.same_label
                    fits &= own.ids[part, None] != row_ids
                    for number in range(each):
                        inside = fits & (score >= least[part, number, None]) & (score <= own.high[part, number, None])
                        crowded = np.flatnonzero(inside.sum(axis=1) > own.best)
                        if len(crowded):
                            last = np.partition(np.where(inside[crowded], score[crowded], _NONE), -own.best, axis=1)[:, -own.best]
                            inside[crowded] &= score[crowded] >= last[:, None]
                        anchor, row = np.nonzero(inside)
                        if len(anchor):
                            keep(part[anchor] * each + number, score[anchor, row], row_ids[row])
        window, rank = np.nonzero(scores != _NONE)
        yield pa.RecordBatch.from_pydict({"anchor": (window // each).astype(np.int32), "window": (window % each).astype(np.int32),
                                          "vec_id": ids[window, rank], "score": scores[window, rank]})
    return run


def _best_rows(blocks: DataFrame, windows: Windows) -> DataFrame:
    """The best rows of all blocks for each anchor and window, with their ``rank`` from 1."""
    spark = blocks.sparkSession
    sent = spark.sparkContext.broadcast(windows)
    if (windows.low > _NONE).all():
        regions = blocks.select("region", "low", "high").mapInArrow(_regions_to_read(sent), "region int").distinct().collect()
        blocks = blocks.where(F.col("region").isin([row.region for row in regions]))
    found = blocks.select("low", "high", "ids", "labels", "vectors").mapInArrow(_search(sent), _FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.best)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label`` (an integer), and
    ignores other columns.  A score is the inner product of two vectors with components
    floor(scale * x); higher comes first, ties by smaller ``vec_id``.  Anchors are the rows
    whose id is divisible by ``every``.  An anchor's positives are its best other rows of the
    same label.  Its negatives for a positive are the best rows of other labels that score
    from ``least_percent`` to ``most_percent`` % of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or vector, or with
    a component that is null or not finite, take no part.  Of rows with the same id the
    smallest counts.  Shorter vectors end in zeros, and components beyond 2**25 count as that.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"),
                           F.col("label").cast("long").alias("label")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    valid = one_row_per_id(valid.withColumnRenamed("vec_id", "doc_id")).withColumnRenamed("doc_id", "vec_id")
    shape = valid.agg(F.max(F.size("embedding")).alias("dims"), F.max(F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding")))).alias("extent")).first()
    dims = max(shape.dims or 0, 1)
    extent = int(min((shape.extent or 0) * scale + 1, LARGEST))
    placed = valid.mapInArrow(_place(scale, dims, extent), "vec_id long, label long, place long, vector binary")
    blocks = write_blocks(placed, dims)
    anchors = write_blocks(placed.where(F.col("vec_id") % every == 0), dims)
    numbers = [row.block for row in anchors.select("block").orderBy("block").collect()]

    waves = []
    for start in range(0, len(numbers), WAVE_BLOCKS):
        wave = numbers[start:start + WAVE_BLOCKS]
        rows = anchors.where(F.col("block").between(wave[0], wave[-1])).select("ids", "labels", "vectors").collect()
        ids, labels, own = (np.frombuffer(b"".join(bytes(row[k]) for row in rows), kind)
                            for k, kind in enumerate((np.int64, np.int64, np.int32)))
        own, full = own.reshape(len(ids), dims), np.ones((len(ids), 1), np.int64)
        best = _best_rows(blocks, Windows(ids, labels, own, full * _NONE, full * -(_NONE + 1), True, positives)).toArrow()
        anchor, rank, vec_id, score = (best[k].to_numpy() for k in ("anchor", "rank", "vec_id", "score"))
        positive_ids = np.zeros((len(ids), positives), np.int64)
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        positive_ids[anchor, rank - 1] = vec_id
        low[anchor, rank - 1], high[anchor, rank - 1] = -(-least_percent * score // 100), most_percent * score // 100
        found = _best_rows(blocks, Windows(ids, labels, own, low, high, False, negatives))
        pairs = spark.createDataFrame(pa.table({"anchor": anchor, "window": (rank - 1).astype(np.int32), "anchor_id": ids[anchor],
                                                "positive_id": vec_id, "positive_score": score}))
        waves.append(saved(found.join(pairs, ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    if not waves:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = waves[0]
    for wave in waves[1:]:
        result = result.unionByName(wave)
    return result
