"""Exact Jaccard similarity join of documents on their word shingles.

Two documents link when their sets of distinct ``width``-word shingles overlap by
at least ``percent`` % of their union.  The join partitions the universe of
shingles by hash into segments, more of them for larger sets:

* Linked sets of a size band differ in at most ``h`` shingles.  Give every
  segment an allowance: 1 lets it match only if equal, 2 also if it differs in
  one shingle.  If the allowances add up to more than ``h``, some segment of
  every linked pair matches within its allowance (pigeonhole).
* A signature is the hash of one segment's subset; a segment with allowance 2
  also has the subset without each one of its shingles.  The cheapest layout
  by expected signatures is chosen for each band.
* Subsets of one shingle (two with allowance 2) are not worth an entry.  A set
  left with too few others is also indexed by each single shingle.
* A set with more matches to spare than it has crowded signatures leaves the
  crowded ones, such as those of licence lines.  No pair gets lost by that:
  each side gives up at most half of what it can spare.

Sets that share a signature form clusters, within which all pairs are verified
exactly; clusters of any size are cut into blocks, and each pair of blocks is one
task's unit of work.  Equal sets are joined once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.shared import connected_components, in_bitmap, key_bitmap, saved
from tillroll.llm.textarrays import LOWER, TextBlock, distinct_in_documents, mix, text_blocks

BAND_GROWTH = 1.5
CROWDED = 8
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20


def most_differences(sizes: np.ndarray, partner_sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles linked sets of these sizes can differ in."""
    return (100 - percent) * (sizes + partner_sizes) // (100 + percent)


@lru_cache(maxsize=None)
def band_tops(percent: int) -> np.ndarray:
    """Largest set size of each band; the first band's sets can only link to equal ones."""
    tops = [1]
    while most_differences(2 * (tops[0] + 1), 1, percent) < 1:
        tops[0] += 1
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_GROWTH)))
    return np.array(tops)


@lru_cache(maxsize=None)
def layout(band: int, percent: int) -> tuple[int, int]:
    """Number of segments for a band and how many of them have allowance 2, at the least expected cost."""
    size = int(band_tops(percent)[band])
    needed = int(most_differences(size, size, percent)) + 1
    needed += needed // 8
    segments = np.arange(1, 2 * needed + 3)[:, None]
    wider = np.arange(0, 9)[None, :]
    mean, rest = size / segments, 1 - 1 / segments
    two = 1 - rest**size - mean * rest**(size - 1)
    three = two - mean * (size - 1) / segments / 2 * rest**(size - 2)
    holds = ((segments - wider) * two + 2 * wider * three >= needed) & (wider <= segments)
    cost = np.where(holds, segments + wider * mean, np.inf)
    at = np.unravel_index(np.argmin(cost), cost.shape)
    return int(segments[at[0], 0]), int(wider[0, at[1]])


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's documents with the document of each, and the set sizes."""
    hashes, at = block.shingles(width)
    documents = block.document_of(at)
    short = np.flatnonzero((block.word_counts > 0) & (block.word_counts < width))
    if len(short):
        firsts = block.words[2]
        whole = np.array([np.bitwise_xor.reduce(mix(block.word_hashes[firsts[d]:firsts[d + 1]] + np.arange(
            1, block.word_counts[d] + 1, dtype=np.uint64))) for d in short], np.uint64)
        hashes, documents = np.concatenate([hashes, whole]), np.concatenate([documents, short])
    hashes, documents = distinct_in_documents(hashes, documents)
    return hashes, documents, np.bincount(documents, minlength=block.size)


def _sums(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sum of 64-bit values per group, modulo 2**64."""
    low = np.bincount(groups, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
    high = np.bincount(groups, (values >> np.uint64(32)).astype(np.float64), count)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def set_keys(hashes: np.ndarray, documents: np.ndarray, count: int) -> np.ndarray:
    """One 64-bit key per set: equal sets have equal keys."""
    return mix(_sums(mix(hashes + np.uint64(7)), documents, count))


def signatures(hashes: np.ndarray, documents: np.ndarray, sizes: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets, the set of each, and how many of its signatures each set may leave (0: none)."""
    tops = band_tops(percent)
    own = np.searchsorted(tops, sizes)
    reach = np.searchsorted(tops, sizes * 100 // percent)
    spare = np.full(len(sizes), np.iinfo(np.int32).max)
    keys, owners = [], []
    for band in range(1, int(reach.max(initial=0)) + 1):
        member = (own <= band) & (band <= reach)
        if not member.any():
            continue
        segments, wider = layout(band, percent)
        numbers = np.cumsum(member) - 1
        inside = member[documents]
        of, values = numbers[documents[inside]], mix(hashes[inside])
        segment = ((values >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        cell = of * segments + segment
        values = mix(values + np.uint64(band))
        count = int(member.sum())
        held = np.bincount(cell, minlength=count * segments)
        total = _sums(values, cell, count * segments)
        allowance = 1 + (np.arange(count * segments) % segments < wider)
        strong = held > allowance
        partner = np.minimum(sizes[member] * 100 // percent, tops[band])
        differ = most_differences(sizes[member], np.maximum(partner, sizes[member]), percent)
        beyond = (strong * allowance).reshape(count, segments).sum(axis=1) - differ - 1
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        full = np.flatnonzero(held >= 2)
        members = np.flatnonzero(member)
        keys.append(mix(total[full] + salt[full % segments]))
        owners.append(members[full // segments])
        if wider:
            less = np.flatnonzero((segment < wider) & (held[cell] >= 3))
            keys.append(mix(total[cell[less]] - values[less] + salt[segment[less]]))
            owners.append(members[of[less]])
        single = np.flatnonzero((beyond < 0)[of])
        keys.append(mix(values[single] ^ np.uint64(0x5BD1E995)))
        owners.append(members[of[single]])
        spare[members] = np.minimum(spare[members], np.maximum(beyond, 0) // (4 if wider else 2))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), spare
    return np.concatenate(keys), np.concatenate(owners), spare


def _longs(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: np.ascontiguousarray(column).view(np.int64) for name, column in columns.items()})


def _first_seen(keys: np.ndarray, seen: set) -> np.ndarray:
    """Positions of keys that this task has not met yet."""
    _, firsts = np.unique(keys, return_index=True)
    new = [at for at in firsts.tolist() if int(keys[at]) not in seen]
    seen.update(keys[new].tolist())
    return np.array(sorted(new), dtype=np.int64)


def _keep_sets(hashes, documents, sizes, keep):
    """The given sets alone, renumbered from 0."""
    numbers = np.full(len(sizes), -1)
    numbers[keep] = np.arange(len(keep))
    inside = numbers[documents] >= 0
    return hashes[inside], numbers[documents[inside]], sizes[keep]


def _read_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, replace=LOWER):
            hashes, documents, sizes = shingle_sets(block, width)
            yield _longs(doc_id=part.column("doc_id").to_numpy(), n_shingles=sizes.astype(np.int64),
                         set_key=set_keys(hashes, documents, block.size))
    return run


def _marked(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose ``doc_id`` has its bit set."""
    for batch in batches:
        yield batch.filter(pa.array(in_bitmap(bitmap, batch.column("doc_id").to_numpy())))


def _read_signatures(width: int, percent: int, firsts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, block in text_blocks(_marked(batches, firsts.value), replace=LOWER):
            hashes, documents, sizes = shingle_sets(block, width)
            keys = set_keys(hashes, documents, block.size)
            keep = _first_seen(keys, seen)
            keep = keep[sizes[keep] > 0]
            found, owners, spare = signatures(*_keep_sets(hashes, documents, sizes, keep), percent)
            yield _longs(signature=found, set_key=keys[keep][owners], spare=spare[owners].astype(np.int64))
    return run


def _share_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every set to the first one with the same signature; rows come sorted by signature and set.

    Holds one batch and the state of the signature that the last one ended in.
    """
    signature, first, last, rank = None, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        found, sets, spare = (batch.column(k).to_numpy() for k in range(3))
        new = np.ones(len(found), dtype=bool)
        new[1:] = found[1:] != found[:-1]
        new[0] = found[0] != signature
        fresh = new.copy()
        fresh[1:] |= sets[1:] != sets[:-1]
        fresh[0] |= sets[0] != last
        runs = np.maximum.accumulate(np.where(new, np.arange(len(found)), -1))
        count = np.cumsum(fresh)
        anchor = np.where(runs >= 0, sets[runs], first)
        place = np.where(runs >= 0, count - count[runs], rank + count)
        signature, first, last, rank = found[-1], anchor[-1], sets[-1], place[-1]
        tied = fresh & (place > 0)
        yield _longs(set_key=sets[tied], anchor=anchor[tied], crowded=(place[tied] >= CROWDED).astype(np.int64), spare=spare[tied])


def _links_of_cell(sets: list[np.ndarray], sides: np.ndarray, two: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of one or two blocks: a set that each one reaches by links, and each one's number of links.

    In a cell of two different blocks (``two``) only pairs across them count.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    posted, starts = owners[order], np.searchsorted(tokens[order], np.arange(tokens.max() + 2))
    root, degree = np.arange(count), np.zeros(count, np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    for this in range(1, count):
        own = tokens[begins[this]:begins[this + 1]]
        own = own[starts[own + 1] - starts[own] > 1]
        if not len(own):
            continue
        lengths = starts[own + 1] - starts[own]
        at = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(posted[at], minlength=count)[:this]
        linked = 100 * common >= percent * (sizes[this] + sizes[:this] - common)
        if two:
            linked &= sides[:this] != sides[this]
        linked = np.flatnonzero(linked)
        if len(linked):
            degree[linked] += 1
            degree[this] += len(linked)
            joined = np.append(np.unique(root[linked]), root[this])
            root[np.isin(root, joined)] = joined.min()
    return root, degree


def _verify(width: int, percent: int):
    """Check all pairs of each cell; rows come sorted by cell, so one cell at a time is in memory."""
    def links(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        two = bool(rows) and rows[0][1] != rows[0][2]
        if len(rows) < 2 or two and len({row[4] for row in rows}) < 2:
            return
        keys = np.array([row[3] for row in rows])
        root, degree = _links_of_cell([row[5] for row in rows], np.array([row[4] for row in rows]), two, percent)
        yield _longs(set_key=keys, reached=keys[root], links=degree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []
        for part, block in text_blocks(batches, replace=LOWER):
            hashes, _, sizes = shingle_sets(block, width)
            shingles = np.split(hashes, np.cumsum(sizes)[:-1])
            for row in zip(*(part.column(k).to_pylist() for k in range(5)), shingles, strict=True):
                if row[:3] != cell:
                    yield from links(rows)
                    cell, rows = row[:3], []
                if not rows or rows[-1][3] != row[3]:
                    rows.append((*row[:5], row[5].copy()))
        yield from links(rows)
    return run


def _read_chosen_texts(width: int, chosen):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(_marked(batches, chosen.value), replace=LOWER):
            keys = set_keys(*shingle_sets(block, width)[:2], block.size)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "set_key": keys.view(np.int64), "text": part.column("text")})
    return run


def ngram_jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents by the Jaccard similarity of their word shingles; one row per document.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links, the own
    one included) and ``n_linked_sets`` (other shingle sets linked directly;
    documents with equal sets are linked too).  A text of fewer words than
    ``width`` has its whole word sequence as its one shingle.  A null text or one
    without words has no shingles and links with nothing.  Rows without a
    ``doc_id`` are left out, and repeated rows count once.
    Sets are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    members = saved(texts.mapInArrow(_read_sets(width), "doc_id long, n_shingles long, set_key long").distinct(), "sets")
    firsts = saved(members.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "firsts")
    # Copies have the signatures of their set's first document, which is read for all of them.
    marked = spark.sparkContext.broadcast(key_bitmap(firsts, "doc_id"))
    found = (texts.mapInArrow(_read_signatures(width, percent, marked), "signature long, set_key long, spare long")
             .repartition("signature").sortWithinPartitions("signature", "set_key")
             .mapInArrow(_share_signatures, "set_key long, anchor long, crowded long, spare long"))
    ties = saved(found.groupBy("set_key", "anchor").agg(
        F.sum("crowded").alias("crowded"), F.count("*").alias("all"), F.min("spare").alias("spare")), "ties")
    leaving = (ties.groupBy("set_key").agg(F.sum("crowded").alias("crowds"), F.min("spare").alias("spare"))
               .where("crowds > 0 AND crowds <= spare").select("set_key"))
    kept = ties.where("all > crowded").unionByName(
        ties.where("all = crowded").join(leaving, "set_key", "left_anti"), allowMissingColumns=True)
    clusters = connected_components(kept.select(F.col("set_key").alias("a"), F.col("anchor").alias("b")))

    chosen = saved(clusters.withColumnRenamed("node", "set_key").join(firsts, "set_key"), "clusters")
    blocks = chosen.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    side = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    # Texts are moved, not their shingles, which take more space, and only after their cells are known.
    dealt = saved(chosen.join(blocks, "component").select("doc_id", "set_key", "component", "blocks", side.alias("side")), "dealt")
    bitmap = spark.sparkContext.broadcast(key_bitmap(chosen, "doc_id"))
    cells = (texts.mapInArrow(_read_chosen_texts(width, bitmap), "doc_id long, set_key long, text string")
             .join(dealt, ["doc_id", "set_key"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "set_key", "side", "text"))
    links = saved(cells.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "set_key")
                  .mapInArrow(_verify(width, percent), "set_key long, reached long, links long"), "links")
    groups = connected_components(links.select(F.col("set_key").alias("a"), F.col("reached").alias("b")))

    degrees = links.groupBy("set_key").agg(F.sum("links").alias("n_linked_sets"))
    labels = (firsts.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = saved(labels.join(smallest, "component").join(degrees, "set_key", "left").select(
        "set_key", "component_id", F.coalesce("n_linked_sets", F.lit(0)).alias("n_linked_sets")), "labels")
    return (members.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_linked_sets", F.lit(0)).alias("n_linked_sets")))


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that are the smallest of their group, with their columns unchanged."""
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
