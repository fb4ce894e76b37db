"""Languages of documents, each text taken as a mixture of the learned languages.

A language is a distribution of byte trigrams over letters, learned from all
labelled texts.  Expectation-maximisation estimates the share of every language
in a document; an even distribution joins in as noise.  Of the nested sets of
languages with the largest shares, the one with the best likelihood after a penalty
for each language stands, so that a few loan words add no language.  A document's
result depends on its own text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.textarrays import LETTERS, TextBlock, text_blocks

TRIGRAM_BITS = 16
UNIT = 32
#: Text at a time; every letter takes some fifty bytes of working memory.
BLOCK_BYTES = 1 << 19
ROUNDS = 25
PENALTY = 3.0
UNKNOWN = "und"


def trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter byte, and each document's first one (one more entry at the end)."""
    data = block.data.astype(np.uint32)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    inner = block.bounds[(block.bounds > 0) & (block.bounds < len(data))]
    before[inner], after[inner - 1] = 32, 32
    at = np.flatnonzero(data != 32)
    code = (before[at] << np.uint32(16)) | (data[at] << np.uint32(8)) | after[at]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS), np.searchsorted(at, block.bounds)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part, block in text_blocks(batches, replace=LETTERS, block_bytes=BLOCK_BYTES):
        grams, firsts = trigrams(block)
        names = part.column("lang").dictionary_encode()
        codes = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(firsts))
        for code, name in enumerate(names.dictionary.to_pylist()):
            found = np.bincount(grams[codes == code], minlength=1 << TRIGRAM_BITS)
            counts[name] = counts[name] + found if name in counts else found
    for name, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "trigram": at, "count": found[at]})


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from all rows (``text``, ``lang``) with a language: names, and log probabilities by trigram bucket.

    The last column of the table is noise.  The table has 2**TRIGRAM_BITS rows
    however large the corpus is.  Texts without letters teach nothing.
    """
    counts = (labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL")
              .mapInArrow(_count, "lang string, trigram long, count long")
              .groupBy("lang", "trigram").agg(F.sum("count").alias("count")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((1 << TRIGRAM_BITS, len(names) + 1), 0.5)
    for at, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[own["trigram"], at] += own["count"]
    table = np.log(table / table.sum(axis=0))
    return names, table.astype(np.float32)


def _shares(likelihood: np.ndarray, documents: np.ndarray, firsts: np.ndarray, weights: np.ndarray,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood shares of the allowed languages in each document, and the log likelihood (up to a constant)."""
    shares, total = allowed / allowed.sum(axis=1, keepdims=True), np.add.reduceat(weights, firsts)[:, None]
    for _ in range(ROUNDS if (allowed.sum(axis=1) > 1).any() else 1):
        parts = shares[documents] * likelihood
        whole = parts.sum(axis=1)
        shares = np.add.reduceat(parts * (weights / whole)[:, None], firsts) / total
    return shares, np.add.reduceat(np.log((shares[documents] * likelihood).sum(axis=1)), firsts)


def infer_mixtures(block: TextBlock, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the selected languages (last: noise) and the single likeliest language, for each document of a block.

    Documents without letters have no shares and language -1.
    """
    grams, firsts = trigrams(block)
    counts = np.diff(firsts)
    filled = np.flatnonzero(counts)
    all_shares, best = np.zeros((block.size, table.shape[1])), np.full(block.size, -1)
    if not len(filled) or table.shape[1] < 2:
        return all_shares, best
    units = -(-counts[filled] // UNIT)
    first_unit = np.cumsum(units) - units
    documents = np.repeat(np.arange(len(filled)), units)
    starts = firsts[filled][documents] + (np.arange(units.sum()) - first_unit[documents]) * UNIT
    weights = np.diff(np.append(starts, len(grams))).astype(float)
    logs = np.add.reduceat(table[grams], starts, axis=0).astype(float) / 3
    best[filled] = np.argmax(np.add.reduceat(logs, first_unit)[:, :-1], axis=1)
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(logs - top, -600))

    def fit(size, which):
        """Shares and log likelihood with the ``size`` likeliest languages, for the documents of a mask."""
        inside, own = which[documents], units[which]
        return _shares(likelihood[inside], np.repeat(np.arange(len(own)), own), np.cumsum(own) - own, weights[inside],
                       (rank[which] < size).astype(float))

    # Without ranks yet, all languages take part.
    rank, every = np.zeros((len(filled), table.shape[1])), np.ones(len(filled), dtype=bool)
    full, most = fit(1, every)
    # The log likelihood is concave in the shares, so its slopes at any point limit it everywhere.
    slopes = likelihood / (full[documents] * likelihood).sum(axis=1, keepdims=True)
    most = np.minimum(most + np.add.reduceat(slopes, first_unit).max(axis=1) - units, 0)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    penalty = PENALTY * np.log1p(counts[filled])
    chosen, reached = fit(1, every)
    for size in range(2, table.shape[1] + 1):
        cost = penalty * (size - 1)
        able = most - cost > reached
        if not able.any():
            break
        shares, score = fit(size, able)
        score -= cost[able]
        better = score > reached[able]
        at = np.flatnonzero(able)[better]
        chosen[at], reached[at] = shares[better], score[better]
    all_shares[filled] = chosen
    return all_shares, best


def _identify(names: list[str], table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches, replace=LETTERS, block_bytes=BLOCK_BYTES):
            shares, best = infer_mixtures(block, table.value)
            known = shares[:, :-1]
            named = known.any(axis=1)
            top = np.where(named, known.argmax(axis=1) if names else -1, best)
            lettered = part.column("lettered").to_numpy(zero_copy_only=False)
            top = np.where(lettered & bool(names), top, -1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "lang_pred": pa.array([names[t] if t >= 0 else UNKNOWN for t in top], pa.string()),
                "score": np.clip(np.where(top >= 0, shares[np.arange(len(top)), top], 0.0), 0, 1),
                "languages": pa.array([[names[k] for k in np.flatnonzero(row)] if t >= 0 else []
                                       for row, t in zip(known, top, strict=True)], pa.list_(pa.string())),
                "noise": np.clip(shares[:, -1], 0, 1)})
    return run


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """The languages of every whole text: one row per row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``lang_pred`` (the learned language with the largest
    share), ``score`` (that share), ``languages`` (all selected) and ``noise``
    (the share that is like no language).  A text that is null or has no letter,
    and any text if nothing was learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        _identify(names, shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages array<string>, noise double")
