"""A quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: with a share ``prior`` of good documents in the
unlabelled text, the risk of a score z(x) is

    prior E+[(1 - z)^2] + max(0, E[(1 + z)^2] - prior E+[(1 + z)^2]),

where E+ averages over trusted documents and E over all.  The second part
estimates the risk on bad documents and is kept from going below zero.  For a
score linear in its features, these averages depend on the data only through
moments, so one pass over all documents gives all that the minimisation needs.
Bad labels are never used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.measures import NAMES, measure_texts
from tillroll.llm.shared import saved

BINS = 400
REACH = 4.0
RIDGE = 1e-4


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Bounded features of measured texts and all their products, after a constant."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    own = np.stack([
        np.ones(len(words)),
        np.log1p(counts["n_words"]) / 10,
        np.minimum(counts["word_chars"] / words / 10, 2),
        np.minimum(5 * counts["n_symbols"] / chars, 1),
        np.minimum(2 * counts["n_upper"] / chars, 1),
        np.minimum(3 * counts["n_exclaims"] / words, 1),
        np.minimum(3 * counts["n_bars"] / words, 1),
        np.minimum(3 * counts["n_doubled"] / words, 1),
        counts["n_repeat_words"] / words,
        np.minimum(10 * counts["n_dup_lines"] / words, 1),
    ], axis=1)
    first, second = np.triu_indices(own.shape[1])
    return own[:, first] * own[:, second]


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch.column(name).to_numpy().astype(float) for name in NAMES}


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        values = features(_columns(batch))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        found = np.stack([values.T @ values, values[trusted].T @ values[trusted]])
        sums = found if sums is None else sums + found
    if sums is not None:
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "value": sums.ravel()})


def _histograms(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * BINS, np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            bins = _bin(features(_columns(batch)) @ weights)
            sums += np.bincount(np.concatenate([bins, bins[trusted] + BINS]), minlength=2 * BINS)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(2 * BINS), "value": sums.astype(float)})
    return run


def _bin(scores: np.ndarray) -> np.ndarray:
    return np.clip((scores + REACH) / (2 * REACH) * BINS, 0, BINS - 1).astype(np.int64)


def _summed(measured: DataFrame, run, size: int) -> np.ndarray:
    """Sums over all rows of what each task adds up; ``size`` numbers reach the driver."""
    total = np.zeros(size)
    for row in measured.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row.cell] = row.value
    return total


def minimise_risk(trusted: np.ndarray, everything: np.ndarray, prior: float, steps: int = 500) -> np.ndarray:
    """Weights of least non-negative risk, given the mean products of features among trusted and among all documents.

    Starts at the minimum of the unbiased risk.  While the estimated risk on bad
    documents is below zero, steps go uphill on that part, as it is overfitted.
    """
    curve = everything + RIDGE * np.eye(len(everything))
    weights = np.linalg.solve(curve, 2 * prior * trusted[0] - everything[0])

    def bad_risk(w):
        return (1 + 2 * everything[0] @ w + w @ everything @ w) - prior * (1 + 2 * trusted[0] @ w + w @ trusted @ w)

    for step in range(steps):
        good = prior * (trusted @ weights - trusted[0])
        bad = everything @ weights + everything[0] - prior * (trusted @ weights + trusted[0])
        slope = good + bad if bad_risk(weights) >= 0 else -bad
        weights = weights - np.linalg.solve(curve, slope) / (10 + step)
    return weights


def estimate_prior(trusted: np.ndarray, everything: np.ndarray, least_share: float = 0.2) -> float:
    """The share of good documents among all, from histograms of a score.

    Among the documents above any score there are at least as many good ones as the
    trusted ones' share predicts; where bad ones are rare, the two agree.
    """
    above, all_above = np.cumsum(trusted[::-1]) / trusted.sum(), np.cumsum(everything[::-1]) / everything.sum()
    ratios = all_above[above >= least_share] / above[above >= least_share]
    return float(np.clip(ratios.min(), 0.01, 0.99))


def calibrate(trusted: np.ndarray, everything: np.ndarray, prior: float) -> np.ndarray:
    """Probability of a good document by score bin, never falling as the score rises (pooled neighbours)."""
    good = prior * trusted / trusted.sum() * everything.sum()
    pools: list[list[float]] = []
    for own, rows in zip(good + 0.5 * prior / BINS, everything + 0.5 / BINS, strict=True):
        pools.append([own, rows, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            own, rows, bins = pools.pop()
            pools[-1] = [pools[-1][0] + own, pools[-1][1] + rows, pools[-1][2] + bins]
    return np.clip(np.concatenate([np.full(int(n), own / rows) for own, rows, n in pools]), 0, 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    probabilities: np.ndarray
    prior: float


def learn_quality(measured: DataFrame) -> QualityModel:
    """Learn from all measured documents, of which those with a true ``trusted`` are known to be good.

    Without any trusted document every score is 0.5.
    """
    width = features({name: np.zeros(1) for name in NAMES}).shape[1]
    everything, trusted = _summed(measured, _moments, 2 * width * width).reshape(2, width, width)
    if not trusted[0, 0]:
        return QualityModel(np.zeros(width), np.full(BINS, 0.5), 0.5)
    everything, trusted = everything / everything[0, 0], trusted / trusted[0, 0]
    prior = 0.5
    for _ in range(2):
        weights = minimise_risk(trusted, everything, prior)
        rows, good = _summed(measured, _histograms(weights), 2 * BINS).reshape(2, BINS)
        prior = estimate_prior(good, rows)
    return QualityModel(weights, calibrate(good, rows, prior), prior)


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = features(_columns(batch)) @ model.weights
            # Within a bin the raw score still orders documents, by less than a bin's distance.
            order = np.clip((scores + REACH) / (2 * REACH), 0, 1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "score": 0.999 * model.probabilities[_bin(scores)] + 0.001 * order})
    return run


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Probability that each document is good: one row per row of ``docs`` with ``doc_id`` and ``score``.

    Takes ``doc_id`` and ``text`` of documents and the ``doc_id`` of trusted ones; other
    columns are ignored.  Null and empty texts get a score like any other.
    """
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    measured = saved(measure_texts(docs).join(marks, "doc_id", "left").fillna(False, ["trusted"]), "measures")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(_score(learn_quality(measured)), f"doc_id {kind}, score double")
