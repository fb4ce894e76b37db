"""Hard negatives against plain loops over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, every):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, own) in rows.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, other in scored if other != label and -30 * positive <= -100 * s <= -90 * positive][:10]
            out |= {(anchor, p, rank, i, -positive, s) for rank, (i, s) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("dims, spread", [(2, 1.0), (7, 0.3), (70, 0.1)])
def test_negatives_equal_those_of_all_rows(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(hard_negatives, "WAVE_BLOCKS", 2)
    rng = random.Random(dims)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], rng.randrange(4)) for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 4) for i in range(60)]
    rows += [(700, None, 1), (710, [math.nan] * dims, 1), (720, [math.inf] * dims, 1), (730, [None] * dims, 2), (740, [0.5], None),
             (None, [0.5] * dims, 1), (750, [0.5], 1), (760, [], 2), (770, [9000.0] * dims, 3)]
    frame = spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(5).withColumns({"place": F.lit("x"), "rank": F.lit(0)})
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(frame, every=10).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 10)


def test_no_rows_and_no_anchors(spark):
    for rows in ([], [(1, [0.5], 1)], [(100, [0.5], 1)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_touch(dims, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = hard_negatives.hilbert_keys(points, bits)
    walk = points[np.argsort(keys)]
    assert len(set(keys.tolist())) == len(points)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
