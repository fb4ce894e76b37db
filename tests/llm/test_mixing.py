"""Targets, rates and whole copies of a mix."""

from __future__ import annotations

import random

from tillroll.llm import mixing


def _targets(sizes, most=3):
    """Share by weight, stop at the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_of_odd_sources(spark):
    """Made-up documents: sources from tiny to half of all words, one unnamed, one without words."""
    rng = random.Random(4)
    rows, number = [], 0
    for source, docs in (("a", 900), ("b", 40), ("é", 60), ("Z", 200), (None, 80), ("", 30), ("tiny", 2), ("empty", 3)):
        for _ in range(docs):
            words = 0 if source == "empty" else int(rng.lognormvariate(4, 1)) + 1
            rows.append((number, " ".join(["w"] * words) if words else rng.choice([None, "", " \n"]), source, 5))
            number += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(7)
    found = mixing.mix_sources(docs).collect()
    assert sorted(tuple(r) for r in mixing.mix_sources(docs.repartition(3)).collect()) == sorted(tuple(r) for r in found)
    source, words = {r[0]: r[2] for r in rows}, {r[0]: len((r[1] or "").split()) for r in rows}
    assert {r.doc_id: r.size for r in found} == words
    sizes = {s: sum(words[d] for d in source if source[d] == s) for s in set(source.values())}
    expected, taken = _targets(sizes), dict.fromkeys(sizes, 0)
    for row in found:
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and abs(row.target - expected[name]) < 1e-6 * max(1, row.target)
        assert 0 <= row.taken <= 3 * row.size and row.taken == row.copies * row.size
        taken[name] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 0.02 * expected[s] + 3 for s in sizes), (taken, expected)
    repeated = mixing.repeat_documents(docs, mixing.mix_sources(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in found)


def test_mix_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by_source = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(found) == 1000 and ((by_source.taken - by_source.target).abs() < 0.02 * by_source.target).all()


def test_nothing_to_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).first().taken == 0
