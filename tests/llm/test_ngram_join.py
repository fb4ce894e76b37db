"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, width):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _all_pairs(rows, width, percent):
    sets = {i: _shingles(text, width) for i, text in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if k == high else k for i, k in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def _made_up_texts():
    """Invented word salad: groups of edited copies, shared passages and odd texts."""
    rng = random.Random(5)
    def salad(n):
        return [rng.choice("abcdefghij") + str(rng.randrange(900)) for _ in range(n)]
    passage, rows = salad(50), []
    for size in (3, 4, 6, 8, 9, 11, 15, 22, 40, 90, 300):
        base = salad(size)
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 5, 8):
            words = list(base)
            for _ in range(edits):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], salad(1), salad(2)]) or words[at:at + 1]
            rows.append(" ".join(words))
        rows.append(" ".join(base + salad(max(1, size // 10))))
        rows.append(" ".join(salad(size) + passage))
    rows += [None, "", " \n\t", "one", "One", "é É", "é é", " ".join(["again"] * 50), " ".join(["again"] * 70)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_same_groups_as_all_pairs(spark, width, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    rows = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows + rows[:5]], "doc_id long, text string, set_key string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.ngram_jaccard_join(docs.repartition(5), width, percent).collect()}
    assert found == _all_pairs(rows, width, percent)


def test_same_groups_as_all_pairs_on_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_jaccard_join(docs, 4, 85).collect()}
    assert found == _all_pairs(rows, 4, 85)


def test_links_count_once_with_more_blocks_than_sets(spark, monkeypatch):
    """Few texts that are long for their blocks: most blocks hold one set or none."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 40)
    rows = [(i, " ".join([f"w{n}" for n in range(60)] + ["end"] * (i > 0) + [f"own{i}"])) for i in range(12)]
    found = ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.component_id, r.n_linked_sets) for r in found} == {i: (0, 11) for i in range(12)}


def test_signatures_meet_for_every_linked_pair():
    """Linked sets share a signature even when each leaves as many crowded ones as it may."""
    rng = np.random.default_rng(3)
    for size in (6, 7, 10, 13, 20, 33, 64, 150, 700):
        for _ in range(20):
            base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            other, drop = base, 0
            while 100 * (len(base) - drop - 1) >= 85 * len(base):
                drop += 1
            other = base[drop:]
            keys, owners, spare = ngram_join.signatures(
                np.concatenate([base, other]), np.repeat([0, 1], [len(base), len(other)]), np.array([len(base), len(other)]), 85)
            common = np.intersect1d(keys[owners == 0], keys[owners == 1])
            assert len(common) > (spare.sum() if drop else 0)


def test_empty_table(spark):
    assert ngram_join.ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text, "a"), (2, text + " end", "b"), (3, "other words here", None), (9, None, None)],
                                 "doc_id long, text string, component_id string")
    kept = ngram_join.keep_one_of_each_group(docs, ngram_join.ngram_jaccard_join(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 9}


def test_copies_in_other_tasks_add_no_signatures():
    """Only the first document of a set is read for signatures, in whichever task its copies are."""
    text = " ".join(f"word{k}" for k in range(60))
    firsts = SimpleNamespace(value=np.array([2], np.uint8))

    def signatures_of(doc_id):
        task = iter([pa.RecordBatch.from_pydict({"doc_id": [doc_id], "text": [text]})])
        return sum(batch.num_rows for batch in ngram_join._read_signatures(4, 85, firsts)(task))

    assert signatures_of(1) > 0
    assert signatures_of(2) == 0
