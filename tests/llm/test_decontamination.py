"""The containment search against a comparison of all documents with all items."""

from __future__ import annotations

import random

from tillroll.llm.decontamination import find_contained_items


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _holds(text, item):
    """Whether a text has 0.8 of an item's shingles, or all words of a shorter item in a row."""
    words, own = (text or "").lower().split(), (item or "").lower().split()
    if len(own) < 5:
        return bool(own) and any(words[i:i + len(own)] == own for i in range(len(words)))
    return len(_shingles(item) & _shingles(text)) >= 0.8 * len(_shingles(item))


def test_same_pairs_as_brute_force(spark, tables):
    """Invented documents: items whole, cut, edited, torn apart, or absent."""
    rng = random.Random(2)
    def salad(n):
        return " ".join(rng.choice("abcdef") + str(rng.randrange(3000)) for _ in range(n))
    items = [(i, salad(n)) for i, n in enumerate([5, 6, 9, 17, 30, 31, 64, 130, 400])] + [(90, None), (91, ""), (92, "too short")]
    items.append((93, items[4][1]))
    docs = [salad(3000), None, "", "few words"]
    for _, text in items[:9]:
        words = text.split()
        half = len(words) // 2
        docs += [text, salad(2000) + " " + text.upper() + "\n" + salad(500), salad(40) + " " + " ".join(words[:-len(words) // 7 or None]),
                 " ".join(words[:half]) + " " + salad(900) + " " + " ".join(words[half:]), " ".join(words[:half])]
    items += [(94, "Too  SHORT"), (95, "words"), (96, docs[5].split()[7]), (97, " ".join(docs[5].split()[-4:]))]
    docs += ["it is\ttoo short.", "much too short", "too\nfew words"]
    docs = list(enumerate(docs))
    expected = {(d, i) for d, text in docs for i, item in items if _holds(text, item)}
    assert {94, 95, 96, 97} <= {i for _, i in expected}
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs + docs[:9]], "doc_id long, text string, item_id int").repartition(3)
    rows = find_contained_items(frame, spark.createDataFrame(items + items[:2], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == sorted(expected)
    assert len(expected) > 25


def test_same_pairs_on_documents(spark, tables):
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    parts = [(r.item_id, _shingles(r.text)) for r in items.collect()]
    expected = {(r.doc_id, i) for r in docs.select("doc_id", "text").collect() for own in [_shingles(r.text)]
                for i, s in parts if len(s & own) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id) for r in find_contained_items(docs, items).collect()} == expected


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert find_contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_only_short_items(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "b a"), (3, None)], "doc_id long, text string")
    found = find_contained_items(docs, spark.createDataFrame([(7, "A b"), (8, " ")], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1.0)]
