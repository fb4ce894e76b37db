"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash
from tillroll.llm.shared import connected_components


def _fingerprint(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable over pairs of up to three differing bits."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("Alpha beta gamma delta épée zeta".split(), k=60)) for _ in range(4)]
    # Made-up texts: edited copies, short, blank, missing and very long ones.
    texts = [b.replace("zeta", f"w{n}", 1) + f" tail{n % 3}" for b in base for n in range(12)]
    texts += [None, "", " \t\n", "one", "One", "two  words", "two words", "a b c", "x " * 90_000, base[0].upper()]
    rows = list(enumerate(texts, start=10))
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "no id")], "doc_id long, text string").withColumns(
        {"bits": F.lit("extra"), "component": F.lit(1)})
    prints = {i: _fingerprint(t, 3) for i, t in rows}
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.simhash_groups(docs, 3).collect()}
    low = _groups(prints)
    assert got == {i: (prints[i], low[i]) for i in prints}
    assert len(set(low.values())) < len(rows)


def test_crowded_signatures_are_cut_further_without_losing_links(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in (0, 1, 2, 4, 5, 6) for _ in range(25)}
    prints = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    frame = spark.createDataFrame([(bits,) for bits in prints], "bits long")
    for most in (2048, 3):
        groups = connected_components(simhash.link_fingerprints(frame, most))
        assert {p: p for p in prints} | {r.node: r.component for r in groups.collect()} == _groups(prints)


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
