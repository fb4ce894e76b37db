"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tillroll.llm import conversations

FORM = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _search(turns, faults):
    """Cheapest edits by cost, then as text, over all sequences with few enough insertions."""
    def with_insertions():
        best = None
        for count in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
                for roles in itertools.product(("user", "assistant"), repeat=count):
                    best = min(filter(None, (best, fixed(places, roles))), default=None)
        return best

    def fixed(places, roles):
        """Best edits with empty turns inserted before the given turns."""
        inserted = [[r for p, r in zip(places, roles) if p == at] for at in range(len(turns) + 1)]
        states = {"": (0, "", ())}
        for at in range(len(turns) + 1):
            for role in inserted[at]:
                states = {i + role[0]: (c + 5, e + "I", out + ((role, ""),)) for i, (c, e, out) in states.items()}
            if at == len(turns):
                break
            _, role, text = turns[at]
            more, new = 5 * (faults[at] == "truncated"), {}
            for i, (c, e, out) in states.items():
                choices = [(i, (c + 2, e + "D", out))]
                if faults[at] not in ("blank", "duplicate"):
                    choices += [(i + role[:1], (c + more, e + "K", out + ((role, text),)))] if role else []
                    choices += [(i + r[0], (c + 1 + more, e + "R", out + ((r, text),))) for r in ("user", "assistant")]
                for key, value in choices:
                    new[key] = min(new.get(key, value), value)
            states = new
        return min((v for i, v in states.items() if FORM.fullmatch(i)), default=None)

    return with_insertions()


def test_repairs_are_the_cheapest_and_alphabetically_first(spark):
    rng = random.Random(4)
    rows = []
    # Made-up turns with faults of every kind, repeated and missing numbers.
    for conv in range(120):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                         rng.choice(["Yes.", "No!", "Why?  ", "cut off", " \t", "", "Ça va.\n", f"{conv} {turn}."])))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS number", "'x' AS edit")
    asked = spark.createDataFrame([(c,) for c in [*range(120), 500]], "conv_id long")
    got = {r.conv_id: r for r in conversations.summarise_repairs(conversations.repair_conversations(frame), asked).collect()}
    assert len(got) == 121
    assert tuple(got[500])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv in range(120):
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults = _faults(turns)
        cost, audit, result = _search(turns, faults)
        numbers = {t[0] for t in turns} - {None}
        row = got[conv]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_odd_rows_and_long_conversations(spark):
    long = [(7, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(20_000)]
    rows = long + [(None, 1, "user", "Hello."), (None, 2, None, "Hi."), (8, None, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repairs = conversations.repair_conversations(frame)
    got = {r.conv_id: (r.audit, r.cost) for r in conversations.summarise_repairs(repairs, frame).collect()}
    assert got == {7: ("K" * 20_000, 0), None: ("KR", 1), 8: ("D", 2)}
    empty = conversations.repair_conversations(frame.limit(0))
    assert conversations.summarise_repairs(empty, frame.limit(0)).collect() == []
