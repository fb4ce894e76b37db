"""Repair of conversations into the form (system) user assistant user assistant ...

Every turn is kept, given another role or deleted, and missing turns are inserted.  The
cheapest edits are a shortest path through a lattice with a node for each turn and each
place in that form.  It is solved by auction: a path grows from its origin along the arc
with the best price behind it; at a node whose price is below every offer, the price
rises to the best one and the path draws back.  Once it reaches a converged node, the
prices along it are exact distances to the end.  Origins are taken from the last turn to
the first, so that each path is short and work grows with the number of turns.  Arcs that
equal the difference of their prices are tight; the path of tight arcs with the
alphabetically first edits is the repair.

The lattice of one conversation is held by one task, without texts: about 100 bytes a
turn.  Conversations are read and digested as sorted streams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.shared import saved

SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: Places in the form: start, after the system turn, after a user turn, after an assistant turn.
#: For each place, the initials that may follow, with the place they lead to.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)


def edits_at(place: int, turn: tuple[str, str | None] | None) -> Iterator[tuple[str, int, bool, int]]:
    """Edits possible before a turn (its role's initial and its fault), in alphabetical order.

    Yields the edit, its cost, whether it uses up the turn, and the place it leads to.
    """
    after = next(to for initial, to in FOLLOWING[place].items() if initial in ROLES)
    if turn:
        yield DELETE, COSTS[DELETE], True, place
    yield INSERT, COSTS[INSERT], False, after
    if turn and turn[1] not in ("blank", "duplicate"):
        more = TRUNCATED_COST if turn[1] == "truncated" else 0
        if turn[0] in FOLLOWING[place]:
            yield KEEP, COSTS[KEEP] + more, True, FOLLOWING[place][turn[0]]
        yield REROLE, COSTS[REROLE] + more, True, after


def cheapest_edits(turns: list[tuple[str, str | None]]) -> list[tuple[str, int, str | None]]:
    """The cheapest edits of a conversation in order: edit, cost and new role, if it gives one."""
    end = 4 * len(turns) + 4
    price, converged = [0] * (end + 1), bytearray(end + 1)
    converged[end] = True

    def arcs(node: int) -> list[tuple[int, int, str]]:
        at, place = divmod(node, 4)
        out = [(cost, 4 * (at + used) + to, edit)
               for edit, cost, used, to in edits_at(place, turns[at] if at < len(turns) else None)]
        return out + [(0, end, "")] if at == len(turns) and place in FINAL else out

    for origin in range(end - 1, -1, -1):
        path = [origin]
        while not converged[path[-1]]:
            node = path[-1]
            offer, best = min((cost + price[to], to) for cost, to, _ in arcs(node))
            if price[node] < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            converged[node] = True

    node, edits = 0, []
    while node != end:
        cost, to, edit = next(arc for arc in arcs(node) if arc[0] + price[arc[1]] == price[node])
        if edit:
            place = to % 4
            edits.append((edit, cost, ROLES["a" if place == 3 else "u"] if edit in (INSERT, REROLE) else None))
        node = to
    return edits


_EDITS = "conv_id long, number long, step long, edit string, cost long, new_role string"


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation; turns come sorted by conversation and number."""
    def repaired(key: int | None, turns: list[tuple[str, str | None]]) -> Iterator[tuple]:
        number = 0
        for step, (edit, cost, role) in enumerate(cheapest_edits(turns)):
            number += edit != INSERT
            yield key, None if edit == INSERT else number, step, edit, cost, role

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = [column.split()[0] for column in _EDITS.split(", ")]
        types = [pa.string() if "string" in column else pa.int64() for column in _EDITS.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    key, turns, rows = None, [], []
    for batch in batches:
        for conversation, initial, fault in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "initial", "fault"))):
            if conversation != key and turns:
                rows += repaired(key, turns)
                turns = []
            key = conversation
            turns.append((initial, fault))
        yield table(rows)
        rows = []
    yield table(list(repaired(key, turns)) if turns else [])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit.

    Takes ``conv_id`` (a long), ``turn``, ``role`` and ``text``, and ignores other columns.
    Turns are taken in the order of ``turn`` (nulls first), then role and text, and repeated
    rows are turns of their own.  A turn has one fault at most: ``blank`` (a null text or
    one without a word), ``duplicate`` (role and text equal an earlier turn's) or
    ``truncated`` (the last character but white space is none of ``.!?``).  Blank and
    duplicate turns are always deleted.  Costs: keep 0, new role 1, delete 2, insert an
    empty turn 5, and 5 more for a truncated turn that stays.  A null role counts as
    an empty one, which never fits.  Rows without a ``conv_id`` form one conversation.

    Returns ``conv_id``, ``step`` (the order of edits), ``edit`` (D, I, K or R), ``cost``,
    ``turn`` and ``old_role`` as found, ``fault``, ``misplaced`` (the turn may not follow
    the one before it), and ``role`` and ``text`` after the repair, null for deleted turns.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    turns = turns.withColumns({"number": F.row_number().over(order).cast("long"), "initial": initial,
                               "misplaced": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")})
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.length("text")).orderBy("number")
    words = F.rtrim("text", F.lit(SPACE))
    turns = saved(turns.withColumn("fault", F.when(words == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                                   .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated")), "turns")
    edits = (turns.select("conv_id", "number", "initial", "fault").repartition("conv_id")
             .sortWithinPartitions("conv_id", "number").mapInArrow(_edit, _EDITS))
    # Keys are joined null-safe: rows without a conversation id are one conversation.
    found = turns.withColumnsRenamed({"conv_id": "_conv_id", "number": "_number", "role": "old_role", "text": "old_text"})
    matched = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("number") == F.col("_number"))
    stays = F.col("edit") != DELETE
    return edits.join(found, matched, "left").select(
        "conv_id", "step", "edit", "cost", "turn", "old_role", "fault", F.coalesce("misplaced", F.lit(False)).alias("misplaced"),
        F.when(stays, F.coalesce("new_role", "old_role")).alias("role"),
        F.when(stays, F.coalesce("old_text", F.lit(""))).alias("text"))


_SUMMARY = "conv_id long, audit string, repaired_sha256 string"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and hash of each repaired conversation; rows come sorted by conversation and step."""
    key, edits, digest, done = None, [], None, []

    def result() -> pa.RecordBatch:
        keys, audits, hashes = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(audits, pa.string()), pa.array(hashes, pa.string())],
                                          [column.split()[0] for column in _SUMMARY.split(", ")])

    for batch in batches:
        for conversation, edit, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "edit", "role", "text"))):
            if digest is None or conversation != key:
                if digest is not None:
                    done.append((key, "".join(edits), digest.hexdigest()))
                key, edits, digest, first = conversation, [], hashlib.sha256(), True
            edits.append(edit)
            if edit != DELETE:
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
        yield result()
        done = []
    if digest is not None:
        done.append((key, "".join(edits), digest.hexdigest()))
    yield result()


def summarise_repairs(repairs: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits (``audit``) and a hash of the result for every ``conv_id`` of ``conversations``.

    ``repairs`` comes from ``repair_conversations``; a conversation without turns there has
    no faults, no edits and the hash of an empty text.  ``gaps`` counts the turn numbers
    missing between the first and the last one, and ``repaired_sha256`` is that of the
    lines ``role:text``.
    """
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    repairs = saved(repairs, "repairs")
    count = lambda condition: F.count(F.when(condition, 1))
    spans = repairs.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("misplaced")).alias("illegal"), F.sum("cost").alias("cost"))
    digests = (repairs.select("conv_id", "step", "edit", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "step").mapInArrow(_digest, _SUMMARY).withColumnRenamed("conv_id", "_conv_id"))
    found = spans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
    found = known.join(found.withColumnRenamed("conv_id", "_conv_id"), F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.select("conv_id", *[F.coalesce(name, empty.get(name, F.lit(0))).alias(name) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])
