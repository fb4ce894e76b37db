"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.encoding import BLOCK_BYTES, encoder, read_vocabulary
from tillroll.llm.textarrays import text_blocks

RULES = ("first", "last", "share")


def count_in_spans(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each byte span of a text, given the byte position at which every token ends.

    A token that crosses a span's edge belongs to the span with its first byte
    ("first"), with its last byte ("last"), or to each by its share of the bytes ("share").
    """
    bounds = np.concatenate([[0], token_ends])
    if rule == "share":
        at = np.arange(len(bounds), dtype=float)
        return np.interp(ends, bounds, at) - np.interp(starts, bounds, at)
    edges, side = (bounds[:-1], "left") if rule == "first" else (bounds[1:], "right")
    return (np.searchsorted(edges, ends, side) - np.searchsorted(edges, starts, side)).astype(float)


def _line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of a text's lines, each with the newline that ends it."""
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.unique(np.concatenate([[0], breaks, [len(data)]]))
    return bounds[:-1], bounds[1:]


def _count(vocabulary, rule: str, named: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary.value)
        for part, block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            all_ids, firsts = tokens.encode_block(block)
            spans = part.column("sections").to_pylist() if named else [None] * part.num_rows
            ids, names, froms, tos, counts = [], [], [], [], []
            for k, (doc_id, sections) in enumerate(zip(part.column("doc_id").to_pylist(), spans, strict=True)):
                data = block.data[block.bounds[k]:block.bounds[k + 1]]
                letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                if named:
                    sections = [s for s in sections or [] if None not in (s["start"], s["end"])]
                    label = [s["section"] for s in sections]
                    edges = np.clip(np.array([(s["start"], s["end"]) for s in sections], np.int64).reshape(-1, 2), 0, len(letters) - 1)
                    edges[:, 1] = edges.max(axis=1, initial=0)
                    starts, ends = letters[edges[:, 0]], letters[edges[:, 1]]
                else:
                    starts, ends = _line_spans(data)
                    edges = np.searchsorted(letters, np.stack([starts, ends], axis=1))
                    label = map(str, range(len(starts)))
                where = np.cumsum(tokens.byte_lengths[all_ids[firsts[k]:firsts[k + 1]]])
                ids += [doc_id] * len(starts)
                names += label
                froms.append(edges[:, 0])
                tos.append(edges[:, 1])
                counts.append(count_in_spans(where, starts, ends, rule))
            if ids:
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "section": pa.array(names, pa.string()),
                    "start": np.concatenate(froms).astype(np.int64), "end": np.concatenate(tos).astype(np.int64),
                    "n_tokens": np.concatenate(counts)})
    return run


def section_token_counts(docs: DataFrame, tokenizer_file: str, sections: str | None = None, rule: str = "first") -> DataFrame:
    """Count the tokens of every section of every document.

    Takes ``doc_id`` and ``text``; ``sections`` may name a column of type
    ``array<struct<section string, start int, end int>>`` with character spans,
    which may overlap or leave gaps.  Without it the sections are the lines,
    numbered from 0, and their counts add up to the document's.  Returns
    ``doc_id``, ``section``, ``start``, ``end`` and ``n_tokens``; ``rule`` says who
    gets a token that crosses an edge (see ``count_in_spans``).  Spans beyond the
    text are clipped, spans without a start or end are left out.  A null or empty
    text has no lines and so no rows; given sections of it count 0.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")] + ([F.col(sections).alias("sections")] if sections else [])
    return docs.select(*columns).mapInArrow(
        _count(vocabulary, rule, sections is not None), "doc_id long, section string, start long, end long, n_tokens double")
