"""Surface measures of whole texts, from which quality rules and classifiers decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.textarrays import TextBlock, distinct_in_documents, mix, text_blocks

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims", "n_bars", "n_doubled")


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts = np.unique(np.concatenate([block.bounds[:-1], np.flatnonzero(block.data == 10) + 1]))
    nexts = np.append(starts[1:], len(block.data))
    lines = np.unique(np.searchsorted(starts, block.words[0], side="right") - 1)
    ends = nexts[lines] - (block.data[nexts[lines] - 1] == 10)
    owners = np.searchsorted(block.bounds, starts[lines], side="right") - 1
    _, distinct = distinct_in_documents(block.span_hashes(starts[lines], ends), owners)
    return np.bincount(owners, minlength=block.size) - np.bincount(distinct, minlength=block.size)


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Words inside windows of WINDOW words that occur twice or more in their text."""
    hashes, at = block.shingles(WINDOW)
    keys = mix(hashes + block.document_of(at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(block.word_hashes) + WINDOW + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + WINDOW] -= 1
    return block.per_document((np.cumsum(change)[:len(block.word_hashes)] > 0).astype(np.int64)) if len(keys) else np.zeros(block.size, np.int64)


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """All of NAMES for each document of a block."""
    data, hashes = block.data, block.word_hashes
    if not len(hashes):
        found = {name: np.zeros(block.size, np.int64) for name in NAMES}
        return found | {"n_symbols": block.per_document(np.isin(data, list(SYMBOLS)))} if len(data) else found
    inside = np.zeros(len(data) + 1, np.int64)
    starts, ends, firsts = block.words
    inside[starts] += 1
    inside[ends] -= 1
    doubled = np.zeros(len(hashes), dtype=bool)
    doubled[1:] = hashes[1:] == hashes[:-1]
    doubled[firsts[:-1][block.word_counts > 0]] = False
    return {
        "n_words": block.word_counts,
        "word_chars": block.per_document((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_document(np.isin(data, list(SYMBOLS))),
        "n_dup_lines": _duplicate_lines(block),
        "n_repeat_words": _repeated_words(block),
        "n_upper": block.per_document((data >= 65) & (data <= 90)),
        "n_exclaims": block.per_document(data == 33),
        "n_bars": block.per_document(data == 124),
        "n_doubled": np.diff(np.concatenate([[0], np.cumsum(doubled)])[firsts]),
    }


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, block in text_blocks(batches):
        found = measure(block)
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | {
            name: pa.array(found[name].astype(np.int64)) for name in NAMES})


def measure_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored) with its counts; a null text counts as empty.

    ``word_chars`` counts code points in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier one, ``n_repeat_words``
    words in 8-word windows found twice or more, ``n_doubled`` words equal to the
    one before; ``n_upper`` (A-Z), ``n_exclaims`` and ``n_bars`` count characters.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_run, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in NAMES))
