"""Words, lines and shingles of many texts at once, as NumPy arrays over UTF-8 bytes.

Every function works on whole texts inside a Spark task.  A block holds as many
documents as fit ``BLOCK_BYTES``; a single longer text forms a block of its own.
Words are runs of bytes other than the six ASCII white-space characters.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Tables that replace bytes: A-Z by a-z, and besides every ASCII character but letters by a blank.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = np.where((LOWER >= 128) | (LOWER >= 97) & (LOWER <= 122), LOWER, 32).astype(np.uint8)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    """``_STEP`` (or its inverse) to the powers 0 to size - 1, modulo 2**64."""
    if len(_powers[kind]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), _STEP if kind == "up" else _STEP_INVERSE)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size > 4 * BLOCK_BYTES:
            return table
        _powers[kind] = table
    return _powers[kind][:size]


class TextBlock:
    """The texts of one Arrow string array (a null text counts as empty)."""

    def __init__(self, texts: pa.Array, replace: np.ndarray | None = None):
        texts = texts.fill_null("")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1)
        bounds = bounds.astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw if replace is None else replace[raw]
        self.bounds = bounds - bounds[0]
        self.size = len(texts)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and each document's first word (one more entry at the end)."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(self.size + 1, np.int64)
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        starts = inside & edge[:-1]
        starts[1:] |= inside[1:] & ~inside[:-1]
        ends = inside & edge[1:]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.words[2])

    @cached_property
    def _prefix(self) -> np.ndarray:
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power("up", len(self.data)), out=prefix[1:])
        return prefix

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte strings from starts to ends."""
        return mix((self._prefix[ends] - self._prefix[starts]) * _power("down", len(self.data) + 1)[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words[:2])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``width`` words within one document, in text order."""
        hashes, firsts = self.word_hashes, self.words[2]
        count = len(hashes) - width + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total, factor = np.zeros(count, np.uint64), 1
        for shift in range(width):
            total += hashes[shift:shift + count] * np.uint64(factor)
            factor = factor * int(_GOLDEN) % (1 << 64)
        last = np.repeat(firsts[1:], self.word_counts)[:count]
        at = np.flatnonzero(np.arange(count) + width <= last)
        return mix(total[at]), at

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums per document of a value for each byte, or for each word."""
        bounds = self.bounds if len(values) == len(self.data) else self.words[2]
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    def document_of(self, words: np.ndarray) -> np.ndarray:
        """Position in the block of the document that holds each word."""
        return np.repeat(np.arange(self.size), self.word_counts)[words]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", replace: np.ndarray | None = None,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut Arrow batches into blocks of whole documents with at most ``block_bytes`` of text, if one text fits."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        filled, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(filled, before + block_bytes, side="right")))
            part = batch.slice(start, end - start)
            yield part, TextBlock(part.column(column), replace)
            start = end
    # Workers are kept for later tasks, which need the memory more than an idle pool does.
    pa.default_memory_pool().release_unused()


def distinct_in_documents(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's different hashes, documents in order."""
    order = np.lexsort((hashes, documents))
    hashes, documents = hashes[order], documents[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    return hashes[new], documents[new]
