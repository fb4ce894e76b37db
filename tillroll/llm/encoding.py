"""Whole-text tokenization at corpus speed, with the ids of the `tokenizers` library.

Byte-level BPE vocabularies cut a text into units before they merge any bytes.  Some
of their cuts show without the vocabulary: before a single blank, around a single
newline, and between a letter and a comma or full stop.  So a text's ids are those of
its pieces between such places, in order, and a worker encodes each piece once and
remembers its ids.  Pieces stay in Arrow and NumPy arrays throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.textarrays import TextBlock

REMEMBERED_PIECES = 600_000
#: Text to encode at a time: known pieces are looked up once for each block.
BLOCK_BYTES = 4 << 20
_JOINED_PIECES = 2000
#: White space as Unicode or Python counts it: one byte long, and longer.
_SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
_WIDE_SPACES = ("\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000")
_SPACE, _LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_SPACE[list(_SPACES.encode())] = True
_LETTER[65:91] = _LETTER[97:123] = True
#: Pieces without white space but a blank at their start, which can share a text with others.
_JOINABLE = f"^ ?[^{_SPACES}{_WIDE_SPACES}]+$"


def piece_starts(block: TextBlock) -> np.ndarray:
    """The first bytes of all pieces; every text that is not empty starts one."""
    data = block.data
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.bounds] = True
    opens = _SPACE[data]
    closes = opens.copy()
    for size in (2, 3):
        codes = [int.from_bytes(c.encode()) for c in _WIDE_SPACES if len(c.encode()) == size]
        leads = {code >> (8 * (size - 1)) for code in codes}
        at = np.flatnonzero((data >= min(leads)) & (data <= max(leads)))
        found = sum(data[at + k].astype(np.int64) << (8 * (size - 1 - k)) for k in range(size))
        at = at[np.isin(found, codes)]
        opens[at] = closes[at + size - 1] = True
    starts = edge[:-1].copy()
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[~edge[at] & ~edge[at + 1]]
    at = at[~closes[at - 1] & ~opens[at + 1]]
    starts[at] = True
    starts[at[data[at] == 10] + 1] = True
    at = np.flatnonzero((data == 44) | (data == 46))
    starts[at[_LETTER[data[at - 1]]]] = True
    return np.flatnonzero(starts)


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as its count, in one array."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes whole texts with a byte-level BPE vocabulary given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        names = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self.byte_lengths = np.array([len(name) for name in names])
        #: Known pieces, how often each occurred lately, and where its ids are.
        self._pieces = pa.array([], pa.string())
        self._uses, self._counts, self._firsts = (np.zeros(0, np.int64) for _ in range(3))
        self._ids = np.zeros(0, np.int32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that can share a text, and how many each has: a newline between two is a token of its own."""
        bounds = np.append(np.arange(0, len(pieces), _JOINED_PIECES), len(pieces)).astype(np.int32)
        lots = pc.binary_join(pa.ListArray.from_arrays(bounds, pieces), "\n")
        ids = np.concatenate([self._encode(lot.as_py() + "\n") for lot in lots])
        breaks = np.searchsorted(np.cumsum(self.byte_lengths[ids]), np.cumsum(pc.binary_length(pieces).to_numpy() + 1))
        return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and remember new pieces; returns the place of each."""
        joinable = pc.match_substring_regex(pieces, _JOINABLE)
        joined, alone = pieces.filter(joinable), pieces.filter(pc.invert(joinable))
        parts = [self._encode_joined(joined)] if len(joined) else []
        parts += [(ids, [len(ids)]) for ids in map(self._encode, alone.to_pylist())]
        places = np.empty(len(pieces), np.int64)
        places[np.argsort(~joinable.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(pieces)) + len(self._pieces)
        counts = np.concatenate([self._counts, *(counts for _, counts in parts)]).astype(np.int64)
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in parts)])
        self._pieces = pa.concat_arrays([self._pieces, joined, alone])
        self._uses = np.append(self._uses, np.zeros(len(pieces), np.int64))
        self._counts, self._firsts = counts, np.cumsum(counts) - counts
        return places

    def _forget(self) -> None:
        """Keep the half of the pieces that occurred most often lately."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:REMEMBERED_PIECES // 2])
        self._ids = self._ids[_ranges(self._firsts[kept], self._counts[kept])]
        self._pieces, self._uses, self._counts = self._pieces.take(pa.array(kept)), self._uses[kept] // 2, self._counts[kept]
        self._firsts = np.cumsum(self._counts) - self._counts

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in order, and each text's first one (one more entry at the end)."""
        if max(len(self._pieces), len(self._ids) // 8) > REMEMBERED_PIECES:
            self._forget()
        starts = piece_starts(block)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(block.size + 1, np.int64)
        edges = np.append(starts, len(block.data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(block.data)).dictionary_encode()
        rows = pc.index_in(pieces.dictionary, value_set=self._pieces).fill_null(-1).to_numpy().astype(np.int64)
        if (new := rows < 0).any():
            rows[new] = self._learn(pieces.dictionary.filter(pa.array(new)))
        order = pieces.indices.to_numpy()
        self._uses[rows] += np.bincount(order)
        rows = rows[order]
        counts = self._counts[rows]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[_ranges(self._firsts[rows], counts)], ends[np.searchsorted(starts, block.bounds)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        ids, bounds = self.encode_block(TextBlock(pa.array(texts, pa.string())))
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary, kept between tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """A tokenizer's JSON file, read where the job starts and sent to the executors (a few MB for any corpus)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
