"""Token ids, their table and the counts per section, against the library's own encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import encoding, token_counts, token_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b", "x\n\n y", "it's  the\tend   of", "　wide　 one",
             "tail\n", "<|endoftext|> and<|endoftext|> more", "café \U0001F600 नमस्ते", "12 345 6,7", "a\x1c b", "again " * 3000]


def _plain(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def _texts(spark, tables):
    return [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(150).collect()]


def test_same_ids_as_the_library(spark, tables, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 3000)
    texts = ODD_TEXTS + _texts(spark, tables)
    encoder = encoding.Encoder(encoding.read_vocabulary(VOCABULARY))
    expected = _plain(texts)
    for _ in range(2):
        for start in range(0, len(texts), 20):
            found = encoder.encode(texts[start:start + 20])
            assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == expected[start:start + 20]


def test_pieces_end_at_marks_and_newlines_only_where_units_do():
    texts = ["one, two. three", "a.b,c", "it's. I'll, ok", "end.\nNext line\nlast", "a\n b \nc", "wait... no", "\u3000.\u2009\nx", "é. é\né,",
             "a.\n\nb", ". , .", "\n", "x<|endoftext|>.\n<|endoftext|>"]
    encoder = encoding.Encoder(encoding.read_vocabulary(VOCABULARY))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)] == _plain(texts)


def test_encoder_forgets_rare_pieces(monkeypatch):
    # Made-up words, each of them new.
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 1000)
    encoder = encoding.Encoder(encoding.read_vocabulary(VOCABULARY))
    for start in range(0, 20_000, 500):
        texts = [f"often w{k}q" for k in range(start, start + 500)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)] == _plain(texts)
        assert len(encoder._pieces) <= 2000 and "often" in encoder._pieces.to_pylist()


def test_token_table_round_trip(spark, scratch_path):
    rows = [(i * 3 % 101, text, 7) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(4)
    token_table.write_token_table(docs, scratch_path, VOCABULARY, end_id=2)
    table = token_table.read_token_table(spark, scratch_path)
    expected, start = {}, 0
    for (doc_id, _, _), ids in sorted(zip(rows, _plain(ODD_TEXTS), strict=True)):
        ids = [*ids, 2]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    tokens = {r.doc_id: r.tokens for r in table.collect()}
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, tokens[r.doc_id]) for r in token_table.token_digests(table).collect()} == expected


def test_token_table_of_no_documents(spark, scratch_path):
    token_table.write_token_table(spark.createDataFrame([], "doc_id long, text string"), scratch_path, VOCABULARY)
    assert token_table.token_digests(token_table.read_token_table(spark, scratch_path)).count() == 0


def test_line_counts_add_up(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {}
    for row in token_counts.section_token_counts(docs, VOCABULARY).collect():
        found.setdefault(row.doc_id, []).append((row.start, row.end, row.n_tokens))
    for doc_id, ids in enumerate(_plain(ODD_TEXTS)):
        text, lines = ODD_TEXTS[doc_id] or "", sorted(found.get(doc_id, []))
        assert sum(n for _, _, n in lines) == len(ids)
        assert [text[a:b] for a, b, _ in lines] == text.splitlines(keepends=True) or any(c in text for c in "\x1c\r")


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_given_sections(spark, rule):
    docs = spark.createDataFrame([(1, "Hello world", [("a", 0, 5), ("b", 5, 11), ("all", 0, 99), ("none", None, 3)]), (2, None, [("a", 0, 5)]), (3, "x", None)],
                                 "doc_id long, text string, parts array<struct<section string, start int, end int>>")
    rows = token_counts.section_token_counts(docs, VOCABULARY, "parts", rule).collect()
    found = {(r.doc_id, r.section): r.n_tokens for r in rows}
    assert set(found) == {(1, "a"), (1, "b"), (1, "all"), (2, "a")}
    assert found[2, "a"] == 0 and found[1, "all"] == 2
    assert found[1, "a"] + found[1, "b"] == 2


def test_rules_on_a_token_across_an_edge():
    ends = np.array([2, 6, 8])
    spans = np.array([0, 3]), np.array([3, 8])
    assert token_counts.count_in_spans(ends, *spans, "first").tolist() == [2, 1]
    assert token_counts.count_in_spans(ends, *spans, "last").tolist() == [1, 2]
    assert token_counts.count_in_spans(ends, *spans, "share").tolist() == [1.25, 1.75]
