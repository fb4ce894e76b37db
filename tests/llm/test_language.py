"""Languages of held-out documents, of mixed texts and of odd ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language
from tillroll.llm.textarrays import LETTERS, text_blocks


def test_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(docs.where(~fold))
    found = language.identify_languages(docs.where(fold), *model).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 250 and right > 0.98


def test_mixed_and_odd_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language.learn_languages(docs)
    longest = {r.lang: r.text for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    mixed = longest["en"][:3000] + "\n" + longest["fr"][:1200]
    rows = [("a", mixed), ("b", None), ("c", ""), ("d", "12 %% 34"), ("e", "é"), ("f", longest["de"]), ("f", longest["de"])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id string, text string, score int")
    found = {r.doc_id: r for r in language.identify_languages(frame, *model).collect()}
    assert set(found["a"].languages) == {"en", "fr"} and found["a"].lang_pred == "en" and 0.6 < found["a"].score < 0.85
    assert [found[k].lang_pred for k in "bcd"] == ["und"] * 3 and found["d"].score == 0
    assert found["e"].lang_pred in model[0]
    assert found["f"].languages == ["de"] and found["f"].score > 0.99


def test_neighbours_do_not_change_a_result(spark, tables):
    """Made-up short texts of several languages and random letters, each on its own and all in one block."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    _, table = language.learn_languages(docs)
    longest = [r.text for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).orderBy("lang").collect()]
    rng, texts = random.Random(3), ["\n".join(text[:2000] for text in longest)]
    for _ in range(300):
        starts = [(text, rng.randrange(3000)) for text in rng.sample(longest, rng.choice([2, 3]))]
        parts = [text[at:at + rng.randrange(8, 90)] for text, at in starts]
        texts.append("\n".join(parts + ["".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=rng.randrange(8, 60)))]))

    def shares(some):
        batch = pa.RecordBatch.from_pydict({"text": pa.array(some, pa.string())})
        return np.concatenate([language.infer_mixtures(block, table)[0] for _, block in text_blocks(iter([batch]), replace=LETTERS)])

    together = shares(texts)
    assert np.allclose(np.concatenate([shares([text]) for text in texts]), together, atol=1e-9)
    assert set((together > 0).sum(axis=1)) >= {1, 2, 3}


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert language.identify_languages(docs, *language.learn_languages(empty)).first().lang_pred == "und"
