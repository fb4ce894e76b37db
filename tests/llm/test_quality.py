"""Measures of texts, certified cutoffs and the quality classifier."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import measures, quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "### \n ###\n###", "a\n a\na\na ", "é é é", "x " * 40, "one two three four five six seven eight " * 2,
             "<b>A</b>\n\n<b>A</b>", "a b c d e f g h i\na b c d e f g h", "tail\n", "\nhead", "$", " |"]


def _slow(text):
    text = text or ""
    words, seen, repeated, duplicates = WORD.findall(text), Counter(), set(), 0
    for line in text.split("\n"):
        duplicates += bool(WORD.search(line)) and seen[line] > 0
        seen[line] += 1
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated))


def test_measures(spark, tables):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(300).collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    found = {r.doc_id: tuple(r)[1:6] for r in measures.measure_texts(docs).collect()}
    assert found == {i: _slow(text) for i, text in enumerate(texts)}


def test_exact_binomial_bound():
    assert quality_rules.most_exceeding(100, 0.05, 0.05) == 1
    assert quality_rules.most_exceeding(10, 0.05, 0.05) == -1
    assert quality_rules.most_exceeding(59, 0.05, 0.05) == 0


@pytest.mark.parametrize("limit", [{}, {"false_rejection": 0.02}])
def test_rules_reject_bad_documents_of_all_lengths(spark, tables, limit):
    docs, labels = (spark.read.parquet(f"{tables}/../sf0.1/{name}.parquet") for name in ("documents", "labels"))
    ruled = quality_rules.apply_quality_rules(docs, labels, **limit).join(labels, "doc_id")
    ruled = ruled.withColumn("ruled", (F.col("broken_rule").isNotNull() & ~F.col("base_failed")).cast("int"))
    assert ruled.where("quality = 1").agg(F.avg("ruled")).first()[0] <= limit.get("false_rejection", 0.005)
    lost = {r.stratum: r.lost for r in ruled.where("quality = 0").groupBy(quality_rules.stratum().alias("stratum")).agg(
        F.avg((~F.col("kept")).cast("int")).alias("lost")).collect()}
    assert set(lost) == {0, 1, 2} and min(lost.values()) > 0.99


def test_strata_with_few_labels_are_merged():
    assert quality_rules.merged_strata([9000, 60000, 9000, 6, 0, 0], 0.005, 0.05)[2][0] == [2, 3, 4, 5]
    assert [strata for strata, _ in quality_rules.merged_strata([371, 2659, 272, 0, 0, 0], 0.005, 0.05)] == [[0, 1, 2, 3, 4, 5]]
    assert quality_rules.merged_strata([0, 300, 0, 0, 0, 0], 0.005, 0.05) == [([0, 1, 2, 3, 4, 5], 0)]


def test_all_cutoffs_together_keep_the_limit():
    """Cutoffs of independent even measures reject more than the limit in no more samples than the error allows."""
    rng, rows, width, broken = np.random.default_rng(1), 2000, len(quality_rules.MEASURES), 0
    [(_, steps)] = quality_rules.merged_strata([rows], 0.005, 0.05)
    for _ in range(1000):
        largest = np.sort(rng.random((rows, width)), axis=0)[::-1]
        broken += 1 - np.prod([largest[(steps + width - 1 - at) // width - 1, at] for at in range(width)]) > 0.005
    assert steps >= width and broken <= 65


def test_nothing_is_rejected_without_labels(spark):
    docs = spark.createDataFrame([(1, " ".join(f"W{i}!" for i in range(30))), (2, None), (3, "few words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False)}


def test_classifier_on_held_out_labels(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality_classifier.score_quality(docs, labels.where(~fold & (F.col("quality") == 1)))
    rows = scores.join(labels.where(fold), "doc_id").select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert ((rows.score >= 0.7) == (rows.quality == 1)).mean() > 0.9


def test_classifier_without_trusted_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, None)], "doc_id long, text string")
    scores = quality_classifier.score_quality(docs, docs.where("false")).collect()
    assert len(scores) == 3 and all(abs(r.score - 0.5) < 0.01 for r in scores)


def test_prior_estimate():
    good, bad = np.array([0, 1, 9, 90.0]), np.array([80, 15, 5, 0.0])
    assert abs(quality_classifier.estimate_prior(good, 7 * good + 3 * bad) - 0.7) < 0.01


def test_texts_without_words_fail_although_cutoffs_exist(spark):
    """Made-up texts: 3,000 labelled good ones certify cutoffs, the others have nothing to measure."""
    good = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 40))) for i in range(3000)]
    docs = spark.createDataFrame(good + [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "|" * 50 + " word" * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).where("doc_id >= 5000").collect()}
    assert all(found[i].base_failed and not found[i].kept for i in (5000, 5001, 5002))
    assert not found[5003].kept
