"""Allow or block URLs by rules, and the others by what the rules' URLs have taught.

Host names run words together.  A unigram model splits them: every piece of a host
that occurs as a word in the pages' text gets its frequency there, and the most
probable sequence of pieces (Viterbi) gives the words.  A multinomial naive Bayes
model of these words and those of the path, learned from the URLs that a rule
decides, judges the rest.  What a rule names itself teaches nothing: the model sees
only the parts of host and path beyond it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.shared import in_bitmap, key_bitmap, saved
from tillroll.llm.textarrays import LETTERS, TextBlock, text_blocks

# No part of a host name between dots is longer.
LONGEST_WORD = 63
TOKEN_BUCKETS = 1 << 16
_RUN = re.compile("[a-z]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "\u0000"), "\u0000", -1))
    after = F.regexp_replace(rest, "^[^/?#]*", "")
    return (F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(after, "^[^?#]*", 0), F.lit("")))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains if the path
    starts with the rule's.  Rules come from a short list that a person keeps.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for host in batch.column("host").to_pylist():
            found = sorted({run[a:b] for run in _RUN.findall(host) for a in range(len(run))
                            for b in range(a + 1, min(a + LONGEST_WORD, len(run)) + 1)})
            if found:
                words = pa.array(found, pa.string())
                yield pa.RecordBatch.from_pydict({"host": [host] * len(found), "word": words,
                                                  "hash": TextBlock(words).word_hashes.view(np.int64)})


def _count_words(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, "html", LETTERS):
            hashes, counts = np.unique(block.word_hashes[in_bitmap(wanted.value, block.word_hashes)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": pa.array([*hashes.view(np.int64).tolist(), None], pa.int64()),
                                              "count": np.append(counts, len(block.word_hashes)).astype(np.int64)})
    return run


def segment(run: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up a run of letters; a piece that is no word costs more by its length."""
    best = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(run[start:end], 0)
            cost = log(total / count) if count else log(total) + 2.3 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(run)
    while end:
        words.append(run[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment_hosts(hosts: DataFrame, pages: DataFrame) -> DataFrame:
    """Words of every different host (``host``), by word frequencies in all pages (``html``)."""
    pieces = saved(hosts.mapInArrow(_pieces, "host string, word string, hash long"), "pieces")
    wanted = hosts.sparkSession.sparkContext.broadcast(key_bitmap(pieces, "hash"))
    counts = saved(pages.select("html").mapInArrow(_count_words(wanted), "hash long, count long")
                   .groupBy("hash").agg(F.sum("count").alias("count")), "word-counts")
    total = (counts.where("hash IS NULL").first() or [0, 1])[1] + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [dict(zip((e["word"] for e in entries), (e["count"] for e in entries), strict=True))
                     for entries in batch.column("known").to_pylist()]
            names = batch.column("host").to_pylist()
            yield pa.RecordBatch.from_pydict({"host": names, "words": pa.array(
                [[w for run in _RUN.findall(name) for w in segment(run, own, total)] for name, own in zip(names, known, strict=True)],
                pa.list_(pa.string()))})

    known = pieces.join(counts, "hash", "left").groupBy("host").agg(
        F.collect_list(F.when(F.col("count").isNotNull(), F.struct("word", "count"))).alias("known"))
    return known.mapInArrow(split, "host string, words array<string>")


def _score(weights: np.ndarray, prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            bounds = tokens.offsets.to_numpy()
            sums = np.concatenate([[0.0], np.cumsum(weights[tokens.values.to_numpy()])])
            score = prior + sums[bounds[1:]] - sums[bounds[:-1]]
            columns = {name: batch.column(name) for name in ("page_id", "host", "path", "rule", "rule_verdict")}
            yield pa.RecordBatch.from_pydict(columns | {"score": score})
    return run


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    Takes ``page_id``, ``url`` and ``html`` and ignores other columns.  ``rules`` maps rules
    to ``allow`` or ``block``; the longest that fits decides, else ``score``, the log odds
    of block by the parts of the URL that no rule names.  Every repeated row
    counts and gets its own verdict.  Without URLs that rules allow and others that they block there is
    nothing to learn, and what no rule decides gets the only verdict known, or is
    allowed.  Null urls have an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    named = F.coalesce(F.length(F.substring_index("rule", "/", 1)), F.lit(0))
    beyond_host = F.substr("host", F.lit(1), F.length("host") - named)
    beyond_path = F.substr("path", F.coalesce(F.length("rule") - named, F.lit(0)) + 1)
    urls = saved(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(rules))
                 .withColumn("rule_verdict", (verdicts[F.col("rule")] if rules else verdicts).cast("string"))
                 .withColumns({"free_host": beyond_host, "free_path": beyond_path}), "urls")
    words = saved(segment_hosts(urls.where("free_host <> ''").select(F.col("free_host").alias("host")).distinct(), pages)
                  .withColumnRenamed("host", "free_host"), "host-words")
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")),
                      F.regexp_extract_all(F.translate("free_path", _UPPER, _LOWER), F.lit("([a-z]+)"), F.lit(1)))
    read = urls.join(words, "free_host", "left").withColumn(
        "tokens", F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(TOKEN_BUCKETS)).cast("int"))).drop("words")
    labelled = read.where("rule IS NOT NULL")
    urls_by = {r.rule_verdict: r["count"] for r in labelled.groupBy("rule_verdict").count().collect()}
    counts = {verdict: np.ones(TOKEN_BUCKETS) for verdict in ("allow", "block")}
    for row in labelled.select("rule_verdict", F.explode("tokens").alias("token")).groupBy("rule_verdict", "token").count().collect():
        counts[row.rule_verdict][row.token] += row["count"]
    allowed, blocked = urls_by.get("allow", 0), urls_by.get("block", 0)
    if allowed and blocked:
        weights = np.log(counts["block"] / counts["block"].sum()) - np.log(counts["allow"] / counts["allow"].sum())
        weights[counts["block"] + counts["allow"] == 2] = 0.0  # never seen
        prior = log(blocked / allowed)
    else:
        weights, prior = np.zeros(TOKEN_BUCKETS), 1.0 if blocked else -1.0
    kind = pages.schema["page_id"].dataType.simpleString()
    judged = read.mapInArrow(_score(weights, prior), f"page_id {kind}, host string, path string, rule string, rule_verdict string, score double")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "rule_verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
