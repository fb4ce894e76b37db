"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents in which some measure exceeds a cutoff.  Each stratum
(texts of similar length) gets cutoffs that together reject no more than a set
share of good documents.  With ``n`` labelled good documents, going past the
largest value seen in one measure, then past the largest in the next and so on
``r`` times rejects a share that follows the beta distribution (r, n + 1 - r),
whatever the measures' distributions are (tolerance regions of Wald and Tukey).  An
exact binomial bound thus gives the number of steps that all measures can share.
Neighbouring strata with too few labels for a cutoff in every measure are merged;
the bound then holds for the merged stratum.  The error level is divided among the
strata that remain (Bonferroni).
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.measures import measure_texts
from tillroll.llm.shared import saved

STEPS = 1000
STRATA = 6
#: Measures as shares from 0 to 1; the larger, the worse.
MEASURES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_upper, word_chars)",
    "exclamations": "try_divide(n_exclaims, n_words)",
    "doubled_words": "try_divide(n_doubled, n_words)",
    "repeated_windows": "try_divide(n_repeat_words, n_words)",
}


def base_failed() -> Column:
    """Too short, or too much of the text repeats."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def stratum() -> Column:
    """0 for under 100 words, 1 for under 1000, and so on up to 5."""
    return F.greatest(F.lit(0), F.least(F.length(F.col("n_words").cast("string")) - 2, F.lit(STRATA - 1))).cast("int")


def _step(expression: str) -> Column:
    return F.least(F.floor(F.coalesce(F.expr(expression), F.lit(0.0)) * STEPS), F.lit(STEPS)).cast("int")


def most_exceeding(rows: int, share: float, level: float) -> int:
    """The most exceeding rows among ``rows`` that still prove a true share below ``share``; -1 if none do.

    Exact: the chance of so few or fewer at a true share of ``share`` is at most ``level``.
    """
    total, count = 0.0, -1
    while count < rows:
        k = count + 1
        total += math.exp(math.lgamma(rows + 1) - math.lgamma(k + 1) - math.lgamma(rows - k + 1)
                          + k * math.log(share) + (rows - k) * math.log1p(-share))
        if total > level:
            break
        count = k
    return count


def merged_strata(labels: list[int], false_rejection: float, error: float) -> list[tuple[list[int], int]]:
    """Strata merged with neighbours until the labels of each allow a cutoff in every measure.

    Takes the number of good labels per stratum.  Returns the strata of each group
    and how many cutoff steps all its measures share.  If even all labels together
    are too few, one group with fewer steps than measures is left.
    """
    groups = [([at], count) for at, count in enumerate(labels)]
    while True:
        steps = [most_exceeding(count, false_rejection, error / len(groups)) + 1 for _, count in groups]
        if len(groups) == 1 or min(steps) >= len(MEASURES):
            return [(strata, own) for (strata, _), own in zip(groups, steps, strict=True)]
        least = min(range(len(groups)), key=lambda at: groups[at][1])
        other = min((at for at in (least - 1, least + 1) if 0 <= at < len(groups)), key=lambda at: groups[at][1])
        low = min(least, other)
        groups[low:low + 2] = [(groups[low][0] + groups[low + 1][0], groups[low][1] + groups[low + 1][1])]


def certified_cutoffs(good: DataFrame, false_rejection: float, error: float) -> dict[tuple[int, str], int]:
    """Strictest certified cutoff, in steps, by stratum and measure, from measured good documents.

    All measures of a merged stratum together reject at most the share
    ``false_rejection`` of good documents, in all of them at once with a probability
    of ``1 - error``.  If all labels together allow fewer cutoffs than there are
    measures, the first measures get them.  Only histograms of fixed size reach the driver.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), _step(value).alias("step"))
                                for name, value in MEASURES.items()])).alias("m")
    counts = good.select(stratum().alias("stratum"), steps).groupBy("stratum", "m.measure", "m.step").count().collect()
    labels = [sum(row["count"] for row in counts if row.stratum == at) // len(MEASURES) for at in range(STRATA)]
    cutoffs = {}
    for strata, shared in merged_strata(labels, false_rejection, error):
        for place, measure in enumerate(MEASURES):
            allowed = (shared + len(MEASURES) - 1 - place) // len(MEASURES) - 1
            if allowed < 0:
                continue
            own = Counter()
            for row in counts:
                if row.measure == measure and row.stratum in strata:
                    own[row.step] += row["count"]
            cutoff, above = STEPS, 0
            while cutoff > 0 and above + own[cutoff] <= allowed:
                above += own[cutoff]
                cutoff -= 1
            cutoffs.update({(at, measure): cutoff for at in strata})
    return cutoffs


def apply_quality_rules(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.005, error: float = 0.05) -> DataFrame:
    """Measure every whole text and decide whether it is kept: one row per row of ``docs``.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` (1: good) of labels;
    other columns are ignored.  Returns the measures, ``base_failed``, ``kept`` and
    ``broken_rule`` (the first measure beyond its cutoff).  Null and empty texts fail
    the base rules.  Null labels teach nothing, repeated ones count once.
    """
    measured = saved(measure_texts(docs), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = certified_cutoffs(measured.where(~base_failed()).join(good, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                                false_rejection, error)
    broken = F.lit(None).cast("string")
    for (at, measure), cutoff in sorted(cutoffs.items(), reverse=True):
        broken = F.when((stratum() == at) & (_step(MEASURES[measure]) > cutoff), measure).otherwise(broken)
    return (measured.withColumn("base_failed", base_failed()).withColumn("broken_rule", broken)
            .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull()))
