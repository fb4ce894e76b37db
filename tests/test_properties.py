"""Property tests: the column functions agree with plain-Python models of
their rules on generated text, including odd spacing and near-miss forms."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions import coerce_money, parse_order_time, standardize_text

TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "NaT"]
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _money_model(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    return Decimal(t).quantize(Decimal("0.01"))


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


money_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?-?[0-9]{1,6}(\.[0-9]{0,3})? ?\Z"),
    st.from_regex(r"\A[$]?[0-9]{1,3}[,.][0-9]{2}\Z"),
    st.sampled_from(TOKENS + ["1e3", "+3", ".5", "12.", "--1"]),
)


@SETTINGS
@given(st.lists(money_text, min_size=50, max_size=200))
def test_coerce_money_matches_its_model(spark, values):
    assert _spark_values(spark, values, coerce_money) == [_money_model(v) for v in values]


def _time_model(text):
    if text is None or text.strip(" ") in TOKENS:
        return "null"
    t = text.strip(" ")
    for fmt, size in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%d", 10)):
        if len(t) == size and re.fullmatch(r"[0-9 :-]+", t):
            try:
                return datetime.strptime(t, fmt)
            except ValueError:
                return "error"
    return "error"


valid_times = st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2100, 12, 31)).map(
    lambda d: d.replace(microsecond=0))
time_text = st.one_of(
    valid_times.map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    valid_times.map(lambda d: " " + d.strftime("%Y-%m-%d") + "  "),
    st.sampled_from(TOKENS + [" NULL ", None]),
)


@SETTINGS
@given(st.lists(time_text, min_size=50, max_size=200))
def test_parse_order_time_matches_its_model_on_valid_and_null_text(spark, values):
    got = _spark_values(spark, values, parse_order_time)
    want = [_time_model(v) for v in values]
    assert [None if w == "null" else w for w in want] == got


name_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aBcÉéöÖñÑ  \t")), max_size=20))


@SETTINGS
@given(st.lists(name_text, min_size=50, max_size=200))
def test_standardize_text_is_idempotent_and_matches_word_rule(spark, values):
    def model(v):
        if v is None:
            return None
        words = v.split()
        return " ".join(w[:1].upper() + w[1:].lower() for w in words) or None

    once = _spark_values(spark, values, standardize_text)
    assert once == [model(v) for v in values]
    assert _spark_values(spark, once, standardize_text) == once
