"""Column functions: order-time parsing, money coercion, text cleaning."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions import coerce_money, normalize_label, parse_order_time, standardize_text
from tillroll.queries import reports


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_parse_order_time_tokens_and_forms(spark):
    values = [None, "", "  ", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "NaT", " NULL ",
              "2024-01-05 10:11:12", " 2024-01-05 10:11:12 ", "2024-02-29", "2024-12-31 23:59:59"]
    got = _one(spark, values, parse_order_time)
    assert got[:13] == [None] * 13
    assert got[13:] == [datetime(2024, 1, 5, 10, 11, 12), datetime(2024, 1, 5, 10, 11, 12),
                        datetime(2024, 2, 29), datetime(2024, 12, 31, 23, 59, 59)]


@pytest.mark.parametrize("junk", ["2023-02-29 10:00:00", "2024-13-01", "05/01/2024", "2024-1-5", "yesterday",
                                  "2024-01-05T10:11:12", "2024-01-05 25:00:00"])
def test_parse_order_time_fails_on_junk_and_names_it(spark, junk):
    with pytest.raises(Exception, match=junk.replace("/", ".")):
        _one(spark, ["2024-01-01 00:00:00", junk], parse_order_time)


def test_parse_order_time_round_trips_full_form(spark):
    df = reports.parse_timestamp(spark, f"{data_dir()}/sf0.01")
    full = df.where(F.trim("order_date_text").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
    back = full.where(F.date_format("order_time", "yyyy-MM-dd HH:mm:ss") != F.trim("order_date_text"))
    assert full.count() > 0 and back.count() == 0


def test_coerce_money_accepts_only_plain_numbers(spark):
    values = ["79.84", " 79.8 ", "-5", "0", "12", "007.10", "$79.84", "79,84", "1,234.50", "N/A", "", None,
              "12.", ".5", "1.234", "1e3", "--1", "+3"]
    got = _one(spark, values, coerce_money)
    assert got == [Decimal("79.84"), Decimal("79.80"), Decimal("-5.00"), Decimal("0.00"), Decimal("12.00"),
                   Decimal("7.10")] + [None] * 12


def test_coerce_money_law_on_payments(spark):
    rows = reports.coerce_numeric(spark, f"{data_dir()}/odd").where("payment_amount IS NOT NULL").collect()
    assert rows
    for r in rows:
        text = r["payment_amount_text"].strip()
        whole, _, frac = text.partition(".")
        assert f"{r['payment_amount']:.2f}".lstrip("-").lstrip("0") in (
            f"{whole}.{frac.ljust(2, '0')}".lstrip("-").lstrip("0"),)


def _title(text):
    if text is None:
        return None
    words = text.split()
    return " ".join(w[:1].upper() + w[1:].lower() for w in words) or None


def test_standardize_text_matches_word_rule(spark):
    # Made-up names with odd spacing, case and accented letters.
    values = [None, "", "   ", "  ann   LEE ", "élodie\tdurand", "ÇAĞLA  öz", "o'neil-smith", "x"]
    got = _one(spark, values, standardize_text)
    assert got == [_title(v) for v in values]


def test_standardize_text_on_customers_is_idempotent(spark):
    df = reports.standardize_text_report(spark, f"{data_dir()}/sf0.01")
    twice = df.select("customer_id", *[standardize_text(c).alias(c)
                                       for c in ["first_name", "last_name", "city", "state"]])
    assert df.exceptAll(twice).count() == 0
    raw = spark.read.parquet(f"{data_dir()}/sf0.01/shop_customers.parquet").collect()
    got = df.collect()
    for src, out in zip(raw, got):
        assert out["first_name"] == _title(src["first_name"])


def test_normalize_label(spark):
    assert _one(spark, [" Card ", "CARD", "card", "", None], normalize_label) == ["card"] * 3 + [None, None]


def test_money_text_with_a_line_break_is_no_number(spark):
    assert _one(spark, ["12.50\n", "12.50"], coerce_money) == [None, Decimal("12.50")]
