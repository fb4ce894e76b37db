"""Parsing and cleaning expressions over raw text columns.

All functions build JVM-side Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.sources.schemas import MONEY

# Text that stands for "no value" in the drop files (compared after trimming
# spaces; the empty string counts too).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "NaT"]

_PLAIN_MONEY = r"^-?[0-9]+([.][0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True where the text is null, blank, or one of NULL_TOKENS after trimming."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | t.isin(NULL_TOKENS)


def null_if_token(c: str | Column) -> Column:
    """The text unchanged, or null where it is a null token."""
    return F.when(~is_null_token(c), _col(c))


def parse_order_time(c: str | Column, what: str = "order_date") -> Column:
    """Raw ``yyyy-MM-dd HH:mm:ss`` (or ``yyyy-MM-dd``) text to a zone-less timestamp.

    Null tokens give null.  Any other text, including impossible calendar
    dates, fails the query with an error naming the value, so a bad drop
    file stops the stage instead of silently losing rows.  The strict
    fixed-width patterns of Spark's datetime parser do the validation (no
    regular expressions), and the parse works on wall-clock time, so the
    session time zone cannot shift it.
    """
    raw = _col(c)
    t = F.trim(raw)
    parsed = F.when(F.length(t) == 10, F.to_timestamp_ntz(t, F.lit("yyyy-MM-dd"))) \
        .otherwise(F.to_timestamp_ntz(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), raw, F.lit("'")))
    return (
        F.when(is_null_token(raw), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.coalesce(parsed, failure.cast("timestamp_ntz")))
    )


def is_unusable_order_time(c: str | Column) -> Column:
    """True where ``parse_order_time`` gives null or would fail."""
    t = F.trim(_col(c))
    parsed = F.when(F.length(t) == 10, F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))) \
        .otherwise(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    return is_null_token(c) | parsed.isNull()


def coerce_money(c: str | Column) -> Column:
    """Raw amount text to ``decimal(18,2)``; anything but a plain number is null.

    Accepted after trimming: an optional minus sign, digits, and optionally a
    point with one or two digits.  Currency signs, thousands separators,
    decimal commas and null tokens all give null; it never fails.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_PLAIN_MONEY), t.try_cast(MONEY)).cast(MONEY)


def standardize_text(c: str | Column) -> Column:
    """Trim, collapse inner white space and title-case each word (Unicode aware).

    Null stays null and text that becomes empty becomes null.  The result is
    idempotent and equal for inputs differing only in case or spacing.
    """
    collapsed = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    # initcap upper-cases the first letter of each space-separated word and
    # lower-cases the rest, using Java's Unicode case mapping.
    return F.when(collapsed != "", F.initcap(collapsed))


def normalize_label(c: str | Column) -> Column:
    """Trim outer spaces and lower-case, for merging case/spacing variants of a label."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t != "", t)
