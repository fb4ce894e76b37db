"""Column expressions shared by the layers."""

from tillroll.functions.text import (
    NULL_TOKENS,
    coerce_money,
    is_null_token,
    normalize_label,
    null_if_token,
    parse_order_time,
    standardize_text,
)

__all__ = [
    "NULL_TOKENS",
    "coerce_money",
    "is_null_token",
    "normalize_label",
    "null_if_token",
    "parse_order_time",
    "standardize_text",
]
