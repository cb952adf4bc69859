"""Column expressions shared by the operators."""

from restock.functions.core import (
    first_by,
    neg,
    neg_date,
    nulls_last,
    is_true,
    months_left,
    not_true,
    ts_lit,
    date_lit,
    round_half_up_int,
    text_number,
)

__all__ = [
    "first_by",
    "neg",
    "neg_date",
    "nulls_last",
    "is_true",
    "months_left",
    "not_true",
    "ts_lit",
    "date_lit",
    "round_half_up_int",
    "text_number",
]
