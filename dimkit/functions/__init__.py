"""Column expressions used across the warehouse steps."""

from dimkit.functions.expressions import (
    add_days,
    collated_compare,
    convert_strict,
    date_parts,
    find_text,
    fixed_char,
    fold_text,
    full_name,
    line_total,
    load_time,
    locale_decimal,
    text_equal_ignoring_case,
)

__all__ = [
    "add_days",
    "collated_compare",
    "convert_strict",
    "date_parts",
    "find_text",
    "fixed_char",
    "fold_text",
    "full_name",
    "line_total",
    "load_time",
    "locale_decimal",
    "text_equal_ignoring_case",
]
