"""Reusable column expressions."""

from tablefit.functions.cells import (
    MISSING_TOKENS,
    PLAIN_NUMBER_PATTERN,
    cell_is_missing,
    clean_text,
    is_plain_number,
    kind_from_flags,
    number_is_missing,
    number_or_null,
    numeric_kind_counts,
    parse_plain_number,
    strip_cell,
    text_is_missing,
)

__all__ = [
    "MISSING_TOKENS",
    "PLAIN_NUMBER_PATTERN",
    "cell_is_missing",
    "clean_text",
    "is_plain_number",
    "kind_from_flags",
    "number_is_missing",
    "number_or_null",
    "numeric_kind_counts",
    "parse_plain_number",
    "strip_cell",
    "text_is_missing",
]
