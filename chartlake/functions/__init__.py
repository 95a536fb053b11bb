"""Scalar column expressions."""

from chartlake.functions.text import (
    LIST_SEPARATOR,
    WHITESPACE,
    casefold,
    is_ascii_digits,
    is_year,
    list_length,
    split_list,
    stringify,
    strip_ws,
)

__all__ = [
    "LIST_SEPARATOR",
    "WHITESPACE",
    "casefold",
    "is_ascii_digits",
    "is_year",
    "list_length",
    "split_list",
    "stringify",
    "strip_ws",
]
