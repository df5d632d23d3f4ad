"""Column expressions shared by the operators. All run inside the JVM."""

from reelrank.functions.text import (
    ascii_lower,
    genre_tokens,
    is_decimal_number,
    is_integer,
    parse_long,
    split_fields,
    strip_controls,
)
from reelrank.functions.time import year_month

__all__ = [
    "ascii_lower",
    "genre_tokens",
    "is_decimal_number",
    "is_integer",
    "parse_long",
    "split_fields",
    "strip_controls",
    "year_month",
]
