"""String expressions for delimited text and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: ASCII controls and the space. Java's
# String.trim removes exactly these, so delimited fields are trimmed the same way.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits with an optional fraction or a bare fraction, then an
# optional exponent: 4, 4.0, .5 and 4e0 all match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(_col(c), _UPPER, _LOWER)


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing empty fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(_col(c), pattern, -1)


def is_integer(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_number(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_long(c: Column | str) -> Column:
    """A trimmed field as BIGINT; NULL unless it is a sign and digits that fit."""
    c = _col(c)
    return F.when(is_integer(c), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """A trimmed field as DOUBLE; NULL unless it is a plain decimal number."""
    c = _col(c)
    return F.when(is_decimal_number(c), c.try_cast("double"))


def genre_tokens(genres: Column | str) -> Column:
    """Pipe-separated genre list as trimmed, ASCII lower-cased, non-empty tokens.

    A genre listed twice stays twice; callers that need a set dedupe it.
    """
    tokens = F.transform(
        split_fields(genres, "|"), lambda t: ascii_lower(strip_controls(t))
    )
    return F.filter(tokens, lambda t: t != F.lit(""))
