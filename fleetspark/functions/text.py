"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number, e.g. '81.5', '-3', '.5', '8.2e+01'.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# All characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white(text: Column) -> Column:
    """Remove white space (any Unicode space) at both ends; bytes that are not UTF-8 become U+FFFD."""
    # The pattern gives the same but searches the whole text, so it is left to texts whose bytes need replacing.
    return F.when(F.is_valid_utf8(text), F.btrim(text, F.lit(WHITE_SPACE))).otherwise(
        F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def parse_whole_text(text: Column) -> Column:
    """Numeric text as a whole number, cut toward zero; other text and numbers beyond 64 bits give null."""
    trimmed = trim_white(text)
    digits = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)\.?[0-9]*$", 1)
    cut = F.when(digits != "", digits.try_cast("bigint")).otherwise(trimmed.try_cast("double").try_cast("bigint"))
    return F.when(trimmed.rlike(DECIMAL_TEXT), cut)


def parse_decimal_text(text: Column | str) -> Column:
    """Trimmed text read as a number; anything else ('', 'n/a', 'NaN') gives null."""
    trimmed = trim_white(F.col(text) if isinstance(text, str) else text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def page_label(page: Column | str) -> Column:
    """Drop one leading '/' and turn every '-' into a space: '/fault-management' -> 'fault management'."""
    page = F.col(page) if isinstance(page, str) else page
    return F.regexp_replace(F.regexp_replace(page, r"^/", ""), "-", " ")


def strip_chars(name: str, chars: str = "@") -> str:
    """A column name without any of ``chars``."""
    return "".join(ch for ch in name if ch not in chars)
