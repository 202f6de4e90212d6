"""Text helpers shared by the validators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space, as a Java regex class:
# tab to carriage return, the four information separators, space, next-line,
# no-break space, ogham space, the en-quad to hair-space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_OUTER_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_BLANK = rf"\A{WHITESPACE_CLASS}*\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def is_blank(col: Column) -> Column:
    """True when the value is NULL, empty or only white space."""
    return col.isNull() | col.rlike(_BLANK)


def raw_text(col: Column) -> Column:
    """The raw text of a field, with a missing cell read as empty."""
    return F.coalesce(col, F.lit(""))


def double_text(col: Column) -> Column:
    """Write a double as plain decimal text, with '.0' on whole numbers (1001.0, 2.5).

    Spark prints doubles at or above 1e7, or below 1e-3, in scientific form (1.25E7). Its digits
    are moved by the exponent, so every double has one form, however large or small.
    """
    s = col.cast("string")
    power = F.substring_index(s, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    padded = F.concat(digits, F.repeat(F.lit("0"), power + 1 - F.length(digits)))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.left(padded, power + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.when(power < 0, small).otherwise(large))
    return F.when(s.contains("E"), plain).otherwise(s)
