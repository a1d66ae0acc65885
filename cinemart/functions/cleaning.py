"""Cell cleaning rules for raw dump and diary text.

Catalogue dumps mark null with the two characters ``\\N`` and keep all other
text exactly. Numbers are read only from strict forms, so ``-5``, ``+5``,
``1.0`` and ``1e3`` are not integers. Diary cells are stripped of any Unicode
white space and an empty cell is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# The characters Python's str.strip() removes: ASCII white space, the
# information separators 0x1C-0x1F, NEL, NO-BREAK SPACE and the Unicode
# space and line separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
               "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# ASCII digits only.
_DIGITS = r"^[0-9]+$"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and ASCII digits.
_SIGNED_INT = r"^[+-]?[0-9]+$"
# Diary flag values read as true, after lower-casing.
YES_VALUES = ["yes", "true", "1", "y"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def dump_text(col: Column | str) -> Column:
    """Catalogue text: exactly ``\\N`` is null, anything else is kept as is."""
    c = _c(col)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def dump_int(col: Column | str, zero_is_null: bool = False) -> Column:
    """Catalogue integer: after trimming, ASCII digits only, else null."""
    s = strip_space(dump_text(col))
    value = F.when(s.rlike(_DIGITS), s.try_cast("int"))
    if zero_is_null:
        value = F.when(value != 0, value)
    return value


def dump_double(col: Column | str, low: float | None = None, high: float | None = None) -> Column:
    """Catalogue decimal: a plain decimal number read as double, else null.

    NaN and infinities are never produced; with bounds, values outside the
    inclusive range become null.
    """
    s = strip_space(dump_text(col))
    value = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    if low is not None and high is not None:
        value = F.when(value.between(low, high), value)
    return value


def nonzero_flag(col: Column | str) -> Column:
    """0 is false, any other integer true, ``\\N`` null; other text is an error.

    Returns ``(value, is_bad)`` so callers can attach the failure to a column
    that every plan reads.
    """
    raw = dump_text(col)
    s = strip_space(raw)
    is_int = s.rlike(_SIGNED_INT)
    value = F.when(raw.isNull(), F.lit(None).cast("boolean")).when(
        is_int, F.regexp_replace(s, r"^[+-]?0+$", "0") != F.lit("0"))
    bad = raw.isNotNull() & ~is_int
    return value, bad


def strict_flag(col: Column | str) -> Column:
    """After trimming, '0' is false, '1' is true, anything else null."""
    s = strip_space(dump_text(col))
    return F.when(s == "0", F.lit(False)).when(s == "1", F.lit(True))


def diary_text(col: Column | str) -> Column:
    """Diary text: stripped of white space; empty or null is null."""
    s = strip_space(_c(col))
    return F.when(s != "", s)


def diary_int(col: Column | str) -> Column:
    s = diary_text(col)
    return F.when(s.rlike(_DIGITS), s.try_cast("int"))


def diary_double(col: Column | str) -> Column:
    s = diary_text(col)
    value = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def yes_flag(col: Column | str) -> Column:
    """True for yes, true, 1 or y in any case; otherwise false, never null."""
    return F.coalesce(F.lower(diary_text(col)).isin(YES_VALUES), F.lit(False))


def diary_date(col: Column | str, name: str) -> Column:
    """Year-month-day with optional zero padding; blank is null, other text fails."""
    s = diary_text(col)
    parsed = F.try_to_date(s, "yyyy-M-d")
    return F.when(s.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {name}: "), s))).otherwise(parsed)


def fail_when(check: Column, message: str, value: Column) -> Column:
    """``value``, but the job fails on any row where ``check`` holds."""
    return F.when(check, F.raise_error(F.lit(message))).otherwise(value)
