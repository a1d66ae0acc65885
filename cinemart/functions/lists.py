"""Comma-separated lists and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(col: Column | str, trim: bool = True) -> Column:
    """Split a comma list; null or empty input gives an empty array.

    Parts are trimmed of spaces when ``trim``; empty parts are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ",")
    if trim:
        parts = F.transform(parts, lambda p: F.trim(p))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(parts)


def sorted_distinct_join(values: Column, sep: str) -> Column:
    """Join a collected set sorted by code point; null when the set is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def word_tokens(col: Column | str) -> Column:
    """Lower-cased runs of letters and digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{N}]+)"), 1)


def has_all_tokens(col: Column | str, query: str) -> Column:
    """Every word token of ``query`` is a token of the column (no fuzziness).

    A query with no tokens matches nothing.
    """
    import re

    wanted = [t for t in re.findall(r"[^\W_]+", query.lower())]
    if not wanted:
        return F.lit(False)
    tokens = word_tokens(col)
    cond = F.lit(True)
    for t in wanted:
        cond = cond & F.coalesce(F.array_contains(tokens, t), F.lit(False))
    return cond


def list_has_member(col: Column | str, name: str) -> Column:
    """The comma list holds a trimmed part equal to the trimmed name, ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    wanted = name.strip()
    if "," in wanted or not wanted:
        return F.lit(False)
    target = F.lower(F.lit(wanted))
    return F.coalesce(F.exists(F.split(c, ","), lambda p: F.lower(F.trim(p)) == target), F.lit(False))
