"""Documents rearranged so that a language model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the middle is moved
to the end, behind marks that say which part is which. Cuts fall between units only: a unit
is a run of the letters A-Z and a-z, or any other single character.

The units are never listed. The text's UTF-8 bytes are read eight at a time as 64-bit
numbers, a few arithmetic steps flag every byte that ends a unit, and counting flags per
number leads straight to the byte of any unit's end.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def _each(byte: int) -> np.uint64:
    """A number that holds ``byte`` in all its eight bytes."""
    return np.uint64(byte * 0x0101010101010101)


def _of_next_byte(flags: np.ndarray) -> np.ndarray:
    """Each byte's flag replaced by that of the byte after it."""
    return flags >> np.uint64(8) | np.append(flags[1:], np.uint64(0)) << np.uint64(56)


def unit_ends(raw: bytes) -> np.ndarray:
    """The text eight bytes a number, with only the top bit left of each byte that ends a unit.

    A byte does not end a unit if the next one continues the same character, or if both are
    letters. No sum below exceeds a byte, so none runs over into its neighbour.
    """
    eights = np.frombuffer(raw + bytes(8 - len(raw) % 8), "<u8")
    top = _each(0x80)
    low = eights & ~top | _each(0x20)
    letter = low + _each(0x80 - ord("a")) & ~(low + _each(0x7F - ord("z"))) & ~eights & top
    continues = eights & ~(eights << np.uint64(1)) & top
    ends = top & ~(letter & _of_next_byte(letter)) & ~_of_next_byte(continues)
    ends[-1] &= np.uint64((1 << 8 * (len(raw) % 8)) - 1)
    return ends


def end_of_unit(ends: np.ndarray, totals: np.ndarray, number: int) -> int:
    """Bytes up to the end of the unit of that number, counted from 1; none for 0."""
    if number == 0:
        return 0
    at = int(np.searchsorted(totals, number))
    flags, before = int(ends[at]), int(totals[at - 1]) if at else 0
    for _ in range(number - before - 1):
        flags &= flags - 1
    return 8 * at + (flags & -flags).bit_length() // 8


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    p, s, m = map(re.escape, marks)
    psm = F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def with_middle_last(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                     marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``:
    left as it is. A text stays plain if it is empty or holds one of the marks, and by chance in
    ``plain_percent`` of all cases. Lengths are in characters, null for plain texts.

    Chance follows from ``seed`` and ``doc_id`` alone, so every run gives the same result and
    repeated ids share their draws; a null id counts as an id of no digits. A null text is an
    empty one. Columns of the same names are replaced; other columns, repeated rows and empty
    tables pass through.
    """
    if any(mark[0] in other[1:] for mark in marks for other in marks):
        raise ValueError("a mark must not hold the first character of a mark further on")
    result = "n_units long, form string, prefix_chars long, middle_chars long, output string"

    def rearranged(text: str, first: int, second: int, plain: int, suffix_first: int) -> tuple:
        raw = text.encode()
        ends = unit_ends(raw)
        totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
        n = int(totals[-1])
        if not text or plain >= 100 - plain_percent or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        a, b = sorted(end_of_unit(ends, totals, draw % (n + 1)) for draw in (first, second))
        prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
        p, s, m = marks
        if suffix_first < suffix_first_percent:
            form, output = "spm", f"{s}{suffix}{p}{prefix}{m}{middle}"
        else:
            form, output = "psm", f"{p}{prefix}{s}{suffix}{m}{middle}"
        return n, form, len(prefix), len(middle), output

    @F.pandas_udf(result)
    def rearrange(text: pd.Series, a: pd.Series, b: pd.Series, plain: pd.Series, order: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t or "", *draws) for t, *draws in zip(text, a, b, plain, order)]
        columns = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    given = docs.drop("n_units", "form", "prefix_chars", "middle_chars", "output")
    done = given.withColumn("_done", rearrange("text", draws[0], draws[1], draws[2] % 100, draws[3] % 100))
    return done.select(*(F.col(c) for c in given.columns), "_done.*")
