"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words one period apart are equal, at least four periods
and six words long, and as long as it can be. Its period is the smallest that holds.

Short periods are found by comparing the text with itself shifted by each of them. Longer
ones take one pass per scale, which covers the periods from half its length up to its length:
groups of words as long as the scale are hashed, and the lowest hash of every window of half
that length marks a place. Inside a run the marked places come again one period on, so equal
marks at such a distance are all that has to be followed up. Where no group of words repeats,
no larger scale has anything to find.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.llm.hashing import lowest_positions, mix, word_hashes
from cinemart.llm.text import find_words

#: Least length of a run in periods and in words. Marks are sure to repeat from four periods on.
PERIODS, WORDS = 4, 6
#: Longest period that is found by shifting the text.
SHIFTS = 8


def _agreement(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The stretch around ``start`` in which every word equals the one a period on, both within it."""

    def reach(a: np.ndarray, b: np.ndarray) -> int:
        """How many leading words of both are equal; looks further in growing steps."""
        n, done, step = min(len(a), len(b)), 0, 64
        while done < n:
            stop = min(n, done + step)
            same = a[done:stop] == b[done:stop]
            if not same.all():
                return done + int(same.argmin())
            done, step = stop, 2 * step
        return n

    later = start + period
    back = reach(words[:start][::-1], words[:later][::-1])
    return start - back, later + reach(words[start:], words[later:])


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start, then period. ``words`` holds a hash of each word."""
    n, found = len(words), {}

    def note(start: int, end: int, period: int) -> None:
        """A stretch that also agrees at a multiple of its period is met again: the smallest counts."""
        if end - start >= max(WORDS, PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, min(SHIFTS, n // PERIODS) + 1):
        # Places where the text differs from itself, with one before and one after it, bound the stretches.
        differs = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [n - period]])
        for i in np.flatnonzero(np.diff(differs) > max(WORDS, PERIODS * period) - period).tolist():
            note(int(differs[i]) + 1, int(differs[i + 1]) + period, period)

    scale, groups = 1, words
    while scale < n // PERIODS:
        groups = mix(groups[:-scale] * np.uint64(0x9E3779B97F4A7C15) + groups[scale:])
        scale *= 2
        if scale <= SHIFTS:
            continue
        in_order = np.sort(groups)
        if not (in_order[1:] == in_order[:-1]).any():
            break
        marks = np.unique(lowest_positions(groups, scale // 2))
        marks = marks[np.argsort(groups[marks], kind="stable")]
        apart = np.diff(marks)
        pairs = (groups[marks[1:]] == groups[marks[:-1]]) & (apart > scale // 2) & (apart <= scale)
        followed: dict[int, int] = {}
        for start, period in sorted(zip(marks[:-1][pairs].tolist(), apart[pairs].tolist())):
            if start + period >= followed.get(period, 0):
                begin, followed[period] = _agreement(words, start, period)
                note(begin, followed[period], period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def with_runs_collapsed(docs: DataFrame) -> DataFrame:
    """Add the runs of each text and the text with each run cut to its first period.

    ``runs`` is an array of ``start, length, period``, counted in words from 0. ``collapsed``
    holds the words left, joined by single spaces: a word goes if any run holds it after that
    run's first period. Null and empty texts have no runs and collapse to an empty text.
    Columns of the same names are replaced; other columns, repeated rows and empty tables
    pass through. Texts are handled one by one, in time that grows a little faster than their length.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for text in texts:
            words, found = find_words(text or ""), periodic_runs(word_hashes(text, fold_case=False))
            if found:
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            collapsed.append(" ".join(words))
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    given = docs.drop("runs", "collapsed")
    return given.withColumn("_done", collapse("text")).select(*(F.col(c) for c in given.columns), "_done.*")
