"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few numbers (length, symbols, capitals, repetition...), each
cut into bins. Boosting visits the features in turn and adds one shallow tree over a
single feature's bins at a time, so that the trees of a feature sum up to one lookup
table; pairs of features that explain what is left get small two-way tables. A score is
the sum of the looked-up values, which also says what each feature contributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.llm.text import find_words, labelled_sample

FEATURES = (
    "words", "word_length", "symbols", "capitals", "digits", "marks", "short_words", "distinct_words",
    "same_neighbours", "common_word", "line_words", "repeated_lines", "letters", "stops",
)


def _byte_class(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_SYMBOLS, _MARKS, _STOPS = _byte_class("#*$%&|<>{}[]=_~^\\@"), _byte_class("!?;:\"'()"), _byte_class(".,")
_CAPITALS, _DIGITS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class("0123456789")
_LETTERS = _CAPITALS | _byte_class("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def text_features(text: str | None) -> list[float]:
    """The numbers of one text, in the order of ``FEATURES``; zeros for a text without words."""
    text = text or ""
    words = find_words(text)
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lengths = list(map(len, words))
    lines = text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = int(counts[33:].sum())
    common = max(words.count(words[n * k // 4]) for k in range(4))
    return [
        math.log(n),
        sum(lengths) / n,
        counts[_SYMBOLS].sum() / n,
        counts[_CAPITALS].sum() / size if size else 0.0,
        counts[_DIGITS].sum() / size if size else 0.0,
        counts[_MARKS].sum() / n,
        sum(map(lengths.count, (1, 2, 3))) / n,
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        common / n,
        math.log(n / len(lines)),
        1 - len(set(lines)) / len(lines),
        counts[_LETTERS].sum() / size if size else 0.0,
        counts[_STOPS].sum() / n,
    ]


def _features_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype="float64").reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per pair; sums are log-odds."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        bins = self.bins(x)
        for b, table in zip(bins, self.tables):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[_coarse(bins[i], len(self.tables[i])), _coarse(bins[j], len(self.tables[j]))]
        return 1 / (1 + np.exp(-total))


_PAIR_BINS = 8


def _coarse(bins: np.ndarray, n: int) -> np.ndarray:
    return bins * _PAIR_BINS // n


def _best_cut(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, int]:
    """Largest gain of cutting ordered bins in two, and the first bin to the right of the cut."""
    g, h = grad.cumsum(), hess.cumsum()
    if len(g) < 2:
        return 0.0, 0
    left = g[:-1] ** 2 / (h[:-1] + ridge)
    right = (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
    gain = left + right - g[-1] ** 2 / (h[-1] + ridge)
    k = int(gain.argmax())
    return (float(gain[k]), k + 1) if gain[k] > 1e-9 else (0.0, 0)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf value of every bin, of a tree with at most 2**depth leaves."""
    cut = _best_cut(grad, hess, ridge)[1] if depth else 0
    if not cut:
        return np.full(len(grad), grad.sum() / (hess.sum() + ridge))
    return np.concatenate([_tree(grad[s], hess[s], depth - 1, ridge) for s in (slice(cut), slice(cut, None))])


def _pair_tree(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Cut one axis, then each side on the other axis; the gain and the value of every cell."""
    best = (0.0, np.zeros_like(grad))
    for flip in (False, True):
        g, h = (grad.T, hess.T) if flip else (grad, hess)
        for cut in range(1, len(g)):
            gain, cells = 0.0, np.empty_like(g)
            for side in (slice(cut), slice(cut, None)):
                gs, hs = g[side].sum(0), h[side].sum(0)
                gain += gs.sum() ** 2 / (hs.sum() + ridge) + _best_cut(gs, hs, ridge)[0]
                cells[side] = _tree(gs, hs, 1, ridge)
            if gain > best[0]:
                best = (gain, cells.T if flip else cells)
    return best


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, pairs: int = 4, rate: float = 0.1, ridge: float = 5.0
) -> AdditiveModel:
    """Boost the tables of all features in turn, then those of the ``pairs`` strongest pairs.

    With no rows, or rows of one class, the smoothed share of that class is the score of every text.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(x[:, j], cuts)) for j in range(x.shape[1])]
    bins = model.bins(x)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            grad, hess = (np.bincount(b, v, len(table)) for v in slopes())
            step = rate * _tree(grad, hess, 2, ridge)
            table += step
            total += step[b]

    cells = {}
    for i, j in combinations(range(x.shape[1]), 2):
        if min(len(model.tables[i]), len(model.tables[j])) > 1:
            cells[i, j] = _coarse(bins[i], len(model.tables[i])) * _PAIR_BINS + _coarse(bins[j], len(model.tables[j]))

    def two_way(cell: np.ndarray) -> list[np.ndarray]:
        return [np.bincount(cell, v, _PAIR_BINS**2).reshape(_PAIR_BINS, _PAIR_BINS) for v in slopes()]

    gains = {pair: _pair_tree(*two_way(cell), ridge)[0] for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((_PAIR_BINS, _PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 5):
        for pair in chosen:
            step = rate * _pair_tree(*two_way(cells[pair]), ridge)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, none of them from the held-out fold.

    The texts are turned into features where they lie; only the features reach the driver.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features_of(texts)))

    rows = labelled_sample(docs, labels, label, max_rows).select(features("text").alias("x"), "_label").toPandas()
    x = np.array(rows["x"].tolist(), dtype="float64").reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # sums then don't depend on the order in which rows arrive
    return fit_additive_model(x[order], rows["_label"].to_numpy("float64")[order])


def with_quality_score(docs: DataFrame, model: AdditiveModel, score: str = "score") -> DataFrame:
    """Add the probability of good quality, from 0 to 1.

    Null and empty texts are scored as texts without words. A column named like the
    score is replaced; other columns, repeated rows and empty tables pass through.
    """

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(_features_of(batch)))

    return docs.withColumn(score, scores("text"))
