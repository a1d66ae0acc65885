"""Toxicity classifier: a linear model over character n-grams scaled by naive Bayes ratios.

Each n-gram's presence counts with the log of how much more often toxic documents hold
it than others. A logistic regression then learns how far to trust each scaled n-gram:
the most telling ones each by itself, all others that tell the classes apart together, so
that rare words count too. N-grams are hashed into a fixed number of bins, so neither memory
nor the model grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.llm.text import labelled_sample

NGRAMS = (3, 4, 5)
BIN_BITS = 18
#: Chi-square from which a bin's counts count as no accident; about 1 in 600 bins reaches it by chance.
TELLING = 10.0


def ngram_bins(text: str | None) -> np.ndarray:
    """Hash bins of all character n-grams of the lower-cased text, in text order, with repeats."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    found = []
    rolled = codes
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in NGRAMS:
            mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed >> np.uint64(64 - BIN_BITS)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, np.int64)


@dataclass
class ToxicityModel:
    """``feature`` maps bins to positions in ``weights``; position 0 is for bins without a weight."""

    intercept: float
    feature: np.ndarray
    weights: np.ndarray

    def present(self, text: str | None) -> np.ndarray:
        hit = self.feature[ngram_bins(text)]
        return np.unique(hit[hit > 0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.intercept - self.weights[self.present(text)].sum())))


def _document_counts(sample: DataFrame) -> DataFrame:
    """Per bin the toxic and the other documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << BIN_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["_label"]):
                seen[int(label), np.unique(ngram_bins(text))] += 1
        held = np.flatnonzero(seen.any(0))
        yield pd.DataFrame({"bin": held, "toxic": seen[1, held], "other": seen[0, held]})

    counted = sample.mapInPandas(count, "bin long, toxic long, other long")
    return counted.groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _fit_logistic(
    rows: list[np.ndarray], shared: np.ndarray, y: np.ndarray, ratios: np.ndarray, steps: int = 300, ridge: float = 1e-4
) -> tuple[float, np.ndarray]:
    """Bias, and how far to trust each scaled feature and the shared one, by accelerated gradient descent.

    A row lists the features that a document holds; ``shared`` has one more value for each document.
    """
    n = len(ratios) + 1
    doc = np.concatenate([np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.arange(len(rows))])
    col = np.concatenate([*rows, np.full(len(rows), n - 1)]).astype(np.int64)
    scale = np.concatenate([ratios[col[: len(col) - len(rows)]], shared])
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(n)
    if len(y) == 0 or y.min() == y.max():
        return bias, weights
    bound = np.bincount(doc, scale**2, len(y)).mean() + 1  # mean curvature is at most a quarter of this
    rate = 2.0 / bound
    look_w, look_b = weights.copy(), bias
    for step in range(steps):
        p = 1 / (1 + np.exp(-look_b - np.bincount(doc, scale * look_w[col], len(y))))
        error = p - y
        next_w = look_w - rate * (np.bincount(col, scale * error[doc], n) / len(y) + ridge * look_w)
        next_b = look_b - rate * error.mean()
        ahead = step / (step + 3)
        look_w, look_b = next_w + ahead * (next_w - weights), next_b + ahead * (next_b - bias)
        weights, bias = next_w, next_b
    return bias, weights


def _telling_bins(counts: pd.DataFrame, toxic: int, other: int, own: int) -> pd.DataFrame:
    """The ``own`` bins that tell the classes apart best, then all others that do so beyond chance."""
    # chi-square of a bin: squared difference of its shares, over its expected variance
    held = (counts["toxic"] + counts["other"]) / max(toxic + other, 1)
    apart = (counts["toxic"] / max(toxic, 1) - counts["other"] / max(other, 1)) ** 2
    variance = held * (1 - held)
    beyond_chance = apart * toxic * other > TELLING * (toxic + other) * variance
    ranked = counts.assign(gain=apart / (variance + 1e-4), telling=beyond_chance)
    ranked = ranked.sort_values(["gain", "bin"], ascending=[False, True], ignore_index=True)
    return ranked[(ranked.index < own) | ranked["telling"]]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000, own_trust: int = 1_000
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    The regression trusts the ``own_trust`` most telling bins each by itself, and the others
    whose counts differ between the classes beyond chance all alike. Bins in fewer than three
    documents have no weight. Ties are broken by bin number, so refits agree.
    """
    sample = labelled_sample(docs, labels, label, max_rows).repartition(8).cache()
    sizes = {int(r["_label"]): r["count"] for r in sample.groupBy("_label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = _document_counts(sample).where(F.col("toxic") + F.col("other") >= 3).toArrow().to_pandas()
    best = _telling_bins(counts, toxic, other, own_trust)
    ratios = np.log((best["toxic"] + 1) / (toxic + 2)) - np.log((best["other"] + 1) / (other + 2))
    ratios = np.concatenate([[0.0], ratios.to_numpy("float64")])
    feature = np.zeros(1 << BIN_BITS, np.int32)
    feature[best["bin"].to_numpy("int64")] = np.arange(1, len(best) + 1)
    blank = ToxicityModel(0.0, feature, ratios)

    @F.pandas_udf("own array<int>, rest double")
    def present(texts: pd.Series) -> pd.DataFrame:
        found = [blank.present(t) for t in texts]
        own = pd.Series([f[f <= own_trust] for f in found], dtype=object)
        return pd.DataFrame({"own": own, "rest": [ratios[f[f > own_trust]].sum() for f in found]})

    read = sample.select(present("text").alias("x"), "_label", F.xxhash64("text").alias("h")).select("x.*", "_label", "h")
    rows = read.toPandas().sort_values("h", kind="stable")
    sample.unpersist()
    rest = rows["rest"].to_numpy("float64")
    spread = float(np.sqrt((rest**2).mean())) if rest.any() else 1.0
    own = [np.asarray(x, np.int64) for x in rows["own"]]
    bias, trust = _fit_logistic(own, rest / spread, rows["_label"].to_numpy("float64"), ratios[: own_trust + 1])
    shared = np.full(max(len(ratios) - own_trust - 1, 0), trust[-1] / spread)
    return ToxicityModel(bias, feature, ratios * np.concatenate([trust[:-1], shared]))


def with_toxicity_score(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, from 0 to 1.

    Null and empty texts hold no n-grams and get the base rate. A column named like the
    score is replaced; other columns, repeated rows and empty tables pass through.
    """

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return docs.withColumn(score, scores("text"))
