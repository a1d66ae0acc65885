"""Document quality rules with verdicts shared between documents of one host.

Each document is measured and checked on its own. The failures are then counted
per host, and a host's failure rate is shrunk towards the rate of the corpus with
a beta prior fitted to all hosts: a host with few documents says little, a large
host speaks for itself. Documents of a host that fails nearly always are rejected
with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinemart.llm.text import find_words
from cinemart.session import ensure_checkpoint_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_find_symbols = re.compile(r"[#*$%&|<>]").findall


def repeated_words(words: list[str]) -> int:
    """Words that stand in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if find_words(line)]
    return len(lines) - len(set(lines))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = find_words(text)
    return len(words), sum(map(len, words)), len(_find_symbols(text)), duplicate_lines(text), repeated_words(words)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate under the fitted beta prior.

    The prior's mean is the corpus rate. Its weight in documents follows from how much
    hosts differ beyond chance (an analysis-of-variance estimate of their correlation):
    hosts that all fail alike get a heavy prior, hosts that differ get a light one.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    hosts = (
        measured.where("_host IS NOT NULL")
        .groupBy("_host")
        .agg(F.count(F.lit(1)).alias("_docs"), F.sum(F.col("base_failed").cast("long")).alias("_failed"))
        .checkpoint()
    )
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("_docs").alias("docs"),
        F.sum("_failed").alias("failed"),
        F.sum(F.col("_docs").cast("double") * F.col("_docs")).alias("squares"),
        F.sum(F.col("_failed").cast("double") * F.col("_failed") / F.col("_docs")).alias("within"),
    ).first()
    mean, weight = beta_prior(total.hosts, total.docs or 0, total.failed or 0, total.squares or 0.0, total.within or 0.0)
    return hosts.withColumn("host_failure_rate", (F.col("_failed") + mean * weight) / (F.col("_docs") + weight))


def beta_prior(hosts: int, docs: int, failed: int, squares: float, within: float) -> tuple[float, float]:
    """Mean and weight of the prior; ``squares`` sums docs² and ``within`` sums failed²/docs over hosts."""
    heaviest = 1e6
    if not docs:
        return 0.0, heaviest
    mean = failed / docs
    if hosts < 2 or docs <= hosts:
        return mean, heaviest
    between = (within - docs * mean * mean) / (hosts - 1)
    inside = (failed - within) / (docs - hosts)
    size = (docs - squares / docs) / (hosts - 1)
    spread = between + (size - 1) * inside
    alike = (between - inside) / spread if spread > 0 else 0.0
    return mean, heaviest if alike <= 1 / heaviest else max(1.0, 1 / alike - 1)


def with_quality_verdict(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_failure_rate: float = 0.8,
) -> DataFrame:
    """Add the measures of each text, ``base_failed``, ``host_failure_rate`` and ``kept``.

    A text fails by itself with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. A document is kept if it passes
    and its host's shrunk failure rate is at most ``max_host_failure_rate``.
    Null and empty texts have no words and fail. Documents without a host are judged
    alone. Repeated rows count and stay; columns of the same names are replaced; an
    empty table gives an empty one.
    """
    plain = docs.drop(*MEASURES, "base_failed", "host_failure_rate", "kept")
    measured = plain.withColumn("_m", _measures("text")).select(
        *(plain[c] for c in plain.columns), F.col(host).alias("_host"), "_m.*"
    )
    measured = measured.withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    # The stored rates make both sides of the join plain shuffles, which adaptive
    # execution can split where one host has a large part of the documents.
    rates = host_failure_rates(measured).select("_host", "host_failure_rate")
    judged = measured.join(rates, "_host", "left").drop("_host")
    bad_host = F.coalesce(F.col("host_failure_rate") > max_host_failure_rate, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~bad_host)
