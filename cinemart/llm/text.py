"""Small text and sampling helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall

_LOWER_ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return text.translate(_LOWER_ASCII) if not text.isascii() else text.lower()


def word_count(text: Column) -> Column:
    """Number of words of a text column; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that no model may learn from: one fold in ``folds`` by id checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are the first in the order of a hash of their id, so the sample is
    even and the same on every run. Only this bounded list of ids is broadcast.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    picked = (
        usable.groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "_label")


def on_own_columns(docs: DataFrame, operator, needed: tuple[str, ...] = ("doc_id", "text", "source")) -> DataFrame:
    """Apply an operator that adds columns or drops rows; return the columns of ``docs`` alone.

    Columns the operator doesn't need are renamed meanwhile, so none clashes with what it adds.
    """
    aside = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in needed}
    done = operator(docs.withColumnsRenamed(aside))
    return done.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))
