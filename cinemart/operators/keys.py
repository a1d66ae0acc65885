"""Keyed de-duplication, inserts and updates.

Both shuffle once on the key. ``row_number() == 1`` lets Spark place a
per-partition top-1 before the exchange, so repeated keys are thinned before
they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (``DISTINCT ON``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_in_file(df: DataFrame, keys: Sequence[str], position: str = "line_no") -> DataFrame:
    """One row per key: the one earliest in the file wins whole."""
    return best_per_key(df, keys, [F.col(position).asc()])


def insert_if_absent(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows win; only keys not yet stored are added. Never updates.

    ``incoming`` must already hold one row per key.
    """
    if existing is None:
        return incoming
    fresh = incoming.join(existing.select(*keys), on=list(keys), how="left_anti")
    return existing.unionByName(fresh)


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored ones of the same key whole; other stored rows stay.

    ``incoming`` must already hold one row per key.
    """
    return existing.join(incoming.select(*keys), on=list(keys), how="left_anti").unionByName(incoming)
