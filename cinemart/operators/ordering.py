"""Ordered limits and seeded random picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sort with explicit null placement; with ``k``, keep the first k rows.

    With a limit Spark plans a per-partition top-k and merges k rows per
    task, so nothing but k rows ever reaches one task.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def random_k(df: DataFrame, k: int, key: str, seed: str | int | None = None) -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows, each equally likely.

    Rows are ordered by a hash of the seed and the row key, so the same seed
    picks the same rows however the data is partitioned.
    """
    if seed is None:
        import time

        seed = time.time_ns()
    score = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return df.withColumn("_score", score).orderBy("_score", key).limit(k).drop("_score")


def require_positive(value: int, name: str = "limit") -> int:
    if value is None or int(value) <= 0:
        raise ValueError(f"{name} must be positive")
    return int(value)


def require_year(value: int | None, name: str = "year") -> int | None:
    if value is not None and not 1870 <= int(value) <= 2100:
        raise ValueError(f"{name} must lie in 1870-2100")
    return value
