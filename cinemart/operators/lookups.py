"""Left lookups against dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_FIELDS = [("average_rating", T.DoubleType()), ("num_votes", T.IntegerType())]


def with_optional_ratings(df: DataFrame, ratings: DataFrame | None, key: str = "tconst",
                          names: Sequence[str] = ("average_rating", "num_votes")) -> DataFrame:
    """Attach rating and votes by title id; without a ratings table both are typed nulls."""
    if ratings is None:
        for (_, dtype), alias in zip(RATING_FIELDS, names):
            df = df.withColumn(alias, F.lit(None).cast(dtype))
        return df
    r = ratings.select(F.col("tconst").alias("_rk"), F.col("average_rating").alias(names[0]),
                       F.col("num_votes").alias(names[1]))
    return df.join(r, df[key] == r["_rk"], "left").drop("_rk")


def lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Left equi-join that adds ``columns`` (dimension column -> new name)."""
    d = dim.select(F.col(dim_key).alias("_dk"), *[F.col(c).alias(a) for c, a in columns.items()])
    return df.join(d, df[left_key] == d["_dk"], "left").drop("_dk")
