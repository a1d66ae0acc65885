"""Generic operators on tiny tables."""

from pyspark.sql import functions as F
from cinemart.operators.keys import best_per_key, insert_if_absent
from cinemart.operators.ordering import random_k, top_k
from tests.conftest import rows


def people(spark):
    return spark.createDataFrame(
        [("a", "x,y", 1, True), ("a", "y", 2, False), ("b", None, 3, False), ("b", "", None, False),
         (None, "z", 5, True)], "grp string, tags string, n int, flag boolean")


def test_keys_ordering_and_sampling(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, 9), ("j", 3, None)], "key string, pos int, votes int")
    best = rows(best_per_key(df, ["key"], [F.col("votes").desc_nulls_last()]), ["key"])
    assert [(r["key"], r["pos"]) for r in best] == [("j", 3), ("k", 2)]
    fresh = spark.createDataFrame([("k", 7, 1), ("m", 8, 1)], "key string, pos int, votes int")
    merged = rows(insert_if_absent(best_per_key(df, ["key"], [F.col("pos")]), fresh, ["key"]), ["key"])
    assert [(r["key"], r["pos"]) for r in merged] == [("j", 3), ("k", 1), ("m", 8)]
    assert [r["pos"] for r in rows(top_k(df, [F.col("votes").desc_nulls_last()], 2))] == [2, 1]
    pick = rows(random_k(df, 2, "pos", seed=3), ["pos"])
    assert len(pick) == 2 and pick == rows(random_k(df.repartition(3), 2, "pos", seed=3), ["pos"])
    assert len(rows(random_k(df, 10, "pos", seed=3))) == 3
