"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.session import new_work_dir


#: Links that one task joins up by itself before tasks have to work together.
LINKS_PER_TASK = 100_000


def _joined_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one task replaced by links from each node to the smallest that it reaches."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"a": nodes, "b": [root(node) for node in nodes]}, dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is its smallest node.

    Each task first joins up a bounded number of links by itself, which settles small graphs.
    Then two steps alternate until nothing changes: each node hands its larger neighbours to
    the smallest node it knows, then its smaller ones. Both keep components whole and soon
    leave every node linked to its smallest alone. Neighbours are only ever reduced to their
    minimum, so a node with very many of them is never gathered in one place.
    """
    spark, work, written = links.sparkSession, new_work_dir(links.sparkSession, "components"), count()

    def stored(frame: DataFrame) -> DataFrame:
        """Cut the plan: read back from a table, which unlike a checkpoint carries over no
        conditions on its columns, as these would pile up from turn to turn."""
        path = f"{work}/{next(written)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    def pointed(frame: DataFrame) -> DataFrame:
        """Links from the larger to the smaller node, each once."""
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30))).first())

    links = stored(links.select("a", "b"))
    tasks = -(-links.count() // LINKS_PER_TASK) or 1
    links = stored(links.coalesce(tasks).mapInPandas(_joined_up, "a long, b long"))
    if tasks == 1:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = stored(pointed(links))
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        # The stored minima leave both sides of the join plain shuffles that can be split.
        larger = both.join(stored(smallest), "a").where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        large = stored(pointed(larger))
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("_low")))
        smaller = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        links = stored(pointed(smaller.union(lowest.select("a", "_low"))))
        before, now = now, state(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
