"""Passages that repeat across a corpus, removed everywhere but where they stand first.

The unit is a window of 20 words. A word goes if a window that holds it also starts earlier:
in a document with a smaller id, or further up in the same one.

Most windows are never compared one by one. The corpus is seen as a De Bruijn graph: groups of
``NODE`` words are its edges, and windows are paths along them. Of each window one group is
picked by its hash, so equal windows pick equal groups, and neighbouring windows mostly share
one. Where a picked group has the same words around it in every document, no path branches
there: all windows that picked it repeat together, and one join against the first document that
holds the group settles them. Only where paths branch are windows compared themselves.

Every document's text moves once, to meet what was found out about its groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.llm.hashing import lowest_positions, span_hashes, word_hashes
from cinemart.llm.text import find_words
from cinemart.session import new_work_dir

#: Words of a window, and of the groups that stand for windows.
WINDOW, NODE = 20, 8

_LAST_ID = (1 << 63) - 1


class Paths:
    """The windows of one text and the groups they pick."""

    def __init__(self, text: str | None):
        self.words = word_hashes(text, fold_case=False)
        self.n = len(self.words)

    def hashes(self, length: int) -> np.ndarray:
        """A hash of every ``length`` neighbouring words; none where the text is shorter than a window."""
        starts = np.arange(self.n - length + 1 if self.n >= WINDOW else 0)
        return span_hashes(self.words, starts, starts + length).view(np.int64)

    @cached_property
    def groups(self) -> np.ndarray:
        return self.hashes(NODE)

    @cached_property
    def picked(self) -> np.ndarray:
        """For each window, where the group that it picks starts."""
        return lowest_positions(self.groups, WINDOW - NODE + 1)

    def picks_any_of(self, groups: np.ndarray) -> np.ndarray:
        """Whether each window picks one of these groups."""
        return np.isin(self.groups, groups)[self.picked]

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The picked groups, each once, with a hash of all words that windows which pick them
        may hold and of the group's place among these."""
        at = self.picked[np.flatnonzero(np.diff(self.picked, prepend=-1))]
        left, right = np.maximum(at - (WINDOW - NODE), 0), np.minimum(at + WINDOW, self.n)
        around = span_hashes(self.words, left, right) + (at - left).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return self.groups[at], around.view(np.int64)


def _rows(ids: pd.Series, **columns: Sequence[np.ndarray]) -> pd.DataFrame:
    """One table of the values of several documents, each with its document's id."""
    sizes = [len(part) for part in next(iter(columns.values()))]
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in columns.items()} | {"_id": np.repeat(ids, sizes)})


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, around, _id`` for every group that a window picks."""
    for batch in batches:
        groups, around = zip(*(Paths(text).nodes() for text in batch["text"]))
        yield _rows(batch["_id"], node=groups, around=around)


def _open_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``window, _id`` for every window whose group has branching paths."""
    for batch in batches:
        texts = ((Paths(text), branching) for text, branching in zip(batch["text"], batch["_branching"]))
        yield _rows(batch["_id"], window=[t.hashes(WINDOW)[t.picks_any_of(branching)] for t, branching in texts])


def _without_repeats(text: str | None, repeated, branching, first) -> tuple[int, int, str]:
    """Words of a text, how many go, and those left.

    ``repeated`` lists groups that an earlier document holds with the same words around them,
    ``branching`` groups whose windows are judged one by one, and ``first`` those of these
    windows that no earlier document holds.
    """
    words, paths = find_words(text or ""), Paths(text)
    windows = paths.hashes(WINDOW)
    again, in_order = np.zeros(len(windows), bool), np.sort(windows)
    if (in_order[1:] == in_order[:-1]).any():
        again[:] = True
        again[np.unique(windows, return_index=True)[1]] = False
    if repeated is not None and len(repeated):
        again |= paths.picks_any_of(repeated)
    if branching is not None and len(branching):
        again |= paths.picks_any_of(branching) & np.isin(windows, [] if first is None else first, invert=True)
    if not again.any():
        return len(words), 0, " ".join(words)
    bounds = np.zeros(len(words) + 1, np.int64)
    bounds[: len(again)] += again
    bounds[WINDOW : WINDOW + len(again)] -= again
    left = np.flatnonzero(np.cumsum(bounds[:-1]) == 0)
    return len(words), len(words) - len(left), " ".join([words[i] for i in left])


def with_repeats_removed(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by single spaces).

    Windows are judged on the texts as given, not on what is left of them. Null, empty and short
    texts have no windows and lose nothing. Null ids count as one id after all others. Rows that
    share an id never remove each other's words. Columns of the same names are replaced; other
    columns and empty tables pass through.
    """
    spark = docs.sparkSession
    given = docs.drop("n_words", "n_removed", "kept")
    keyed = given.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)))

    # Tables, so that texts are hashed once and the join can split the documents of a frequent group.
    work = new_work_dir(spark, "passages")
    keyed.select("_id", "text").mapInPandas(_nodes, "node long, around long, _id long").write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    of_node = nodes.groupBy("node").agg(
        F.min("_id").alias("_first"), F.max("_id").alias("_last"), (F.min("around") != F.max("around")).alias("_branches")
    )
    of_node.where("_first < _last").drop("_last").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")
    met = nodes.select("node", "_id").join(shared, "node").where("_branches or _first < _id")
    found = met.groupBy("_id").agg(
        F.collect_set(F.when(~F.col("_branches"), F.col("node"))).alias("_repeated"),
        F.collect_set(F.when(F.col("_branches"), F.col("node"))).alias("_branching"),
    )
    informed = keyed.join(found, "_id", "left")

    # Of each window only the first document hears: any other that holds it repeats it.
    windows = informed.where(F.size("_branching") > 0).mapInPandas(_open_windows, "window long, _id long")
    first = windows.groupBy("window").agg(F.min("_id").alias("_id")).groupBy("_id").agg(
        F.collect_list("window").alias("_first")
    )

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(text: pd.Series, repeated: pd.Series, branching: pd.Series, first: pd.Series) -> pd.DataFrame:
        rows = map(_without_repeats, text, repeated, branching, first)
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    done = informed.join(first, "_id", "left").withColumn("_done", remove("text", "_repeated", "_branching", "_first"))
    return done.select(*(F.col(c) for c in given.columns), "_done.*")
