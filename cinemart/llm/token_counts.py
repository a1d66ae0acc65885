"""Token counts under a sentencepiece vocabulary, with a shortcut for whole tokens.

In these vocabularies white space only ever begins a piece, so no merge crosses from a
word into the space that follows it, and a text splits into runs of spaces each with the
word after it. Which vocabulary pieces encode as exactly themselves is proved once, by
encoding each of them alone. Runs that are such a piece count as one token by a lookup;
only the others are merged by the library, each distinct one once while it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_SPACE = "▁"  # how pieces write a space
_runs = re.compile(r" +[^ ]*").findall


class TokenCounter:
    """Counts tokens exactly as the model's own encoder does."""

    #: Merged runs remembered per worker; they are forgotten together when there are more.
    REMEMBERED = 500_000

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        probe = " a  \ufb01 b "
        self.splits = (
            not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
            and "".join(self.processor.encode(probe, out_type=str)) == f" {probe}".replace(" ", _SPACE)
        )
        starts = [p.replace(_SPACE, " ") for p in pieces if p.startswith(_SPACE)]
        # A piece stands alone if it adds one token after a word that is one itself.
        alone = zip(starts, self._lengths([f"a{p}" for p in starts]))
        self.whole = {p: 1 for p, n in alone if n == 2 and self._lengths(["a"]) == [1]}
        self.seen = dict(self.whole)
        self.starts_run = np.array([piece.startswith(_SPACE) for piece in pieces])

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]

    def _merge(self, runs: list[str]) -> None:
        """Remember the token counts of new runs.

        Runs with one leading space are merged as one string: each token that starts with
        a space then starts a run. Other runs are merged one by one.
        """
        plain = [run for run in runs if run[1:2] != " "]
        other = [run for run in runs if run[1:2] == " "]
        if plain:
            # the encoder itself puts one space before every text
            ids = self.processor.encode("".join(plain)[1:], num_threads=1)
            starts = np.append(np.flatnonzero(self.starts_run[ids]), len(ids))
            self.seen.update(zip(plain, np.diff(starts).tolist(), strict=True))
        self.seen.update(zip(other, self._lengths([run[1:] for run in other])))

    def count(self, texts: list[str]) -> list[int]:
        if not self.splits:  # a vocabulary with pieces across words, or one that rewrites spaces
            return self._lengths(texts)
        counts = []
        for text in texts:
            runs = _runs(" " + text.replace(_SPACE, " ")) if text else []
            if new := list(set(runs).difference(self.seen)):
                self._merge(new)
            counts.append(sum(map(self.seen.__getitem__, runs)))
            if len(self.seen) > self.REMEMBERED:
                self.seen = dict(self.whole)
        return counts


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def with_token_counts(docs: DataFrame, model: bytes, max_tokens: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to each text.

    ``model`` is the content of a sentencepiece model file. Tokens are counted without
    begin and end marks. Null texts count as empty: 0 bytes, 0 tokens. Columns of the same
    names are replaced; other columns, repeated rows and empty tables pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for batch in texts:
            yield pd.Series(counter.count(batch.fillna("").tolist()), dtype="int64")

    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_tokens", counts("text"))
        .withColumn("over_limit", F.col("n_tokens") > max_tokens)
    )
