"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Two bigram models are counted over the corpus, one on the documents of a target set and one
on all documents. They share one vocabulary, all words of the corpus. A document's score is
the mean over its words of the target model's loss less the background model's: low for
texts like the target's.

Every word and word pair has its own count, so the counts grow with the corpus and are never
held in one place. Documents are dealt into chunks and the range of keys into as many shares.
A chunk sends each share its distinct keys with their counts, once however often they occur;
the share adds up what all chunks sent and answers with the sums for the keys asked about.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from cinemart.llm.hashing import mix, word_hashes

#: Bytes of text in a chunk, about 1.2 million words.
CHUNK_BYTES = 8 << 20
_ASKED = pa.schema([("chunk", pa.int64()), ("share", pa.int64()), *((c, pa.binary()) for c in ("keys", "every", "target"))])


def _keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word, and of each word with the one before it (after the first); only those of pairs are odd."""
    words = word_hashes(text)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    return words & ~np.uint64(1), pairs | np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as all their lowest bytes, then all the next: mostly zeros, which compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


@dataclass
class BigramModel:
    """Losses from the counts of words and pairs; a pair's probability leans on the word's own."""

    total: int
    vocabulary: int
    lean: float = 2.0

    def losses(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Negative log probability of each word, given the counts of all words and pairs; the first without context."""
        single = (words + 0.5) / (self.total + 0.5 * self.vocabulary)
        follows = (pairs + self.lean * single[1:]) / (words[:-1] + self.lean)
        return -np.log(np.concatenate([single[:1], follows]))


def _chunk_keys(texts: pa.ChunkedArray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words per text, the distinct keys in order, and for each text's words and then pairs their places among them."""
    found = [_keys(text.as_py()) for text in texts]
    every = np.concatenate([part for both in found for part in both])
    distinct, places = np.unique(every, return_inverse=True)
    return [len(words) for words, _ in found], distinct, places


def _asked(shares: int):
    """For a chunk of documents: what it sends to each share of the keys."""
    bounds = np.array([(k << 64) // shares for k in range(1, shares)], np.uint64)

    def ask(docs: pa.Table, target_ids: pa.Table) -> pa.Table:
        if not len(docs):
            return _ASKED.empty_table()
        sizes, keys, places = _chunk_keys(docs["text"])
        in_target = pc.is_in(docs["doc_id"], target_ids["doc_id"].combine_chunks()).to_numpy()
        chosen = np.repeat(in_target, [max(2 * n - 1, 0) for n in sizes])
        every, target = (np.bincount(p, minlength=len(keys)) for p in (places, places[chosen]))
        cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
        chunk = docs["_chunk"][0].as_py()
        rows = [
            # Steps between sorted keys are shorter than the keys. A share is asked even about nothing, for its totals.
            (chunk, k, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(every[a:b]), _packed(target[a:b]))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]
        return pa.table([list(column) for column in zip(*rows)], schema=_ASKED)

    return ask


def _answered(asked: pa.Table) -> pa.Table:
    """For a share of the keys: the sums over all chunks, for each chunk in the order of its keys."""
    sent = [np.cumsum(_unpacked(keys.as_py()), dtype=np.uint64) for keys in asked["keys"]]
    keys, places = np.unique(np.concatenate(sent), return_inverse=True)
    is_word = keys & np.uint64(1) == 0
    columns = {"chunk": asked["chunk"], "share": asked["share"], "vocabulary": [int(is_word.sum())] * len(sent)}
    ends = np.cumsum([len(part) for part in sent])[:-1]
    for name in ("every", "target"):
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, places, np.concatenate([_unpacked(part.as_py()) for part in asked[name]]).astype(np.int64))
        columns[name] = [_packed(part) for part in np.split(sums[places], ends)]
        columns[f"{name}_total"] = [int(sums[is_word].sum())] * len(sent)
    return pa.table(columns)


_SCORES = StructType().add("n_words", LongType()).add("target_loss", DoubleType()).add("background_loss", DoubleType())


def _scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a chunk with their losses, by the answers of all shares."""
    answers = answers.sort_by("share")
    sizes, keys, places = _chunk_keys(docs["text"])
    scores = {"n_words": pa.array(sizes, pa.int64())}
    for loss, name in (("target_loss", "target"), ("background_loss", "every")):
        model = BigramModel(sum(answers[f"{name}_total"].to_pylist()), sum(answers["vocabulary"].to_pylist()))
        counts = np.concatenate([_unpacked(part.as_py()) for part in answers[name]]).astype(np.float64)
        if len(counts) != len(keys):
            raise ValueError("The documents changed while they were scored; store them first.")
        means, at = [], 0
        for n in sizes:
            of_text = counts[places[at : at + max(2 * n - 1, 0)]]
            means.append(float(model.losses(of_text[:n], of_text[n:]).mean()) if n else 0.0)
            at += len(of_text)
        scores[loss] = pa.array(means, pa.float64())
    docs = docs.drop_columns(["_chunk"])
    return pa.table([*docs.columns, *scores.values()], names=[*docs.column_names, *scores])


def with_loss_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``n_words``, ``target_loss``, ``background_loss`` (nats per word) and their ``loss_difference``.

    The background model is counted on all of ``docs``, the target model on those whose
    ``doc_id`` is in ``target``. Null texts and texts without words have losses and a
    difference of 0. Columns of the same names are replaced; other columns, repeated rows,
    rows without an id and empty tables pass through.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    by_id = F.pmod(F.xxhash64("doc_id"), F.lit(chunks))
    by_text = F.pmod(F.xxhash64("text"), F.lit(chunks))
    plain = docs.drop(*_SCORES.names, "loss_difference")
    # Only ids go to the chunks of their documents, whose texts are moved once.
    placed = plain.withColumn("_chunk", F.when(F.col("doc_id").isNull(), by_text).otherwise(by_id)).groupBy("_chunk")
    ids = target.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).where("doc_id IS NOT NULL").distinct()
    target_ids = ids.withColumn("_chunk", by_id).groupBy("_chunk")

    asked = placed.cogroup(target_ids).applyInArrow(
        _asked(chunks), "chunk long, share long, keys binary, every binary, target binary"
    )
    answers = asked.groupBy("share").applyInArrow(
        _answered,
        "chunk long, share long, vocabulary long, every binary, every_total long, target binary, target_total long",
    )
    scored = placed.cogroup(answers.groupBy("chunk")).applyInArrow(_scored, StructType([*plain.schema, *_SCORES]))
    return scored.withColumn("loss_difference", F.col("target_loss") - F.col("background_loss"))
