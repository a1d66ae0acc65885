"""Byte-level BPE encoding and decoding under a file of merge ranks.

A text is split by the vocabulary's pattern. A piece that is a vocabulary entry is found
at once through a minimal perfect hash: one array slot per entry and no probing. Other
pieces are merged from single bytes: a heap hands out the adjacent pair of lowest rank,
and links between the remaining parts make each merge cheap, however long the piece is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

#: How texts are split before merging: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


_space_runs = re.compile(r"\s\s").search
_single_spaces = re.compile(r"(?<=\S) (?=\S)").split


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in n slots (hash, displace and compare).

    Keys fall into small groups. The largest groups first each get the displacement that
    sends all their keys to free slots; groups of one key take the slots left over, noted
    as negative numbers.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.groups = max(1, self.size // 2)
        self.shifts = [0] * self.groups
        self.keys: list[bytes | None] = [None] * self.size
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.groups)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            members[h % self.groups].append((h, key))
        order = sorted((g for g in range(self.groups) if members[g]), key=lambda g: -len(members[g]))
        free = None
        for group in order:
            if len(members[group]) == 1:
                free = free or iter([s for s, key in enumerate(self.keys) if key is None])
                slot = next(free)
                self.shifts[group], self.keys[slot] = -1 - slot, members[group][0][1]
                continue
            shift = 0
            while True:
                slots = [self._slot(h, shift) for h, _ in members[group]]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                shift += 1
            self.shifts[group] = shift
            for slot, (_, key) in zip(slots, members[group]):
                self.keys[slot] = key

    def _slot(self, h: int, shift: int) -> int:
        if shift < 0:
            return -1 - shift
        # The product makes the distance of two keys depend on the shift, whatever the size is.
        mixed = (h ^ shift * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 20) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 if it is not a key."""
        h = xxhash.xxh3_64_intdigest(key)
        slot = self._slot(h, self.shifts[h % self.groups])
        return slot if self.keys[slot] == key else -1


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    #: Pieces and words remembered per worker; either kind is forgotten as a whole when there are more.
    PIECES, WORDS = 400_000, 250_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.table = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.table.keys]
        # Both parts of every merge are tokens themselves, so a pair of ids tells its rank.
        self.pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.first = [ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a piece: always merge the leftmost adjacent pair of the lowest rank.

        A part is known by its first byte's position. ``after`` and ``before`` link the
        parts that are left, and ``rank`` is what each would merge to with the next. The heap
        holds ranks and positions as single numbers; an entry whose rank is no longer that of
        its position is out of date.
        """
        pair, first, single = self.pairs.get, self.first, self.single
        part = [single[b] for b in piece]
        n = len(part)
        rank = [first[a << 8 | b] for a, b in zip(piece, piece[1:])]
        heap = [r << 32 | i for i, r in enumerate(rank) if r >= 0]
        rank.append(-1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            merged = rank[i]
            if merged != entry >> 32:
                continue
            j = after[i]
            part[i], part[j], rank[j] = merged, -1, -1
            after[i] = k = after[j]
            new = -1
            if k < n:
                before[k] = i
                new = pair(merged << 32 | part[k], -1)
                if new >= 0:
                    heappush(heap, new << 32 | i)
            rank[i] = new
            h = before[i]
            if h >= 0:
                rank[h] = new = pair(part[h] << 32 | merged, -1)
                if new >= 0:
                    heappush(heap, new << 32 | h)
        return tuple([p for p in part if p >= 0])

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        slot = self.table.find(raw)
        return (self.ids[slot],) if slot >= 0 else self.merge(raw)

    def encode_word(self, word: str) -> tuple[int, ...]:
        found, pieces = (), self.pieces
        core = word.rstrip(".,;:!?")
        if core[1:].isalpha() and (core[0] == " " or core[0].isalpha()):
            parts = (core, word[len(core) :]) if len(core) < len(word) else (core,)
        else:
            parts = self.split(word)
        for piece in parts:
            if piece not in pieces:
                pieces[piece] = self.encode_piece(piece)
            found += pieces[piece]
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text. Single spaces between words always begin a piece of the pattern,
        so the text can be cut there and each distinct word split and merged once."""
        words = _single_spaces(text) if _space_runs(text) else text.split(" ")
        words[1:] = map(" ".__add__, words[1:])
        known = self.words
        for word in set(words).difference(known):
            known[word] = self.encode_word(word) if len(word) < 1000 else tuple(self._encode_long(word))
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        if len(known) > self.WORDS:
            known.clear()
        if len(self.pieces) > self.PIECES:
            self.pieces.clear()
        return ids

    def _encode_long(self, word: str) -> list[int]:
        return list(chain.from_iterable(map(self.encode_piece, self.split(word))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(lines: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(lines), pattern)


def with_token_ids(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Add the token ids of each text as the array ``ids``.

    ``ranks`` is the content of the rank file. No special tokens are added, and their
    strings inside a text are ordinary text. With ``decoded`` the ids are also turned back,
    into the bytes ``decoded``. Null and empty texts have no tokens and no bytes. Columns of
    the same names are replaced; other columns, repeated rows and empty tables pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    result = StructType().add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())

    @F.pandas_udf(result)
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value, pattern)
        for batch in texts:
            ids = [codec.encode(text or "") for text in batch]
            back = [codec.decode(row) for row in ids] if decoded else [None] * len(ids)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(back, dtype=object)})

    plain = docs.drop("ids", *["decoded"] * decoded)
    coded = plain.withColumn("_coded", encode("text"))
    return coded.select(*(F.col(c) for c in plain.columns), "_coded.ids", *["_coded.decoded"] * decoded)
