"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A document's set holds its distinct runs of five words. The sketch splits the hash space
into buckets and keeps, for the smallest hash of each, the number of leading zeros and a
few bits after them. Runs of registers are the bands that bring documents together and whole
sketches estimate how alike they are. Likely pairs are then compared on the smallest hashes of
their sets, where they met, and those that link groups on the full sets.

Equal sets are one representative from the start, so thousands of copies cost no pairs.
A pair is taken up in the first band that it shares. The first turn looks at a few bands
and compares the likeliest pairs, few per document; further turns compare what is left, in
all bands, between groups that are still apart. Bands too large to be compared as a whole,
and those where likely pairs of long sets are left once a turn links nothing new, are settled
at the end by an exact search for the links that their turns missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from cinemart.llm.components import connected_components
from cinemart.llm.hashing import mix, word_hashes
from cinemart.session import ensure_checkpoint_dir

SHINGLE = 5
BUCKETS = 256
BAND = 7  # registers in a band
BANDS = BUCKETS // BAND
FIRST_BANDS = 9  # looked at in the first turn, which links most copies
_MANTISSA = 10
#: Chance that different smallest hashes leave equal registers, about 0.16 / 2**mantissa bits.
_COLLISION = 0.17 / (1 << _MANTISSA)
#: Documents of one band that are compared in one go.
GROUP = 1024
#: Documents that look for missed links in one go.
SEEKERS = 256
#: Smallest hashes of a set that go with its sketch; most sets have fewer and are there in full.
SAMPLE = 2048

_random = np.random.default_rng(21)
_PLACE = _random.integers(1 << 63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each bucket the order in which others lend it their register if it is empty.
_LENDERS = np.argsort(_random.random((BUCKETS, BUCKETS)), axis=1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word runs; of all its words if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    runs = sum(words[k : len(words) - width + k + 1] * _PLACE[k] for k in range(width))
    return np.unique(mix(runs + np.uint64(width)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a sorted set: leading zeros and the bits after them of each bucket's smallest hash."""
    shift = np.uint64(BUCKETS.bit_length() - 1)
    buckets = np.arange(BUCKETS, dtype=np.uint64)
    first = np.minimum(np.searchsorted(hashes, buckets << (np.uint64(64) - shift)), len(hashes) - 1)
    smallest = hashes[first]
    filled = smallest >> (np.uint64(64) - shift) == buckets
    fraction, exponent = np.frexp((smallest << shift).astype(np.float64) + 1.0)
    registers = ((64 - exponent) << _MANTISSA) + ((fraction - 0.5) * (2 << _MANTISSA)).astype(np.int64)
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _LENDERS[empty]
        registers[empty] = registers[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return registers.astype(np.uint16)


def estimates(registers: np.ndarray) -> np.ndarray:
    """Estimated likeness of all sketches to each other, less the share of chance collisions."""
    if len(registers) <= 32:
        equal = (registers[:, None] == registers).sum(2)
    else:
        equal = np.zeros((len(registers), len(registers)), np.int16)
        for column in registers.T:
            equal += column[:, None] == column
    return (equal / BUCKETS - _COLLISION) / (1 - _COLLISION)


def _met_before(registers: np.ndarray, whole: np.ndarray, band: int) -> np.ndarray | None:
    """Which pairs share one of the bands before ``band`` that are compared as a whole; None if all do.

    ``whole`` has a bit for each band of a document that is compared in one go.
    """
    multipliers = _LENDERS[0, :BAND].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    keys = (mix(registers[:, : band * BAND].reshape(len(registers), band, BAND).astype(np.uint64) + np.uint64(1)) * multipliers).sum(2)
    in_parts = (whole[:, None] >> np.arange(band)) & 1 == 0
    keys[in_parts] = np.arange(np.count_nonzero(in_parts), dtype=np.uint64)  # equal to no other
    if (keys == keys[0]).all(0).any():
        return None
    met = np.zeros((len(keys), len(keys)), bool)
    for column in keys.T:
        met |= column[:, None] == column
    return met


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share; on the diagonal their sizes."""
    sizes = [len(s) for s in sets]
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held[element] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[several], (np.cumsum(held > 1) - 1)[element[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        common += block @ block.T
    np.fill_diagonal(common, sizes)
    return common.astype(np.int64)


def sampled_likeness(samples: list[np.ndarray], sizes: np.ndarray, least: float) -> np.ndarray:
    """Likeness of all sets to each other by their smallest hashes; 0 where it is below ``least``.

    Sets that are there in full are compared exactly. A pair with a longer one is compared
    over the hashes that every sample reaches, with four standard errors to spare.
    """

    def shares(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        common = overlaps(sets)
        union = np.maximum(common.diagonal()[:, None] + common.diagonal() - common, 1)
        return common / union, union

    alike, _ = shares(samples)
    enough = alike >= least - 1e-9
    cut = sizes > SAMPLE
    if cut.any():
        reach = min(sample[-1] for sample, c in zip(samples, cut) if c)
        rough, union = shares([sample[: np.searchsorted(sample, reach, "right")] for sample in samples])
        either = cut[:, None] | cut
        alike[either] = rough[either]
        enough[either] = (rough >= least - 4 * np.sqrt(least * (1 - least) / union))[either]
    return np.where(enough, np.maximum(alike, 1e-6), 0)


def _likely_pairs(
    registers: np.ndarray, samples: list, sizes: np.ndarray, parts: np.ndarray, met: np.ndarray, least: float, forests: int
) -> tuple[list, int]:
    """Pairs that link what could be linked, likeliest first, and how many others are left.

    Each turn takes a spanning forest of greatest likeness and removes its pairs, so every
    way to part the documents is bridged by up to ``forests`` pairs. Pairs that ``met`` in
    another band are left to it; a single forest counts on the likely ones being linked there.
    Where all sets are there in full, the pairs are sure links: one forest is enough and
    nothing is left.
    """
    alike = estimates(registers)
    small = np.minimum(sizes[:, None], sizes)
    # four standard errors: of the registers, and of the few hashes that fill them in small sets
    alike[alike < least - 4 * np.sqrt(least * (1 - least) * (1 / BUCKETS + 1 / small))] = 0
    alike[(parts[:, None] == parts) | (small < (least - 0.001) * np.maximum(sizes[:, None], sizes))] = 0
    if not (alike[~met] > 0).any():
        return [], 0
    likely = np.flatnonzero((alike > 0).any(0))
    among = np.ix_(likely, likely)
    alike[among] = np.where(alike[among] > 0, sampled_likeness([samples[i] for i in likely], sizes[likely], least), 0)
    sure = sizes[likely].max() <= SAMPLE
    forests = 1 if sure else forests
    alike[met & (alike > 0)] = 2 if forests == 1 else 0
    chosen = []
    for _ in range(forests):
        if not ((alike > 0) & (alike < 2)).any():
            return chosen, 0
        best, near = np.zeros(len(alike)), np.zeros(len(alike), np.int64)
        outside = np.ones(len(alike), bool)
        taken = []
        for _ in range(len(alike)):
            i = int(np.where(outside, best, -1.0).argmax())
            if 0 < best[i] < 2:
                taken.append((int(near[i]), i))
            outside[i] = False
            closer = outside & (alike[i] > best)
            best[closer], near[closer] = alike[i][closer], i
        for i, j in taken:
            alike[i, j] = alike[j, i] = 0
        chosen += taken
    return chosen, 0 if sure else int(np.count_nonzero((alike > 0) & (alike < 2)) // 2)


def _pairs_of_groups(least: float, forests: int):
    """For tasks that hold whole groups, sorted by group: candidate pairs, and a row for each group with pairs left."""

    def of_group(g: pd.DataFrame) -> tuple[list, int]:
        pairs, left = [], 0
        # A band dealt in parts leaves to the others every pair that meets in any of them.
        in_parts = g["n"].iloc[0] > GROUP
        before = BANDS if in_parts else int(g["at"].iloc[0])
        for at in range(0, max(len(g) - GROUP // 2, 1), GROUP // 2):
            rows = g.iloc[at : at + GROUP]
            if len(rows) < 2:
                continue
            registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(rows), BUCKETS)
            met = _met_before(registers, rows["whole"].to_numpy(), before)
            if met is None:
                continue
            ids = rows["doc_id"].to_numpy()
            samples = [np.frombuffer(sample, np.uint32) for sample in rows["sample"]]
            found, rest = _likely_pairs(
                registers, samples, rows["n_shingles"].to_numpy(), rows["part"].to_numpy(), met, least, forests
            )
            pairs += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in found]
            left += rest + in_parts * len(found)  # other parts may hold more
        return pairs, left

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch])
            last = rows["group"].iloc[-1]
            whole, waiting = rows[rows["group"] != last], rows[rows["group"] == last]
            yield from emit(whole)
        if waiting is not None:
            yield from emit(waiting)

    def emit(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found, open_bands = set(), []
        for _, g in rows.groupby("group", sort=False):
            pairs, left = of_group(g)
            found.update(pairs)
            if left:
                open_bands.append((None, None, g["band"].iloc[0]))
        out = [(a, b, None) for a, b in found] + open_bands
        frame = pd.DataFrame(out, columns=["a", "b", "band"], dtype="object")
        yield frame.astype("Int64")

    return run


_DESCRIPTION = StructType().add("n_shingles", LongType()).add("set_id", BinaryType()).add("registers", BinaryType())


@F.pandas_udf(_DESCRIPTION)
def _described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            hashes = shingle_set(text)
            whole = xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            rows.append((len(hashes), whole, sketch(hashes).tobytes() if len(hashes) else None))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers"])


@F.pandas_udf(ArrayType(LongType()))
def _full_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text).view(np.int64) for text in texts], dtype=object)


@F.pandas_udf(BinaryType())
def _sample(texts: pd.Series) -> pd.Series:
    return pd.Series([(shingle_set(text)[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for text in texts], dtype=object)


def _shared_bands(sketches: DataFrame) -> DataFrame:
    """``at, band, n, doc_id`` for every band that ``n`` > 1 documents share; ``at`` is its position."""
    size = 2 * BAND  # bytes
    keys = F.array(*(F.xxhash64(F.substring("registers", size * j + 1, size), F.lit(j)) for j in range(BANDS)))
    bands = sketches.select("doc_id", F.posexplode(keys).alias("at", "band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return bands.join(shared.checkpoint(), "band").select("at", "band", "n", "doc_id").checkpoint()


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the bands that still bring different components together, with their ``part``."""
    parts = components.select(F.col("node").alias("doc_id"), "component")
    placed = members.join(parts, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    placed = placed.drop("component").checkpoint()
    several = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return placed.join(several.select("band").checkpoint(), "band", "left_semi")


def _grouped(members: DataFrame, turn: int) -> DataFrame:
    """Give each member a group of bounded size: its band or, where many share it, parts of the band.

    Documents of a large band are dealt twice: by chance, which links a dense group, and by
    a hash of registers outside the band, which brings those together that are most alike.
    """
    parts = F.ceil(F.col("n") / (GROUP // 2))
    by_chance = F.xxhash64("band", F.pmod(F.xxhash64("doc_id", "band", F.lit(turn)), parts))
    offset = F.pmod(F.col("band") + turn, F.lit(BANDS)).cast("int") * 2 * BAND + 1
    alike = F.xxhash64("band", F.substring(F.col("registers"), offset, F.lit(2 * BAND)), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / (16 * GROUP))))
    groups = F.when(F.col("n") <= GROUP, F.array("band")).otherwise(F.array(by_chance, alike))
    return members.withColumn("group", F.explode(groups))


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` percent or more of their union."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", _full_set("text").alias("set"))
    sets = sets.checkpoint()
    first = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "set": "set_a"}), "a")
    both = first.join(sets.withColumnsRenamed({"doc_id": "b", "set": "set_b"}), "b")
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    counted = both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return counted.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _links_within(percent: int):
    """For some documents and those to compare them with: a link from each to every other part that it is linked to."""

    def links(seekers: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = {}
        if len(seekers) and len(others):
            sizes = np.array([len(held) for held in seekers["set"]])
            elements = np.concatenate(seekers["set"].to_list())
            order = np.argsort(elements)
            elements, owners = elements[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            ids, parts = seekers["doc_id"].to_numpy(), seekers["part"].to_numpy()
            for other, part, held in zip(others["doc_id"], others["part"], others["set"]):
                low, high = np.searchsorted(elements, held), np.searchsorted(elements, held, "right")
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owners[at], minlength=len(sizes))
                linked = (100 * common >= percent * (sizes + len(held) - common)) & (parts != part)
                for i in np.flatnonzero(linked):
                    found.setdefault((ids[i], part), other)
        rows = [(min(a, b), max(a, b)) for (a, _), b in found.items()]
        return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")

    return links


def _missed_links(docs: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """Links between the different parts of bands, compared on full sets without leaving out any.

    Of two documents in different parts, one is outside the band's largest part and looks for
    the other. A set that is linked to its own lacks few of its shingles, so it holds at least
    one of any choice of one more than that; the rarest ones lead to the fewest documents.
    """
    counts = apart.groupBy("band", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = counts.groupBy("band").agg(F.max(F.struct("size", "part")).alias("largest"))
    outside = apart.join(largest, "band").where("part != largest.part").select("doc_id").distinct().checkpoint()
    parts = apart.select("doc_id", "part").distinct()
    sets = docs.join(parts, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "part", _full_set("text").alias("set")).checkpoint()

    blocks = outside.count() // SEEKERS + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    seekers = sets.join(outside, "doc_id", "left_semi").select("*", block)
    held = sets.select("doc_id", F.explode("set").alias("shingle"))
    sought = seekers.select("doc_id", "block", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    ranked = sought.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")), "shingle")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("doc_id").orderBy("held", "shingle")))
    chosen = ranked.where(100 * (F.col("rank") - 1) <= (100 - percent) * F.col("size")).select("shingle", "block").distinct()
    met = held.join(chosen, "shingle").select("doc_id", "block").distinct().checkpoint()

    # Blocks that many documents are sent to are compared in slices of them.
    slices = met.groupBy("block").agg(F.floor(F.count(F.lit(1)) / (4 * GROUP)).alias("last")).checkpoint()
    others = met.join(slices, "block").join(sets, "doc_id")
    others = others.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("last") + 1))
    seekers = seekers.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    columns = [F.col(c).alias(c) for c in ("block", "slice", "doc_id", "part", "set")]  # both sides come from one table
    sides = [side.select(columns).groupBy("block", "slice") for side in (seekers, others)]
    return sides[0].cogroup(sides[1]).applyInPandas(_links_within(percent), "a long, b long")


def duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their shingle sets share at least ``percent`` percent of
    their union. ``component_id`` is the smallest id reachable over links, the document's
    own included, and ``kept`` marks the documents that carry it themselves.

    Null texts and texts without words have no shingles and are linked with nothing, nor is
    a row without an id, which is kept. Ids are taken to be unique; rows that repeat an id
    with equal text share one result. Other
    columns are left out. An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    described = texts.select("doc_id", _described("text").alias("_d")).select("doc_id", "_d.*").checkpoint()
    usable = described.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    firsts = usable.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).checkpoint()
    one_each = firsts.select(F.col("first_id").alias("doc_id"), "set_id")
    sketches = usable.join(one_each, ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id"]).drop("set_id").checkpoint()

    members = _shared_bands(sketches)
    in_one_go = F.when(F.col("n") <= GROUP, F.expr("shiftleft(1L, at)")).otherwise(0)
    sharing = members.groupBy("doc_id").agg(F.bit_or(in_one_go).alias("whole"))
    sketches = sketches.join(sharing, "doc_id").checkpoint()
    # Only these texts are needed from here on; kept apart, the others aren't moved again with every turn.
    texts = texts.join(sketches.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    sketches = sketches.join(texts.select("doc_id", _sample("text").alias("sample")), "doc_id").checkpoint()

    placed = members.where(F.col("at") < FIRST_BANDS).withColumn("part", F.col("doc_id"))
    unsettled = members.where(F.col("n") > GROUP)
    links = None
    turn, forests = 0, 1
    while True:
        found = (
            _grouped(placed.join(sketches, "doc_id"), turn)
            .repartition("group")
            .sortWithinPartitions("group", "registers")
            .select("group", "band", "at", "n", "doc_id", "n_shingles", "registers", "sample", "whole", "part")
            .mapInPandas(_pairs_of_groups(percent / 100, forests), "a long, b long, band long")
            .checkpoint()
        )
        pairs = found.where("a IS NOT NULL").select("a", "b").distinct()
        new = _confirmed(texts, pairs, percent).checkpoint()
        # Bands with pairs left are looked at again, once the new links have joined most of them.
        open_bands = found.where("band IS NOT NULL").select("band").distinct()
        again = members.join(open_bands.checkpoint(), "band", "left_semi")
        if turn and new.isEmpty():
            unsettled = unsettled.union(again.where(F.col("n") <= GROUP))
            break
        links = new if links is None else links.union(new)
        components = connected_components(links).checkpoint()
        members = again if turn else again.unionByName(members.where(F.col("at") >= FIRST_BANDS)).checkpoint()
        placed = _apart(members, components).checkpoint()
        if placed.isEmpty():
            break
        turn, forests = turn + 1, forests * 3

    apart = _apart(unsettled, components).checkpoint()
    if not apart.isEmpty():
        missed = _missed_links(texts, apart, percent).checkpoint()
        if not missed.isEmpty():
            components = connected_components(links.union(missed)).checkpoint()

    joined = firsts.join(components, F.col("first_id") == F.col("node"), "left")
    groups = joined.select("set_id", F.coalesce("component", "first_id").alias("_component")).checkpoint()
    results = described.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    results = results.select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))
    return results.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id; same columns.

    Rows without an id stay. Rows that repeat an id all stay or all go.
    """
    gone = duplicate_groups(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
