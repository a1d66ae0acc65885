"""Document fingerprints from closed syncmers, with DataFrame functions only.

A text is read as a sequence of tokens. Of all runs of ``K`` tokens, those are kept as
anchors whose smallest inner pair of tokens (by hash) is the first or the last pair of the
run. Whether a run is an anchor depends on its own tokens alone, so a passage keeps its
anchors wherever it stands, and every few tokens have one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens in an anchor; its inner substrings are pairs of tokens.
K = 5
#: Thai to Lao, kana and Chinese characters, written without spaces: each is a token.
_UNSPACED = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
_TOKEN = rf"[^\x20\x09-\x0D{_UNSPACED}]+|[{_UNSPACED}]"
_EDGE = "\n"


def _bind(value: Column, use) -> Column:
    """Compute ``value`` once per row and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """Anchors of a text in order, as 31-bit hashes; none for a null text or one without tokens.

    Marks before the first and after the last token give short texts anchors too.
    """
    edge = F.array_repeat(F.lit(_EDGE), K - 1)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))

    def pairs(t: Column) -> Column:
        return F.transform(F.slice(t, 1, F.size(t) - 1), lambda x, i: F.xxhash64(x, t[i + 1]))

    def pick(h: Column) -> Column:
        inner = K - 1  # pairs in a run
        def anchor(x: Column, i: Column) -> Column:
            last = h[i + inner - 1]
            middle = F.least(*(h[i + j] for j in range(1, inner - 1)))
            closed = (i <= F.size(h) - inner) & (F.least(x, last) <= middle)
            return F.when(closed, F.hash(x, h[i + 2], last).bitwiseAND(F.lit(0x7FFFFFFF)))
        return F.array_compact(F.transform(h, anchor))

    found = _bind(F.concat(edge, tokens, edge), lambda t: _bind(pairs(t), pick))
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)), found).otherwise(
        F.array().cast("array<int>")
    )


def fingerprint(anchor_list: Column) -> Column:
    """The anchors as one string: equal texts have equal strings."""
    return F.array_join(F.transform(anchor_list, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, from 0 to 1.

    Counted twice, and the larger share taken: anchors found anywhere in the other text,
    and anchors found at the same place, which also tells how often a phrase is repeated.
    Two texts without anchors are alike, one without any is unlike all others.
    """

    def share(x: Column, y: Column) -> Column:
        return _bind(F.size(F.array_intersect(x, y)), lambda both: both / (F.size(x) + F.size(y) - both))

    def placed(x: Column) -> Column:
        return F.transform(x, lambda a, i: i.cast("long") * F.lit(1 << 32) + a)

    anywhere = _bind(F.array_distinct(a), lambda x: _bind(F.array_distinct(b), lambda y: share(x, y)))
    in_place = _bind(placed(a), lambda x: _bind(placed(b), lambda y: share(x, y)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(
        F.greatest(anywhere, in_place)
    )


def with_next_document(docs: DataFrame, columns: list[str], rows_per_range: int = 64, max_ranges: int = 100_000) -> DataFrame:
    """Add ``next_<column>``: the value in the document with the next higher id, after the last that of the first.

    Ids are cut into equal ranges and each is sorted by itself. The first document of a range
    is also given to the range before it, so no order over all rows is needed. Only the
    first id of each range, at most ``max_ranges`` numbers, passes through the driver.
    Documents that share an id follow each other by text; those without an id have no next one.
    """
    bounds = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("rows")).first()
    if bounds.low is None:
        return docs.withColumns({f"next_{c}": F.lit(None).cast(docs.schema[c].dataType) for c in columns})
    ranges = max(1, min(max_ranges, bounds.rows // rows_per_range))
    width = max(1, math.ceil((bounds.high - bounds.low + 1) / ranges))
    of_id = F.floor((F.col("doc_id").cast("decimal(38,0)") - F.lit(bounds.low)) / F.lit(width)).cast("long")
    firsts = sorted(tuple(r) for r in docs.where("doc_id IS NOT NULL").groupBy(of_id.alias("r")).agg(F.min("doc_id")).collect())
    before = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    lookup = docs.sparkSession.createDataFrame(before, "_first long, _before long, _wraps boolean")

    joined = docs.join(F.broadcast(lookup), F.col("doc_id") == F.col("_first"), "left")
    own = F.struct(F.coalesce(of_id, F.pmod(F.xxhash64("text"), F.lit(ranges)) - ranges).alias("range"), F.lit(0).alias("turn"))
    ahead = F.struct(F.col("_before").alias("range"), F.when(F.col("_wraps"), 2).otherwise(1).alias("turn"))
    placed = joined.withColumn("_at", F.explode(F.when(F.col("_first").isNull(), F.array(own)).otherwise(F.array(own, ahead))))
    in_order = Window.partitionBy("_at.range").orderBy(F.expr("_at.turn = 2"), "doc_id", "text", "_at.turn")
    nexts = {f"next_{c}": F.when(F.col("doc_id").isNotNull(), F.lead(c).over(in_order)) for c in columns}
    return placed.withColumns(nexts).where("_at.turn = 0").drop("_at", "_first", "_before", "_wraps")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How alike each text is to an edited version of itself and to the next document.

    The edit replaces the last quarter of a text's characters (rounded down) by as many
    from the start of the next document, or all it has. Null texts count as empty. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; repeated rows stay, other columns are left out, an empty table stays empty.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("anchors", anchors(F.col("text")))
    paired = with_next_document(read, ["text", "anchors"])
    size = F.char_length("text")
    tail = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - tail), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), tail))
    changed = paired.withColumn("n_chars", size.cast("long")).withColumn("edited", edited)
    changed = changed.withColumn("edited_anchors", anchors(F.col("edited")))
    return changed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.coalesce("next_anchors", F.array().cast("array<int>"))).alias("near_next"),
    )
