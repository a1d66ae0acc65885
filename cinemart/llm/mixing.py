"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source, each source gets a target share of the corpus, and
target / size is the rate at which its documents are repeated: floor(rate) copies of
every document plus one more with the probability of the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemart.llm.text import on_own_columns, word_count
from cinemart.session import ensure_checkpoint_dir

#: Draws are compared with fractions on this many steps.
_STEPS = 1 << 30


def _ranked_sources(sized: DataFrame) -> DataFrame:
    """Total size per source with its position in code point order, null last.

    The sort is spread over tasks: positions inside a task's range come from the row
    ids, and only the number of rows per range is summed in one place.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    totals = (
        sized.groupBy("_source")
        .agg(F.sum("_size").alias("source_size"))
        .orderBy(F.asc_nulls_last("_source"))
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    split = totals.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    position = F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return split.join(starts, "_part").select("_source", "source_size", position.alias("_position"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Per source its size, its target and ``rate`` = target / size.

    Weights are dealt to the sources in order, repeating. All targets together equal
    the size of the corpus. No target exceeds ``max_repeat`` times its source; what a
    source can't take is shared among the others by weight, until none is above.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = _ranked_sources(sized).withColumn(
        "_weight", F.element_at(table, (F.col("_position") % len(weights) + 1).cast("int"))
    ).checkpoint()
    limit = max_repeat * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, level = -1, 0.0
    while True:  # the level only rises, and each turn fills one more source or ends
        above = limit <= level * F.col("_weight")
        now = sources.agg(
            F.count(F.when(above, 1)).alias("full"),
            F.sum(F.when(above, limit)).alias("taken"),
            F.sum(F.when(~above, F.col("_weight"))).alias("weight"),
        ).first()
        if now.full == full or not now.weight:
            break
        full, level = now.full, (total - (now.taken or 0.0)) / now.weight
    target = F.least(limit, level * F.col("_weight"))
    return sources.select(
        "_source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def _copies(seed) -> F.Column:
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(_STEPS)) / _STEPS
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")


def with_copies(
    docs: DataFrame,
    source: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeat: float = 3.0,
    seeds: int = 16,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each document.

    The extra copy is drawn from a hash of the document's id and a seed, so reruns agree.
    A few very long documents can take a source away from its target; each source
    therefore uses the one of ``seeds`` seeds whose draw comes nearest to it.
    Null texts have size 0, a null source is a source of its own, rows that repeat an id
    share its draw, and columns of the same names are replaced. An empty table stays empty.
    """
    plain = docs.drop("size", "source_size", "target", "copies")
    sized = plain.withColumn("size", word_count(F.col("text")))
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = sized.select("doc_id", F.col(source).alias("_source"), F.col("size").alias("_size")).checkpoint()
    targets = source_targets(narrow, weights, max_repeat).checkpoint()
    same = F.col("_source").eqNullSafe(F.col("_name"))
    named = targets.withColumnRenamed("_source", "_name")
    drawn = narrow.join(named, same).groupBy("_name").agg(
        F.first("target").alias("_aim"),
        *(F.sum(F.col("_size") * _copies(F.lit(k))).alias(f"_taken{k}") for k in range(seeds)),
    )
    distance = F.array(*(F.abs(F.col(f"_taken{k}") - F.col("_aim")) for k in range(seeds)))
    best = drawn.select(F.col("_name").alias("_other"), (F.array_position(distance, F.array_min(distance)) - 1).cast("int").alias("_seed"))
    plan = named.join(best, F.col("_name").eqNullSafe(F.col("_other"))).drop("_other").checkpoint()
    joined = sized.withColumn("_source", F.col(source)).join(plan, same)
    return joined.withColumn("copies", _copies(F.col("_seed"))).drop("_source", "_name", "rate", "_seed")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``with_copies`` says, same columns."""

    def repeated(rows: DataFrame) -> DataFrame:
        counted = with_copies(rows, **options).where("copies > 0")
        return counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))

    return on_own_columns(docs, repeated, ("doc_id", "text", options.get("source", "source")))
