"""Data-quality checks: required inputs, row-count floors and table profiles."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemart.operators.aggregates import stack
from cinemart.operators.ordering import top_k
from cinemart.plans import match_reports

log = logging.getLogger(__name__)

# What each mart build reads: (input, required).
MART_INPUTS = {
    "titles_enriched": [("title_basics", True), ("title_ratings", True)],
    "movie_credits": [("title_basics", True), ("title_crew", True), ("title_principals", True),
                      ("name_basics", True), ("title_ratings", False)],
    "director_credits": [("title_basics", True), ("title_crew", True), ("title_principals", True),
                         ("name_basics", True), ("title_ratings", False)],
    "episode_credits": [("title_basics", True), ("title_episode", True), ("title_principals", True),
                        ("title_crew", True), ("name_basics", True), ("title_ratings", False)],
    "episode_enriched": [("title_basics", True), ("title_episode", True), ("title_akas", True),
                         ("title_ratings", False)],
    "diary_rollup": [("letterboxd_diary", True)],
    "movie_matches": [("letterboxd_diary", True), ("title_basics", True), ("title_ratings", False)],
}

# Marts made from another mart: that mart, and what else they read.
MARTS_OF_MARTS = {"series_people_rollup": ("episode_credits", []), "series_akas": ("episode_enriched", ["title_akas"])}


def required_inputs(mart: str) -> list[str]:
    """Staging tables that must have rows before ``mart`` is built, directly or over another mart."""
    if mart in MARTS_OF_MARTS:
        first, others = MARTS_OF_MARTS[mart]
        return sorted({*required_inputs(first), *others})
    return [table for table, required in MART_INPUTS[mart] if required]


DEFAULT_COUNT_TABLES = [
    "title_basics", "title_ratings", "name_basics", "title_crew", "title_principals", "title_episode", "title_akas",
    "mart_titles_enriched", "mart_movie_credits", "mart_director_credits", "mart_episode_credits",
    "mart_series_people_rollup", "mart_episode_enriched", "mart_series_akas",
]


def row_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count) for present tables; each count is one partial aggregation."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items() if df is not None]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_sources(spark: SparkSession, staging: dict[str, DataFrame | None],
                  needs: dict[str, list[tuple[str, bool]]] = MART_INPUTS) -> DataFrame:
    """One row per (mart, input): required, row count (null if absent) and status.

    A required input that is absent is 'missing' and one without rows is
    'empty' (the mart must not build); an absent optional input is 'warn'.
    """
    pairs = spark.createDataFrame(
        [(mart, inp, req) for mart, items in needs.items() for inp, req in items],
        "mart string, input string, required boolean")
    counts = row_counts(spark, {k: v for k, v in staging.items()})
    j = pairs.join(F.broadcast(counts.withColumnRenamed("table_name", "input")), "input", "left")
    status = (F.when(F.col("row_count").isNull() & F.col("required"), "missing")
              .when((F.col("row_count") == 0) & F.col("required"), "empty")
              .when(F.col("row_count").isNull() | (F.col("row_count") == 0), "warn")
              .otherwise("ok"))
    return j.select("mart", "input", "required", "row_count", status.alias("status"))


def blocked_marts(checks: DataFrame) -> list[str]:
    """Marts with a missing or empty required input (a handful of rows, collected)."""
    rows = checks.filter(F.col("status").isin("missing", "empty")).select("mart").distinct().collect()
    return sorted(r.mart for r in rows)


def require_rows(df: DataFrame | None, name: str) -> DataFrame:
    """Fail when a required input is absent or has no rows."""
    if df is None:
        raise ValueError(f"required input {name} is missing")
    if df.isEmpty():
        raise ValueError(f"required input {name} has no rows")
    return df


def check_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None], min_rows: int = 1,
                     overrides: dict[str, int] | None = None) -> DataFrame:
    """Per table: row count (null when missing), its floor and ok / below_min / missing."""
    overrides = overrides or {}
    floors = spark.createDataFrame([(name, int(overrides.get(name, min_rows))) for name in tables],
                                   "table_name string, min_rows bigint")
    counts = row_counts(spark, tables)
    j = floors.join(F.broadcast(counts), "table_name", "left")
    status = (F.when(F.col("row_count").isNull(), "missing")
              .when(F.col("row_count") >= F.col("min_rows"), "ok").otherwise("below_min"))
    return j.select("table_name", "row_count", "min_rows", status.alias("status"))


def assert_counts_ok(result: DataFrame) -> DataFrame:
    """Fail the run unless every status is 'ok' (the result has one row per table)."""
    bad = result.filter(F.col("status") != "ok").select("table_name", "status").collect()
    if bad:
        raise RuntimeError("row-count check failed: " + ", ".join(f"{r.table_name}={r.status}" for r in bad))
    return result


def _dop_rows(principals: DataFrame):
    return F.count_if(F.coalesce(F.col("category") == "cinematographer", F.lit(False))
                      | F.coalesce(F.lower(F.col("job")).contains("director of photography"), F.lit(False)))


SAMPLE_ORDER = {
    "title_ratings": lambda: [F.col("num_votes").desc_nulls_last()],
    "letterboxd_diary": lambda: [F.col("entry_date").desc_nulls_last()],
}


def staging_sample(name: str, df: DataFrame, n: int = 5) -> DataFrame:
    order = SAMPLE_ORDER.get(name)
    return top_k(df, order(), n) if order else df.limit(n)


def profile_staging(spark: SparkSession, staging: dict[str, DataFrame], log_samples: bool = True) -> DataFrame:
    """Row count per staging table, and for principals the cinematographer rows.

    With ``log_samples`` five sample rows per table go to the log.
    """
    parts = []
    for name, df in staging.items():
        dop = _dop_rows(df).cast("long") if name == "title_principals" else F.lit(None).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), dop.alias("dop_rows"))
                     .select(F.lit(name).alias("table_name"), "row_count", "dop_rows"))
        if log_samples:
            for row in staging_sample(name, df).collect():
                log.info("%s sample: %s", name, row.asDict())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _filled(role: str) -> Column:
    return F.count(F.nullif(F.col(f"{role}_nconsts"), F.lit("")))


#: Per mart, what is counted besides its rows.
MART_COUNTS = {
    "titles_enriched": {"rated_rows": lambda: F.count("average_rating")},
    "movie_credits": {f"with_{role}": partial(_filled, role) for role in ("directors", "actors", "dop", "editor", "composer")},
    "director_credits": {"with_dop": lambda: F.count("dop_nconst")},
    "episode_credits": {"distinct_series": lambda: F.count_distinct("series_tconst"),
                        "distinct_episodes": lambda: F.count_distinct("episode_tconst")},
    "series_people_rollup": {"distinct_series": lambda: F.count_distinct("series_tconst")},
    "episode_enriched": {"rated_rows": lambda: F.count("average_rating")},
    "series_akas": {"distinct_regions": lambda: F.count_distinct("region")},
    "movie_matches": {"matched_rows": lambda: F.count("matched_tconst")},
}

#: Columns by which a mart's rows are counted as well.
MART_GROUPS = {"titles_enriched": {"rows_per_era": "era", "rows_per_bucket": "rating_bucket"}}

#: Samples of a mart: how many rows, in which order (a minus for descending), and a condition.
MART_SAMPLES = {
    "titles_enriched": [(5, ["-num_votes", "tconst"], "true")],
    "movie_credits": [(10, ["-num_votes", "-average_rating", "tconst"], "true")],
    "director_credits": [(10, ["-movie_count", "-total_votes", "director_nconst", "dop_nconst"], "true")],
    "episode_credits": [(10, ["season_number", "episode_number", "episode_tconst", "person_nconst", "credit_type"], "true")],
    "series_people_rollup": [(10, ["-episode_count", "-season_count", "series_tconst", "person_nconst"], "true")],
    "episode_enriched": [(10, ["season_number", "episode_number", "episode_tconst"], "true")],
    "series_akas": [(10, ["-aka_count", "episode_tconst", "region", "language"], "true")],
    "diary_rollup": [(10, ["-films_logged", "metric_key"], "metric_type = 'tag'"), (6, ["-metric_key"], "metric_type = 'watched_month'")],
}


def _samples(mart: str, df: DataFrame) -> list[DataFrame]:
    """The rows of each sample as JSON objects."""
    if mart == "movie_matches":
        return [match_reports.unmatched(df, 10).select(F.to_json(F.struct("*")).alias("row"))]
    return [
        top_k(df.where(condition), [F.desc_nulls_last(c[1:]) if c[0] == "-" else F.asc_nulls_last(c) for c in order], n)
        .select(F.to_json(F.struct(*[c for c in df.columns if c != "last_refreshed_at"])).alias("row"))
        for n, order, condition in MART_SAMPLES[mart]
    ]


def profile_mart(mart: str, df: DataFrame) -> DataFrame:
    """``mart, check, key, value``: counts of a mart, rows per group under the group's key, and sample
    rows under the key of their JSON text with their rank as value."""
    measures = {"row_count": F.count(F.lit(1))} | {name: measure() for name, measure in MART_COUNTS.get(mart, {}).items()}
    totals = df.agg(*[m.cast("long").alias(name) for name, m in measures.items()])
    no_key = F.lit(None).cast("string")
    parts = [totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), no_key.alias("key"), F.col(name).alias("value")) for name in measures])))]
    for check, column in MART_GROUPS.get(mart, {}).items():
        parts.append(df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("value"))
                     .select(F.lit(check).alias("check"), "key", "value"))
    for sample in _samples(mart, df):
        # At most ten rows, already in order.
        ranked = sample.agg(F.collect_list("row").alias("rows")).select(F.posexplode("rows").alias("rank", "key"))
        parts.append(ranked.select(F.lit("sample").alias("check"), "key", (F.col("rank") + 1).cast("long").alias("value")))
    return stack(parts).select(F.lit(mart).alias("mart"), "check", "key", "value")


def profile_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several marts."""
    return stack([profile_mart(name, df) for name, df in marts.items()])
