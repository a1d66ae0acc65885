"""Filmography search, seeded movie recommendations and director listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemart.functions.classify import is_movie
from cinemart.functions.lists import has_all_tokens, list_has_member, split_list
from cinemart.operators.aggregates import term_counts
from cinemart.operators.ordering import random_k, top_k

# Role name -> the name list of the movie credits mart it searches.
ROLE_COLUMNS = {
    "director": "directors_names",
    "actor": "actors_names",
    "cinematographer": "dop_names",
    "editor": "editor_names",
    "composer": "composer_names",
}
DEFAULT_BUCKETS = ("average", "good", "excellent")


def blank(col: str):
    return F.coalesce(F.col(col), F.lit(""))


def _list_parts(col: str):
    return F.filter(F.transform(F.split(F.col(col), ","), lambda p: F.lower(F.trim(p))), lambda p: p != "")


def filmography(m2: DataFrame, role: str, name: str | DataFrame) -> DataFrame:
    """Movies whose ``role`` name list holds ``name`` (trimmed, ignoring case).

    The list is split on commas, so ``Ada Ferrow Jr.`` does not match
    ``Ada Ferrow`` and a name with a comma never matches. ``name`` may be a
    one-row DataFrame with a ``name`` column when it is itself computed.
    """
    if role not in ROLE_COLUMNS:
        raise ValueError(f"role must be one of {', '.join(ROLE_COLUMNS)}")
    col = ROLE_COLUMNS[role]
    if isinstance(name, str):
        rows = m2.filter(list_has_member(col, name))
    else:
        wanted = name.select(F.lower(F.trim(F.col("name"))).alias("_part")).filter(~F.col("_part").contains(","))
        parts = m2.select("tconst", F.explode(F.array_distinct(_list_parts(col))).alias("_part"))
        # The names may come from any DataFrame, so the join is left to
        # adaptive execution, which broadcasts it once measured small.
        hits = parts.join(wanted, "_part", "left_semi").select("tconst").distinct()
        rows = m2.join(hits, "tconst", "left_semi")
    return rows.select(
        "tconst", F.col("primary_title").alias("title"), F.col("start_year").alias("year"),
        blank("directors_names").alias("director"), blank("actors_names").alias("actor"),
        blank("dop_names").alias("dop"), blank("editor_names").alias("editor"),
        blank("composer_names").alias("composer"),
    ).orderBy(F.col("year").asc_nulls_last(), F.asc("title"), F.asc("tconst"))


def most_credited_name(m2: DataFrame, role: str = "actor") -> DataFrame:
    """The name that appears in the most movies' ``role`` lists, as a one-row DataFrame."""
    col = ROLE_COLUMNS[role]
    parts = m2.select("tconst", F.explode(F.array_distinct(F.filter(
        F.transform(F.split(F.col(col), ","), lambda p: F.trim(p)), lambda p: p != ""))).alias("name"))
    counts = parts.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    return top_k(counts, [F.desc("_n"), F.asc("name")], 1).select("name")


def _eligible(m1: DataFrame, min_votes: int, era: str | None, start_year: int | None,
              genre: str | None) -> DataFrame:
    rows = m1.filter(is_movie())
    if min_votes:
        rows = rows.filter(F.col("num_votes") >= int(min_votes))
    if era is not None:
        rows = rows.filter(F.col("era") == era)
    if start_year is not None:
        rows = rows.filter(F.col("start_year") == int(start_year))
    if genre is not None:
        rows = rows.filter(has_all_tokens("genres", genre))
    return rows


def pick_movies(m1: DataFrame, count: int = 10, seed: int | str | None = None, min_votes: int = 10000,
                era: str | None = None, start_year: int | None = None, genre: str | None = None,
                buckets: Sequence[str] = DEFAULT_BUCKETS) -> DataFrame:
    """``min(count, eligible)`` random eligible movies; the same seed picks the same ones."""
    if count <= 0:
        raise ValueError("count must be positive")
    eligible = _eligible(m1, min_votes, era, start_year, genre).filter(
        F.col("primary_title").isNotNull() & F.col("rating_bucket").isin(list(buckets)))
    return random_k(eligible.select("tconst", "primary_title", "start_year", "average_rating", "num_votes",
                                    "genres", "rating_bucket"), count, "tconst", seed)


def with_makers(picks: DataFrame, credits: DataFrame) -> DataFrame:
    """Picked movies with their directors and cinematographers, empty where a movie has none."""
    j = picks.join(credits.select("tconst", "directors_names", "dop_names"), "tconst", "left")
    return j.select(
        "tconst", F.col("primary_title").alias("title"), F.col("start_year").alias("year"),
        F.col("average_rating").alias("rating"), F.col("num_votes").alias("votes"),
        F.coalesce("genres", F.lit("")).alias("genres"), "rating_bucket",
        F.coalesce("directors_names", F.lit("")).alias("director"),
        F.coalesce("dop_names", F.lit("")).alias("cinematographer"))


def eligible_distribution(m1: DataFrame, min_votes: int = 10000, era: str | None = None,
                          start_year: int | None = None, genre: str | None = None,
                          buckets: Sequence[str] = DEFAULT_BUCKETS, size: int = 20) -> DataFrame:
    """Movies passing the recommendation filters (all buckets) per bucket,
    flagged by whether recommendations draw from it, with totals."""
    g = term_counts(_eligible(m1, min_votes, era, start_year, genre), "rating_bucket", size, "movie_count")
    everything = Window.partitionBy()
    selected = F.col("rating_bucket").isin(list(buckets))
    return g.select(
        "rating_bucket", "movie_count", selected.alias("selected"),
        F.sum("movie_count").over(everything).alias("eligible_total"),
        F.coalesce(F.sum(F.when(selected, F.col("movie_count"))).over(everything), F.lit(0)).cast("long")
        .alias("selected_total"))


def movie_directors(basics: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """One row per movie and element of its directors cell (untrimmed, repeats
    and empty elements kept), with the name of the person the trimmed element names."""
    movies = basics.filter(is_movie()).select("tconst", "primary_title")
    elements = crew.select("tconst", F.explode(split_list("directors", trim=False)).alias("director_nconst"))
    j = movies.join(elements, "tconst", "inner")
    n = names.select(F.col("nconst").alias("_n"), F.col("primary_name").alias("director_name"))
    j = j.join(n, F.trim(j["director_nconst"]) == n["_n"], "left")
    return j.select("tconst", "primary_title", "director_nconst", "director_name")


# Reference SQL (DuckDB) over the staging and mart CTEs.
FILMOGRAPHY_SQL = """
SELECT tconst, primary_title AS title, start_year AS year, coalesce(directors_names, '') AS director,
       coalesce(actors_names, '') AS actor, coalesce(dop_names, '') AS dop, coalesce(editor_names, '') AS editor,
       coalesce(composer_names, '') AS composer
FROM mart_movie_credits
WHERE list_contains(list_transform(string_split(actors_names, ','), lambda p: lower(trim(p))), (
    SELECT lower(name) FROM (
        SELECT trim(p) AS name, count(DISTINCT tconst) AS n
        FROM (SELECT tconst, unnest(string_split(actors_names, ',')) AS p FROM mart_movie_credits
              WHERE actors_names IS NOT NULL)
        WHERE trim(p) <> '' GROUP BY 1 ORDER BY n DESC, name LIMIT 1)))
ORDER BY year NULLS LAST, title, tconst"""
RECOMMENDATION_DISTRIBUTION_SQL = """
SELECT rating_bucket, movie_count, rating_bucket IN ('average', 'good', 'excellent') AS selected,
       CAST(sum(movie_count) OVER () AS BIGINT) AS eligible_total,
       CAST(coalesce(sum(CASE WHEN rating_bucket IN ('average', 'good', 'excellent') THEN movie_count END) OVER (), 0)
            AS BIGINT) AS selected_total
FROM (SELECT rating_bucket, count(*) AS movie_count FROM mart_titles_enriched
      WHERE title_type = 'movie' AND num_votes >= 10000 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20)"""
MOVIE_DIRECTORS_SQL = """
SELECT b.tconst, b.primary_title, d.director_nconst, n.primary_name AS director_name
FROM stg_title_basics b
JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director_nconst FROM stg_title_crew
      WHERE directors IS NOT NULL AND directors <> '') d ON d.tconst = b.tconst
LEFT JOIN stg_name_basics n ON n.nconst = trim(d.director_nconst)
WHERE b.title_type = 'movie'"""
