"""The tables behind the dashboard charts, and the saved dashboard filters.

Each chart is one aggregation over a mart; "top N series" charts pick the N
titles first (an ordered limit, so at most N rows) and semi-join on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemart.functions.lists import split_list
from cinemart.functions.numeric import round_half_up
from cinemart.operators.ordering import top_k


def _movies(m1: DataFrame) -> DataFrame:
    return m1.filter(F.col("title_type") == "movie")


def buckets_by_era(m1: DataFrame) -> DataFrame:
    return (_movies(m1).filter(F.col("era").isNotNull() & F.col("rating_bucket").isNotNull())
            .groupBy("era", "rating_bucket").agg(F.count(F.lit(1)).alias("movie_count")))


def releases_over_time(m1: DataFrame) -> DataFrame:
    return (_movies(m1).filter(F.col("start_year").isNotNull())
            .groupBy("start_year").agg(F.count(F.lit(1)).alias("movie_count")))


def popularity_vs_rating(m1: DataFrame) -> DataFrame:
    return (_movies(m1).filter(F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull())
            .select("tconst", "average_rating", "num_votes", "era"))


def top_movies_table(m1: DataFrame, n: int = 10) -> DataFrame:
    return top_k(_movies(m1), [F.col("num_votes").desc_nulls_last(), F.asc("tconst")], n).select(
        "tconst", "primary_title", "start_year", "average_rating", "num_votes", "rating_bucket")


def director_productivity(m3: DataFrame) -> DataFrame:
    return (m3.filter(F.col("director_name").isNotNull()).groupBy("director_name")
            .agg(F.max("movie_count").alias("max_movie_count")))


def director_reach(m3: DataFrame) -> DataFrame:
    return (m3.filter(F.col("director_name").isNotNull()).groupBy("director_name")
            .agg(F.max("total_votes").alias("max_total_votes")))


def director_quality_scale(m3: DataFrame) -> DataFrame:
    return m3.select("director_nconst", "dop_nconst", "director_name", "avg_rating", "movie_count", "total_votes")


def collaboration_matrix(m3: DataFrame) -> DataFrame:
    return (m3.filter(F.col("director_name").isNotNull() & F.col("dop_name").isNotNull())
            .groupBy("director_name", "dop_name").agg(F.max("movie_count").alias("max_movie_count")))


def credit_completeness(m2: DataFrame) -> DataFrame:
    return (m2.select(F.col("directors_nconsts").isNotNull().alias("has_director"),
                      F.col("dop_nconsts").isNotNull().alias("has_dop"))
            .groupBy("has_director", "has_dop").agg(F.count(F.lit(1)).alias("movie_count")))


def _top_series(m6: DataFrame, measure: Column, n: int) -> DataFrame:
    per_title = m6.groupBy("series_title").agg(measure.alias("_m")).filter(F.col("_m").isNotNull())
    return top_k(per_title, [F.desc("_m"), F.asc("series_title")], n).select("series_title")


def season_ratings(m6: DataFrame, n: int = 5) -> DataFrame:
    """Mean episode rating per season for the n series titles rated highest overall."""
    top = _top_series(m6, F.avg("average_rating"), n)
    rows = m6.filter(F.col("season_number").isNotNull()).join(F.broadcast(top), "series_title", "left_semi")
    return rows.groupBy("series_title", "season_number").agg(F.avg("average_rating").alias("avg_rating"))


def season_votes(m6: DataFrame, n: int = 5) -> DataFrame:
    """Vote totals per season for the n series titles with most votes overall."""
    top = _top_series(m6, F.coalesce(F.sum("num_votes"), F.lit(0)), n)
    rows = m6.filter(F.col("season_number").isNotNull()).join(F.broadcast(top), "series_title", "left_semi")
    return rows.groupBy("series_title", "season_number").agg(
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"))


def episode_volume(m6: DataFrame) -> DataFrame:
    return (m6.filter(F.col("series_title").isNotNull()).groupBy("series_title")
            .agg(F.count(F.lit(1)).alias("episode_count")))


def credit_mix(m4: DataFrame, by_series: bool = False) -> DataFrame:
    title = F.col("series_title") if by_series else F.lit(None).cast("string")
    return (m4.withColumn("series_title", title).groupBy("series_title", "credit_type")
            .agg(F.count(F.lit(1)).alias("credit_rows"), F.count_distinct("episode_tconst").alias("episode_count")))


def recurring_people(m5: DataFrame, series_tconst: str | None = None) -> DataFrame:
    rows = m5 if series_tconst is None else m5.filter(F.col("series_tconst") == series_tconst)
    return (rows.filter(F.col("person_name").isNotNull()).groupBy("person_name")
            .agg(F.max("episode_count").alias("max_episode_count")))


def people_impact(m5: DataFrame) -> DataFrame:
    return m5.select("series_tconst", "person_nconst", "credit_type", "episode_count", "avg_episode_rating",
                     "total_episode_votes")


def akas_by_region(m7: DataFrame) -> DataFrame:
    return (m7.filter(F.col("region").isNotNull()).groupBy("region")
            .agg(F.sum("aka_count").cast("long").alias("aka_count")))


def akas_by_language(m7: DataFrame) -> DataFrame:
    return (m7.filter(F.col("language").isNotNull()).groupBy("language")
            .agg(F.sum("aka_count").cast("long").alias("aka_count")))


def localization_breadth(m7: DataFrame) -> DataFrame:
    return (m7.filter(F.col("series_title").isNotNull()).groupBy("series_title").agg(
        F.count_distinct("region").alias("region_count"), F.count_distinct("language").alias("language_count"),
        F.sum("aka_count").cast("long").alias("aka_count")))


def localization_breadth_approx(m7: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct regions and languages by HyperLogLog++ sketches.

    A relative standard deviation of 2% keeps estimates within 5% of the
    exact count with better than 95% probability; sketches merge map-side,
    so no per-title value set is ever shuffled.
    """
    return (m7.filter(F.col("series_title").isNotNull()).groupBy("series_title").agg(
        F.approx_count_distinct("region", rsd).cast("long").alias("region_count"),
        F.approx_count_distinct("language", rsd).cast("long").alias("language_count"),
        F.sum("aka_count").cast("long").alias("aka_count")))


def coverage_ratios(m3: DataFrame, m2: DataFrame, m6: DataFrame, m7: DataFrame) -> DataFrame:
    """Presence shares: numerator, denominator and their ratio (null on zero)."""
    parts = [
        ("director_rows_with_dop", m3, F.col("dop_nconst").isNotNull()),
        ("movies_with_dop", m2, F.col("dop_nconsts").isNotNull()),
        ("movies_with_director", m2, F.col("directors_nconsts").isNotNull()),
        ("episodes_rated_8_plus", m6, F.col("average_rating") >= 8),
        ("aka_rows_3_plus", m7, F.col("aka_count") >= 3),
    ]
    out = None
    for name, df, cond in parts:
        row = df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("numerator"),
                     F.count(F.lit(1)).alias("denominator")).select(F.lit(name).alias("name"), "numerator",
                                                                    "denominator")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("share", F.try_divide(F.col("numerator").cast("double"),
                                                F.when(F.col("denominator") != 0, F.col("denominator"))))


def genre_ratings(m1: DataFrame) -> DataFrame:
    """Per genre token of the movies: movies, rated movies, mean rating, votes
    and movies rated excellent.

    A movie counts once under each distinct trimmed token of its genre list;
    movies with no token form the null genre, so every movie is counted. The
    explode emits at most a few rows per movie and the aggregation combines
    them map-side, so a genre holding a third of all movies ships one partial
    row per task.
    """
    tokens = F.array_distinct(F.filter(split_list("genres"), lambda p: p != ""))
    rows = _movies(m1).select(F.explode_outer(F.when(F.size(tokens) > 0, tokens)).alias("genre"),
                              "average_rating", "num_votes", "rating_bucket")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"), F.count("average_rating").alias("rated_count"),
        round_half_up(F.avg("average_rating"), 2).alias("avg_rating"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.count_if(F.col("rating_bucket") == "excellent").alias("excellent_count"))


def _pred(expr: str) -> Column:
    return F.expr(expr)


# Saved dashboard filters: segment name -> (mart, Spark SQL predicate).
SEGMENTS = {
    "movies_only": ("titles_enriched", "title_type = 'movie'"),
    "tv_only": ("titles_enriched", "title_type IN ('tvSeries', 'tvMiniSeries')"),
    "rated_with_signal": ("titles_enriched", "average_rating >= 6 AND num_votes >= 1000"),
    "high_confidence_hits": ("titles_enriched", "average_rating >= 8 AND num_votes >= 10000"),
    "recent_era": ("titles_enriched", "era IN ('2010s', '2020s+')"),
    "movies_with_directors": ("movie_credits", "directors_nconsts IS NOT NULL"),
    "movies_missing_directors": ("movie_credits", "directors_nconsts IS NULL"),
    "movies_with_dop": ("movie_credits", "dop_nconsts IS NOT NULL"),
    "movies_missing_dop": ("movie_credits", "dop_nconsts IS NULL"),
    "movies_with_editor": ("movie_credits", "editor_nconsts IS NOT NULL"),
    "movies_with_composer": ("movie_credits", "composer_nconsts IS NOT NULL"),
    "movies_missing_composer": ("movie_credits", "composer_nconsts IS NULL"),
    "strong_popular_movies": ("movie_credits", "average_rating >= 7 AND num_votes >= 5000"),
    "director_rows_with_dop": ("director_credits", "dop_nconst IS NOT NULL"),
    "director_rows_without_dop": ("director_credits", "dop_nconst IS NULL"),
    "productive_directors": ("director_credits", "movie_count >= 5"),
    "productive_well_rated_directors": ("director_credits", "movie_count >= 5 AND avg_rating >= 7"),
    "audience_heavy_collaborations": ("director_credits", "total_votes >= 100000"),
    "rated_episodes": ("episode_enriched", "average_rating IS NOT NULL AND num_votes IS NOT NULL"),
    "high_performing_episodes": ("episode_enriched", "average_rating >= 8 AND num_votes >= 1000"),
    "broad_aka_episodes": ("episode_enriched", "episode_aka_count >= 5"),
    "seasonal_episodes": ("episode_enriched", "season_number >= 1"),
    "episode_directors": ("episode_credits", "credit_type = 'director'"),
    "episode_writers": ("episode_credits", "credit_type = 'writer'"),
    "episode_actors": ("episode_credits", "credit_type IN ('actor', 'actress')"),
    "crew_with_job": ("episode_credits", "job IS NOT NULL"),
    "people_on_strong_episodes": ("episode_credits", "average_rating >= 8 AND num_votes >= 1000"),
    "core_recurring_contributors": ("series_people_rollup", "episode_count >= 10"),
    "long_running_contributors": ("series_people_rollup", "season_count >= 3"),
    "high_impact_contributors": ("series_people_rollup", "episode_count >= 10 AND avg_episode_rating >= 7.5"),
    "director_rollups": ("series_people_rollup", "credit_type = 'director'"),
    "known_region_and_language": ("series_akas", "region IS NOT NULL AND language IS NOT NULL"),
    "strong_localization": ("series_akas", "aka_count >= 3"),
    "us_english": ("series_akas", "region = 'US' AND language = 'en'"),
    "confident_matches": ("movie_matches",
                          "match_confidence IN ('exact_primary_title_year', 'exact_original_title_year')"),
    "comparable_matches": ("movie_matches", "matched_tconst IS NOT NULL"),
}


def segment(mart: DataFrame, name: str) -> DataFrame:
    """The rows of ``mart`` that pass the saved filter ``name``."""
    _, predicate = SEGMENTS[name]
    return mart.filter(F.coalesce(_pred(predicate), F.lit(False)))


def segment_sizes(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per saved filter: its mart, matching rows and the mart's rows.

    Filters on the same mart are counted in one aggregation pass.
    """
    out = None
    by_mart: dict[str, list[str]] = {}
    for name, (mart, _) in SEGMENTS.items():
        by_mart.setdefault(mart, []).append(name)
    for mart, names in by_mart.items():
        df = marts[mart]
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            F.count_if(F.coalesce(_pred(SEGMENTS[n][1]), F.lit(False))).alias(n) for n in names]
        wide = df.agg(*aggs)
        stacked = wide.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("segment"), F.col(n).alias("matching_rows")) for n in names])).alias("s"),
            "_total")
        part = stacked.select("s.segment", F.lit(mart).alias("mart"), "s.matching_rows",
                              F.col("_total").alias("mart_rows"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the mart CTEs.
BUCKETS_BY_ERA_SQL = ("SELECT era, rating_bucket, count(*) AS movie_count FROM mart_titles_enriched "
                      "WHERE title_type = 'movie' AND era IS NOT NULL AND rating_bucket IS NOT NULL GROUP BY 1, 2")
RELEASES_OVER_TIME_SQL = ("SELECT start_year, count(*) AS movie_count FROM mart_titles_enriched "
                          "WHERE title_type = 'movie' AND start_year IS NOT NULL GROUP BY 1")
POPULARITY_VS_RATING_SQL = ("SELECT tconst, average_rating, num_votes, era FROM mart_titles_enriched "
                            "WHERE title_type = 'movie' AND average_rating IS NOT NULL AND num_votes IS NOT NULL")
TOP_MOVIES_TABLE_SQL = ("SELECT tconst, primary_title, start_year, average_rating, num_votes, rating_bucket "
                        "FROM mart_titles_enriched WHERE title_type = 'movie' "
                        "ORDER BY num_votes DESC NULLS LAST, tconst LIMIT 10")
DIRECTOR_PRODUCTIVITY_SQL = ("SELECT director_name, max(movie_count) AS max_movie_count FROM mart_director_credits "
                             "WHERE director_name IS NOT NULL GROUP BY 1")
DIRECTOR_REACH_SQL = ("SELECT director_name, max(total_votes) AS max_total_votes FROM mart_director_credits "
                      "WHERE director_name IS NOT NULL GROUP BY 1")
DIRECTOR_QUALITY_SCALE_SQL = ("SELECT director_nconst, dop_nconst, director_name, avg_rating, movie_count, total_votes "
                              "FROM mart_director_credits")
COLLABORATION_MATRIX_SQL = ("SELECT director_name, dop_name, max(movie_count) AS max_movie_count "
                            "FROM mart_director_credits WHERE director_name IS NOT NULL AND dop_name IS NOT NULL "
                            "GROUP BY 1, 2")
CREDIT_COMPLETENESS_SQL = ("SELECT directors_nconsts IS NOT NULL AS has_director, dop_nconsts IS NOT NULL AS has_dop, "
                           "count(*) AS movie_count FROM mart_movie_credits GROUP BY 1, 2")
SEASON_RATINGS_SQL = ("SELECT series_title, season_number, avg(average_rating) AS avg_rating "
                      "FROM mart_episode_enriched WHERE season_number IS NOT NULL AND series_title IN ("
                      "SELECT series_title FROM mart_episode_enriched GROUP BY 1 "
                      "HAVING avg(average_rating) IS NOT NULL ORDER BY avg(average_rating) DESC, 1 LIMIT 5) "
                      "GROUP BY 1, 2")
SEASON_VOTES_SQL = ("SELECT series_title, season_number, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes "
                    "FROM mart_episode_enriched WHERE season_number IS NOT NULL AND series_title IN ("
                    "SELECT series_title FROM mart_episode_enriched WHERE series_title IS NOT NULL GROUP BY 1 "
                    "ORDER BY coalesce(sum(num_votes), 0) DESC, 1 LIMIT 5) GROUP BY 1, 2")
EPISODE_VOLUME_SQL = ("SELECT series_title, count(*) AS episode_count FROM mart_episode_enriched "
                      "WHERE series_title IS NOT NULL GROUP BY 1")
CREDIT_MIX_SQL = ("SELECT CAST(NULL AS VARCHAR) AS series_title, credit_type, count(*) AS credit_rows, "
                  "count(DISTINCT episode_tconst) AS episode_count FROM mart_episode_credits GROUP BY 2")
RECURRING_PEOPLE_SQL = ("SELECT person_name, max(episode_count) AS max_episode_count FROM mart_series_people_rollup "
                        "WHERE person_name IS NOT NULL GROUP BY 1")
PEOPLE_IMPACT_SQL = ("SELECT series_tconst, person_nconst, credit_type, episode_count, avg_episode_rating, "
                     "total_episode_votes FROM mart_series_people_rollup")
AKAS_BY_REGION_SQL = ("SELECT region, CAST(sum(aka_count) AS BIGINT) AS aka_count FROM mart_series_akas "
                      "WHERE region IS NOT NULL GROUP BY 1")
AKAS_BY_LANGUAGE_SQL = ("SELECT language, CAST(sum(aka_count) AS BIGINT) AS aka_count FROM mart_series_akas "
                        "WHERE language IS NOT NULL GROUP BY 1")
LOCALIZATION_BREADTH_SQL = ("SELECT series_title, count(DISTINCT region) AS region_count, "
                            "count(DISTINCT language) AS language_count, CAST(sum(aka_count) AS BIGINT) AS aka_count "
                            "FROM mart_series_akas WHERE series_title IS NOT NULL GROUP BY 1")
COVERAGE_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) FILTER (WHERE {cond}) AS numerator, count(*) AS denominator, "
    f"CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE) / NULLIF(count(*), 0) AS share FROM {mart}"
    for name, mart, cond in (
        ("director_rows_with_dop", "mart_director_credits", "dop_nconst IS NOT NULL"),
        ("movies_with_dop", "mart_movie_credits", "dop_nconsts IS NOT NULL"),
        ("movies_with_director", "mart_movie_credits", "directors_nconsts IS NOT NULL"),
        ("episodes_rated_8_plus", "mart_episode_enriched", "average_rating >= 8"),
        ("aka_rows_3_plus", "mart_series_akas", "aka_count >= 3")))
GENRE_RATINGS_SQL = """
SELECT genre, count(*) AS movie_count, count(average_rating) AS rated_count,
       CAST(round(CAST(avg(average_rating) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_rating,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes,
       count(*) FILTER (WHERE rating_bucket = 'excellent') AS excellent_count
FROM (SELECT average_rating, num_votes, rating_bucket,
             unnest(CASE WHEN len(tokens) > 0 THEN tokens ELSE [NULL] END) AS genre
      FROM (SELECT *, list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), ','),
                                                               lambda x: trim(x)), lambda x: x <> '')) AS tokens
            FROM mart_titles_enriched WHERE title_type = 'movie'))
GROUP BY genre"""
