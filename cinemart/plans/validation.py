"""Validation reports over the marts: sizes, coverage, distributions and top rows.

Top-N reports are ordered limits, planned as per-partition top-k with a
final merge of N rows; every other report is a single aggregation with
partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.functions.numeric import pct, round_half_up
from cinemart.operators.aggregates import rows_of_top_group
from cinemart.operators.ordering import top_k


def mart_freshness(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest refresh per mart, by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.max("last_refreshed_at").alias("last_refreshed_at"))
             .select(F.lit(name).alias("mart_name"), "row_count", "last_refreshed_at")
             for name, df in sorted(marts.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("mart_name")


def rated_share(m1: DataFrame) -> DataFrame:
    g = m1.agg(F.count(F.lit(1)).alias("total_titles"),
               F.count("average_rating").alias("rated_titles"))
    return g.select("total_titles", "rated_titles", pct(F.col("rated_titles"), F.col("total_titles"), 1)
                    .alias("pct_rated"))


def bucket_counts(m1: DataFrame) -> DataFrame:
    return m1.groupBy("rating_bucket").agg(F.count(F.lit(1)).alias("cnt")) \
        .orderBy(F.desc("cnt"), F.asc("rating_bucket"))


def top_movies(m1: DataFrame, n: int = 10) -> DataFrame:
    movies = m1.filter(F.col("title_type") == "movie")
    return top_k(movies, [F.col("num_votes").desc_nulls_last(), F.col("tconst").asc()], n) \
        .select("tconst", "primary_title", "start_year", "average_rating", "num_votes")


def era_counts(m1: DataFrame) -> DataFrame:
    return m1.groupBy("era").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.col("era").asc_nulls_last())


def rating_by_type(m1: DataFrame) -> DataFrame:
    g = m1.filter(F.col("average_rating").isNotNull()).groupBy("title_type").agg(
        round_half_up(F.avg("average_rating"), 2).alias("avg_rating"), F.count(F.lit(1)).alias("total"))
    return g.orderBy(F.col("avg_rating").desc_nulls_last(), F.asc("title_type"))


def _filled(col: str):
    return F.count_if(F.col(col).isNotNull() & (F.col(col) != ""))


def credit_coverage(m2: DataFrame) -> DataFrame:
    return m2.agg(
        F.count(F.lit(1)).alias("total_movies"),
        _filled("directors_nconsts").alias("with_directors"), _filled("actors_nconsts").alias("with_actors"),
        _filled("dop_nconsts").alias("with_dop"), _filled("editor_nconsts").alias("with_editor"),
        _filled("composer_nconsts").alias("with_composer"), F.count("average_rating").alias("with_rating"))


def top_credited_movies(m2: DataFrame, n: int = 10) -> DataFrame:
    return top_k(m2, [F.col("num_votes").desc_nulls_last(), F.col("average_rating").desc_nulls_last(),
                      F.col("tconst").asc()], n).select(
        "tconst", "primary_title", "start_year", "directors_names", "actors_names", "dop_names", "editor_names",
        "composer_names", "average_rating", "num_votes")


def busiest_years(m2: DataFrame, n: int = 15) -> DataFrame:
    g = m2.groupBy("start_year").agg(F.count(F.lit(1)).alias("movie_count"))
    return top_k(g, [F.desc("movie_count"), F.col("start_year").desc_nulls_last()], n)


def director_coverage(m3: DataFrame) -> DataFrame:
    return m3.agg(
        F.count(F.lit(1)).alias("total_director_rows"), F.count("dop_nconst").alias("with_dop"),
        F.count("avg_rating").alias("with_avg_rating"),
        F.sum("movie_count").cast("long").alias("summed_movie_count"),
        F.sum("total_votes").cast("long").alias("summed_votes"))


def top_partnerships(m3: DataFrame, n: int = 10) -> DataFrame:
    return top_k(m3, [F.desc("movie_count"), F.desc("total_votes"), F.asc("director_nconst"),
                      F.col("dop_nconst").asc_nulls_last()], n).select(
        "director_nconst", "dop_nconst", "director_name", "dop_name", "movie_count", "avg_rating", "total_votes",
        "first_movie_year", "last_movie_year")


def top_directors(m3: DataFrame, n: int = 10) -> DataFrame:
    """Per director, summed over cinematographer pairings (a movie with two
    cinematographers counts twice) and the unweighted mean of pair means."""
    g = m3.groupBy("director_nconst").agg(
        F.max("director_name").alias("director_name"), F.count(F.lit(1)).alias("relationship_rows"),
        F.sum("movie_count").cast("long").alias("total_movie_count"),
        F.sum("total_votes").cast("long").alias("total_votes"),
        round_half_up(F.avg("avg_rating"), 2).alias("avg_relationship_rating"))
    return top_k(g, [F.col("total_votes").desc_nulls_last(), F.asc("director_nconst")], n)


def episode_credit_coverage(m4: DataFrame) -> DataFrame:
    return m4.agg(
        F.count(F.lit(1)).alias("total_credit_rows"), F.count_distinct("series_tconst").alias("series_count"),
        F.count_distinct("episode_tconst").alias("episode_count"),
        F.count_distinct("person_nconst").alias("people_count"),
        F.count("average_rating").alias("rows_with_rating"))


def credit_type_counts(m4: DataFrame) -> DataFrame:
    return m4.groupBy("credit_type").agg(F.count(F.lit(1)).alias("cnt")) \
        .orderBy(F.desc("cnt"), F.asc("credit_type"))


def top_contributors(m4: DataFrame, n: int = 15) -> DataFrame:
    """Grouped by name text, so namesakes merge and unnamed people form one group."""
    g = m4.groupBy("person_name", "credit_type").agg(
        F.count_distinct("episode_tconst").alias("episode_count"),
        F.count_distinct("series_tconst").alias("series_count"))
    return top_k(g, [F.desc("episode_count"), F.desc("series_count"), F.col("person_name").asc_nulls_last(),
                     F.asc("credit_type")], n)


def rollup_coverage(m5: DataFrame) -> DataFrame:
    return m5.agg(
        F.count(F.lit(1)).alias("total_rollup_rows"), F.count_distinct("series_tconst").alias("series_count"),
        F.count_distinct("person_nconst").alias("people_count"),
        round_half_up(F.avg("episode_count"), 2).alias("avg_episode_coverage"),
        round_half_up(F.avg("avg_episode_rating"), 2).alias("avg_episode_rating"))


def top_series_people(m5: DataFrame, n: int = 15) -> DataFrame:
    return top_k(m5, [F.desc("episode_count"), F.desc("total_episode_votes"), F.asc("series_tconst"),
                      F.asc("person_nconst"), F.asc("credit_type")], n).select(
        "series_tconst", "person_nconst", "series_title", "person_name", "credit_type", "episode_count",
        "season_count", "avg_episode_rating", "total_episode_votes")


def episode_coverage(m6: DataFrame) -> DataFrame:
    return m6.agg(
        F.count(F.lit(1)).alias("total_episodes"), F.count("average_rating").alias("episodes_with_rating"),
        round_half_up(F.avg("average_rating"), 2).alias("avg_rating"),
        F.sum("episode_aka_count").cast("long").alias("total_episode_aka_rows"))


def top_episodes(m6: DataFrame, n: int = 15) -> DataFrame:
    return top_k(m6, [F.col("num_votes").desc_nulls_last(), F.col("average_rating").desc_nulls_last(),
                      F.asc("episode_tconst")], n).select(
        "episode_tconst", "series_title", "season_number", "episode_number", "episode_title", "average_rating",
        "num_votes", "episode_aka_count")


def localization_coverage(m7: DataFrame) -> DataFrame:
    return m7.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("episode_tconst").alias("localized_episodes"),
        F.count_distinct("region").alias("region_count"), F.count_distinct("language").alias("language_count"),
        F.sum("aka_count").cast("long").alias("total_aka_count"))


def top_locales(m7: DataFrame, n: int = 15) -> DataFrame:
    g = m7.groupBy("region", "language").agg(F.sum("aka_count").cast("long").alias("aka_count"))
    return top_k(g, [F.desc("aka_count"), F.col("region").asc_nulls_last(), F.col("language").asc_nulls_last()], n)


def _series(df: DataFrame, series_name: str) -> DataFrame:
    return df.filter(F.lower(F.col("series_title")) == F.lower(F.lit(series_name)))


def series_coverage(m4: DataFrame, series_name: str) -> DataFrame:
    """Credits of every series with that title (names shared by several series merge)."""
    return _series(m4, series_name).agg(
        F.count_distinct("episode_tconst").alias("episode_count"),
        F.count_distinct("person_nconst").alias("people_count"), F.count(F.lit(1)).alias("credit_rows"))


def series_top_people(m5: DataFrame, series_name: str, n: int = 20) -> DataFrame:
    return top_k(_series(m5, series_name), [F.desc("episode_count"), F.desc("total_episode_votes"),
                                            F.asc("person_nconst"), F.asc("credit_type")], n).select(
        "series_tconst", "person_nconst", "person_name", "credit_type", "episode_count", "season_count",
        "avg_episode_rating", "total_episode_votes")


def series_top_episodes(m6: DataFrame, series_name: str, n: int = 20) -> DataFrame:
    return top_k(_series(m6, series_name), [F.col("num_votes").desc_nulls_last(),
                                            F.col("average_rating").desc_nulls_last(),
                                            F.asc("episode_tconst")], n).select(
        "episode_tconst", "season_number", "episode_number", "episode_title", "average_rating", "num_votes",
        "episode_aka_count", "episode_regions", "episode_languages")


def diary_freshness(m8: DataFrame) -> DataFrame:
    return m8.groupBy("metric_type").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.max("last_refreshed_at").alias("last_refreshed_at")) \
        .orderBy("metric_type")


def _film_groups(diary: DataFrame) -> DataFrame:
    activity = F.coalesce("watched_date", "entry_date")
    return diary.groupBy("film_name", "film_year").agg(
        F.count(F.lit(1)).alias("diary_entries"), round_half_up(F.avg("rating"), 2).alias("avg_rating"),
        F.count_if(F.col("rewatch")).alias("rewatch_count"), F.min(activity).alias("first_watch_date"),
        F.max(activity).alias("last_watch_date"))


def most_logged_films(diary: DataFrame, n: int = 15) -> DataFrame:
    return top_k(_film_groups(diary), [F.desc("diary_entries"), F.col("film_name").asc_nulls_last(),
                                       F.col("film_year").asc_nulls_last()], n)


def top_film_entries(diary: DataFrame) -> DataFrame:
    """Every entry of the most-logged film, newest first.

    The top film is one row (an ordered limit of 1), so the semi-join
    against it is a broadcast of a single row; the year matches null to null.
    """
    rows = rows_of_top_group(diary, ["film_name", "film_year"], null_safe=["film_year"])
    return rows.select(
        "diary_id", F.coalesce("watched_date", "entry_date").alias("activity_date"), "entry_date", "watched_date",
        "film_name", "film_year", "rating", "rewatch", "tags", "letterboxd_uri"
    ).orderBy(F.col("activity_date").desc_nulls_last(), F.desc("diary_id"))
