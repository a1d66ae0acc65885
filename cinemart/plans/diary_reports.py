"""Reports over the viewing diary and its rollup mart.

``year`` filters on the calendar year of the activity date (watched date,
else entry date) and must lie in 1870-2100; limits must be positive.
Averages are rounded half away from zero to 2 places.
"""

from __future__ import annotations

import random as _random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.functions.numeric import pct, round_half_up
from cinemart.operators.aggregates import groups_without
from cinemart.operators.ordering import random_k, require_positive, require_year, top_k
from cinemart.plans.marts import diary_tags

def activity():
    return F.coalesce(F.col("watched_date"), F.col("entry_date"))


def diary_scope(diary: DataFrame, year: int | None = None, film_year: int | None = None,
                film_name: str | None = None) -> DataFrame:
    """Adds ``activity_date`` and applies the optional filters (all ANDed)."""
    require_year(year)
    d = diary.withColumn("activity_date", activity())
    if year is not None:
        d = d.filter(F.year("activity_date") == int(year))
    if film_year is not None:
        d = d.filter(F.col("film_year") == int(film_year))
    if film_name is not None:
        d = d.filter(F.lower(F.trim(F.col("film_name"))) == F.lower(F.trim(F.lit(film_name))))
    return d


def _months(m8: DataFrame, year: int | None) -> DataFrame:
    require_year(year)
    months = m8.filter(F.col("metric_type") == "watched_month")
    if year is not None:
        months = months.filter(F.col("metric_key").startswith(f"{int(year)}-"))
    return months


def overview(m8: DataFrame) -> DataFrame:
    return m8.filter(F.col("metric_type") == "overall").select(
        "metric_type", "metric_key", "films_logged", "unique_titles",
        round_half_up("avg_rating", 2).alias("avg_rating"), "rewatch_count", "first_watch_date", "last_watch_date")


def monthly(m8: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    limit = require_positive(limit)
    m = _months(m8, year).select(
        F.col("metric_key").alias("watched_month"), "films_logged", "unique_titles",
        round_half_up("avg_rating", 2).alias("avg_rating"), "rewatch_count")
    return top_k(m, [F.desc("watched_month")], limit)


def _measures(title_distinct=None):
    return [F.count(F.lit(1)).cast("int").alias("films_logged"),
            F.count_distinct(F.coalesce("letterboxd_uri", "film_name")).cast("int").alias("unique_titles"),
            round_half_up(F.avg("rating"), 2).alias("avg_rating"),
            F.count_if(F.col("rewatch")).cast("int").alias("rewatch_count")]


def top_tags(diary: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    """Tags from the raw diary (not cut), with the rollup's four measures."""
    limit = require_positive(limit)
    d = diary_scope(diary, year).select(F.explode(diary_tags()).alias("tag"), "letterboxd_uri", "film_name",
                                        "rating", "rewatch")
    g = d.groupBy("tag").agg(*_measures())
    return top_k(g, [F.desc("films_logged"), F.asc("tag")], limit)


def top_film_years(diary: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    limit = require_positive(limit)
    d = diary_scope(diary, year).filter(F.col("film_year").isNotNull())
    g = d.groupBy("film_year").agg(*_measures())
    return top_k(g, [F.col("avg_rating").desc_nulls_last(), F.desc("films_logged"), F.asc("film_year")], limit) \
        .select("film_year", "films_logged", "unique_titles", "avg_rating", "rewatch_count")


def rewatch_months(m8: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    limit = require_positive(limit)
    m = _months(m8, year).select(
        F.col("metric_key").alias("watched_month"), "films_logged", "rewatch_count",
        pct(F.col("rewatch_count"), F.col("films_logged"), 1).alias("rewatch_pct"))
    return top_k(m, [F.desc("rewatch_count"), F.desc("watched_month")], limit)


def year_overview(diary: DataFrame, year: int) -> DataFrame:
    """One row for one activity year; with no entries, zeros and nulls.

    Distinct titles here are name-and-year pairs, unlike the rollup.
    """
    if year is None:
        raise ValueError("year is required")
    d = diary_scope(diary, year)
    pair = F.concat(F.coalesce("film_name", F.lit("")), F.lit("|"),
                    F.coalesce(F.col("film_year").cast("string"), F.lit("")))
    return d.agg(
        F.count(F.lit(1)).alias("films_logged"), F.count_distinct(pair).alias("unique_titles"),
        round_half_up(F.avg("rating"), 2).alias("avg_rating"), F.count_if(F.col("rewatch")).alias("rewatch_count"),
        F.min("activity_date").alias("first_watch_date"), F.max("activity_date").alias("last_watch_date"),
    ).select(F.lit(str(int(year))).alias("watched_year"), "films_logged", "unique_titles", "avg_rating",
             F.coalesce("rewatch_count", F.lit(0)).cast("long").alias("rewatch_count"),
             "first_watch_date", "last_watch_date")


def newest_first():
    return [F.col("activity_date").desc_nulls_last(), F.col("diary_id").desc()]

ENTRY_COLUMNS = ["diary_id", "activity_date", "entry_date", "watched_date", "film_name", "film_year", "rating",
                 "rewatch", "tags", "letterboxd_uri"]


def recent_entries(diary: DataFrame, year: int | None = None, film_year: int | None = None,
                   limit: int = 20) -> DataFrame:
    limit = require_positive(limit)
    d = diary_scope(diary, year, film_year)
    return top_k(d, newest_first(), limit).select(
        "diary_id", "activity_date", "film_name", "film_year", "rating", "rewatch", "tags")


def film_year_entries(diary: DataFrame, film_year: int) -> DataFrame:
    if film_year is None:
        raise ValueError("film_year is required")
    return diary_scope(diary, film_year=film_year).orderBy(*newest_first()).select(*ENTRY_COLUMNS)


def movie_entries(diary: DataFrame, film_name: str | DataFrame, film_year: int | None = None) -> DataFrame:
    """Every entry of one film, matched on its trimmed, lower-cased name.

    ``film_name`` may be text or a one-row DataFrame with a ``film_name``
    column (for a name that is itself computed).
    """
    if film_name is None or (isinstance(film_name, str) and not film_name.strip()):
        raise ValueError("film_name is required")
    if isinstance(film_name, str):
        d = diary_scope(diary, film_year=film_year, film_name=film_name)
    else:
        d = diary_scope(diary, film_year=film_year)
        wanted = film_name.select(F.lower(F.trim(F.col("film_name"))).alias("_name"))
        # Unknown size: adaptive execution broadcasts the names once measured small.
        d = d.join(wanted, F.lower(F.trim(d["film_name"])) == wanted["_name"], "left_semi")
    return d.orderBy(*newest_first()).select(*ENTRY_COLUMNS)


def most_logged_film(diary: DataFrame) -> DataFrame:
    """The single (film_name, film_year) with most entries, as a one-row DataFrame."""
    counts = diary.groupBy("film_name", "film_year").agg(F.count(F.lit(1)).alias("_n"))
    return top_k(counts, [F.desc("_n"), F.col("film_name").asc_nulls_last(), F.col("film_year").asc_nulls_last()],
                 1).select("film_name", "film_year")


def never_rewatched(diary: DataFrame, year: int | None = None, film_year: int | None = None,
                    limit: int = 20) -> DataFrame:
    """Name-and-year groups with no rewatch; filters apply before grouping."""
    limit = require_positive(limit)
    d = diary_scope(diary, year, film_year).filter(F.trim(F.col("film_name")) != "")
    g = groups_without(d, ["film_name", "film_year"], F.col("rewatch"), {
        "diary_entries": F.count(F.lit(1)).cast("int"), "avg_rating": round_half_up(F.avg("rating"), 2),
        "first_watch_date": F.min("activity_date"), "last_watch_date": F.max("activity_date")})
    return top_k(g, [F.col("last_watch_date").desc_nulls_last(), F.desc("diary_entries"), F.asc("film_name"),
                     F.col("film_year").asc_nulls_last()], limit)


SORT_FIELDS = ["films_logged", "unique_titles", "avg_rating", "rewatch_count", "metric_key"]


def metrics_browse(m8: DataFrame, metric_type: str = "all", metric_key: str | None = None, limit: int = 25,
                   random: bool = True, sort_by: str = "films_logged", ascending: bool = False,
                   seed: int | str | None = None) -> DataFrame:
    """Filter the rollup, then either sample ``limit`` rows and sort them, or
    sort and keep the first ``limit``. Nulls sort as -1 and text lower-cased."""
    limit = require_positive(limit)
    if sort_by not in SORT_FIELDS:
        raise ValueError(f"sort_by must be one of {', '.join(SORT_FIELDS)}")
    rows = m8
    if metric_type and metric_type != "all":
        rows = rows.filter(F.col("metric_type") == metric_type)
    if metric_key is not None:
        rows = rows.filter(F.col("metric_key") == metric_key)
    rows = rows.select("metric_type", "metric_key", "films_logged", "unique_titles", "avg_rating",
                       "rewatch_count", "first_watch_date", "last_watch_date")
    if sort_by == "metric_key":
        primary = F.lower(F.coalesce(F.col("metric_key"), F.lit("-1")))
    else:
        primary = F.coalesce(F.col(sort_by).cast("double"), F.lit(-1.0))
    secondary = F.lower(F.coalesce(F.col("metric_key"), F.lit("-1")))
    order = [primary.asc(), secondary.asc()] if ascending else [primary.desc(), secondary.desc()]
    if random:
        if seed is None:
            seed = _random.getrandbits(63)
        rows = random_k(rows.withColumn("_key", F.concat_ws("::", "metric_type", "metric_key")), limit, "_key",
                        seed).drop("_key")
        return rows.orderBy(*order)
    return top_k(rows, order, limit)


# Reference SQL (DuckDB) over the mart and staging CTEs.
def _r(expr: str, places: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {places}) AS DOUBLE)"


_MEASURES_SQL = (f"CAST(count(*) AS INTEGER) AS films_logged, "
                 f"CAST(count(DISTINCT coalesce(letterboxd_uri, film_name)) AS INTEGER) AS unique_titles, "
                 f"{_r('avg(rating)')} AS avg_rating, CAST(count(*) FILTER (WHERE rewatch) AS INTEGER) AS rewatch_count")
DIARY_OVERVIEW_SQL = (f"SELECT metric_type, metric_key, films_logged, unique_titles, {_r('avg_rating')} AS avg_rating, "
                      f"rewatch_count, first_watch_date, last_watch_date FROM mart_letterboxd_diary "
                      f"WHERE metric_type = 'overall'")
DIARY_MONTHLY_SQL = (f"SELECT metric_key AS watched_month, films_logged, unique_titles, {_r('avg_rating')} AS avg_rating, "
                     f"rewatch_count FROM mart_letterboxd_diary WHERE metric_type = 'watched_month' "
                     f"ORDER BY 1 DESC LIMIT 20")
DIARY_TOP_TAGS_SQL = (f"SELECT tag, {_MEASURES_SQL} FROM m8_tags GROUP BY tag ORDER BY films_logged DESC, tag LIMIT 20")
DIARY_TOP_FILM_YEARS_SQL = (f"SELECT film_year, {_MEASURES_SQL} FROM stg_diary WHERE film_year IS NOT NULL "
                            f"GROUP BY film_year ORDER BY avg_rating DESC NULLS LAST, films_logged DESC, film_year "
                            f"LIMIT 20")
DIARY_REWATCH_MONTHS_SQL = (f"SELECT metric_key AS watched_month, films_logged, rewatch_count, "
                            f"{_r('100.0 * rewatch_count / NULLIF(films_logged, 0)', 1)} AS rewatch_pct "
                            f"FROM mart_letterboxd_diary WHERE metric_type = 'watched_month' "
                            f"ORDER BY rewatch_count DESC, watched_month DESC LIMIT 20")
DIARY_YEAR_OVERVIEW_SQL = (f"SELECT '2024' AS watched_year, count(*) AS films_logged, "
                           f"count(DISTINCT coalesce(film_name, '') || '|' || coalesce(CAST(film_year AS VARCHAR), '')) "
                           f"AS unique_titles, {_r('avg(rating)')} AS avg_rating, "
                           f"count(*) FILTER (WHERE rewatch) AS rewatch_count, min(activity_date) AS first_watch_date, "
                           f"max(activity_date) AS last_watch_date FROM m8_diary WHERE year(activity_date) = 2024")
DIARY_RECENT_ENTRIES_SQL = ("SELECT diary_id, activity_date, film_name, film_year, rating, rewatch, tags FROM m8_diary "
                            "ORDER BY activity_date DESC NULLS LAST, diary_id DESC LIMIT 20")
_ENTRY_SQL = ("diary_id, activity_date, entry_date, watched_date, film_name, film_year, rating, rewatch, tags, "
              "letterboxd_uri")
DIARY_FILM_YEAR_ENTRIES_SQL = (f"SELECT {_ENTRY_SQL} FROM m8_diary WHERE film_year = 1999 "
                               f"ORDER BY activity_date DESC NULLS LAST, diary_id DESC")
DIARY_MOVIE_ENTRIES_SQL = (f"SELECT {_ENTRY_SQL} FROM m8_diary WHERE lower(trim(film_name)) = ("
                           f"SELECT lower(trim(film_name)) FROM stg_diary GROUP BY film_name, film_year "
                           f"ORDER BY count(*) DESC, film_name NULLS LAST, film_year NULLS LAST LIMIT 1) "
                           f"ORDER BY activity_date DESC NULLS LAST, diary_id DESC")
DIARY_NEVER_REWATCHED_SQL = (f"SELECT film_name, film_year, CAST(count(*) AS INTEGER) AS diary_entries, "
                             f"{_r('avg(rating)')} AS avg_rating, min(activity_date) AS first_watch_date, "
                             f"max(activity_date) AS last_watch_date FROM m8_diary WHERE trim(film_name) <> '' "
                             f"GROUP BY film_name, film_year HAVING count(*) FILTER (WHERE rewatch) = 0 "
                             f"ORDER BY last_watch_date DESC NULLS LAST, diary_entries DESC, film_name, film_year "
                             f"LIMIT 20")
DIARY_METRICS_BROWSE_SQL = ("SELECT metric_type, metric_key, films_logged, unique_titles, avg_rating, rewatch_count, "
                            "first_watch_date, last_watch_date FROM mart_letterboxd_diary "
                            "ORDER BY coalesce(CAST(films_logged AS DOUBLE), -1) DESC, "
                            "lower(coalesce(metric_key, '-1')) DESC LIMIT 25")
