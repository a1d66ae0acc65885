"""Audits of the raw feeds: what the loaders and marts silently drop or delay.

* Key conflicts: a key that repeats in a dump with different cell values;
  the loader keeps the first line, so the later variants never reach a mart.
* Episode orphans: episodes the series marts leave out, by reason.
* Late diary logs: entries logged long after the watch date, per month of logging.
* Season gaps: series whose season numbers skip values or whose episodes carry
  no season, for catalogue cleanup.
* Dangling ids: ids in one staging table that name no row of the table they
  point to (ratings of unknown titles, credits of unknown people); the marts
  drop such rows in inner joins or leave their names empty.
* Rating drift: titles whose rating or votes differ between two ratings dumps,
  which loads that only insert never pick up.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemart.functions.classify import is_series
from cinemart.functions.cleaning import dump_int, dump_text
from cinemart.functions.lists import split_list
from cinemart.schemas import STAGING, STAGING_KEYS

log = logging.getLogger(__name__)

# How each dump's key is read, as the loaders read it.
_KEY_READERS = {"ordering": dump_int}


def key_conflicts(raw: DataFrame, table: str) -> DataFrame:
    """Keys with more than one distinct row of cells, the first line kept.

    Rows are compared through a hash of all their cells, so no group ever
    holds its rows' text. Two aggregations: per (key, content) first, which
    spreads a key repeated on a third of all lines over many tasks, then per
    key, combined map-side, so the variant count needs no distinct set.
    """
    keys = STAGING_KEYS[table]
    cells = [c for c in STAGING[table].fieldNames() if c not in keys]
    key_exprs = [(_KEY_READERS.get(k, dump_text))(k).alias(k) for k in keys]
    content = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in cells])
    rows = raw.select("line_no", *key_exprs, content.alias("_content")).dropna(subset=keys)
    per_variant = rows.groupBy(*keys, "_content").agg(F.count(F.lit(1)).alias("_lines"),
                                                      F.min("line_no").alias("_first_line"))
    g = per_variant.groupBy(*keys).agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("variants"),
                                       F.min("_first_line").alias("kept_line"))
    g = g.filter(F.col("variants") > 1)
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return g.select(F.lit(table).alias("table_name"), key.alias("key"), "lines", "variants", "kept_line",
                    (F.col("lines") - 1).alias("dropped_lines"))


def all_key_conflicts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, raw in raw_tables.items():
        part = key_conflicts(raw, table)
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_REASONS = ["episode_not_in_titles", "parent_null", "parent_missing", "parent_not_series", "kept"]


def episode_orphans(episode: DataFrame, basics: DataFrame) -> DataFrame:
    """Staging episodes per reason they are kept or left out of the series marts."""
    own = basics.select(F.col("tconst").alias("_own"))
    parents = basics.select(F.col("tconst").alias("_parent"), is_series().alias("_is_series"))
    j = (episode.join(own, episode["tconst"] == own["_own"], "left")
         .join(parents, episode["parent_tconst"] == parents["_parent"], "left"))
    reason = (F.when(F.col("_own").isNull(), "episode_not_in_titles")
              .when(F.col("parent_tconst").isNull(), "parent_null")
              .when(F.col("_parent").isNull(), "parent_missing")
              .when(~F.coalesce(F.col("_is_series"), F.lit(False)), "parent_not_series")
              .otherwise("kept"))
    return j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("episodes"))


def late_logs(diary: DataFrame, min_days: int = 30) -> DataFrame:
    """Per month of logging: entries, those logged ``min_days`` or more after
    the watch date, their share, and the mean and longest delay."""
    delay = F.datediff("entry_date", "watched_date")
    late = delay >= min_days
    g = diary.filter(F.col("entry_date").isNotNull()).groupBy(
        F.date_format("entry_date", "yyyy-MM").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(late).alias("late_entries"),
        F.avg(F.when(late, delay)).alias("_avg_delay"), F.max(F.when(late, delay)).alias("max_delay_days"))
    return g.select("entry_month", "entries", "late_entries",
                    F.round((F.col("late_entries") * 100.0 / F.col("entries")).cast("decimal(38,12)"), 2)
                    .cast("double").alias("late_pct"),
                    F.round(F.col("_avg_delay").cast("decimal(38,12)"), 2).cast("double").alias("avg_delay_days"),
                    "max_delay_days")


def season_gaps(episode: DataFrame, basics: DataFrame) -> DataFrame:
    """Series of the series marts whose seasons skip numbers or whose episodes lack a season.

    Seasons are expected to run from 1 to the highest season seen; season 0
    (specials) and missing season numbers are not part of that run. Per
    series: episodes, episodes without a season, seasons present, the highest
    season, how many of the seasons 1..highest have no episode and the first
    of them.

    The same episodes as the series marts are kept (own title and a series
    parent both exist), but episodes are counted per (parent, season) before
    the parent lookup: the partial aggregation runs map-side, so a series
    holding a third of all episodes reaches the join as one row per season
    and task, and the join, the gap search (a running maximum per series) and
    the final aggregation share one partitioning on the series id.
    """
    own = basics.select(F.col("tconst").alias("_own"))
    e = episode.join(own, episode["tconst"] == own["_own"], "left_semi")
    counted = e.groupBy(F.col("parent_tconst").alias("series_tconst"), "season_number").agg(
        F.count(F.lit(1)).alias("_episodes"))
    parents = basics.filter(is_series()).select(F.col("tconst").alias("series_tconst"),
                                                F.col("primary_title").alias("series_title"))
    per_season = counted.join(parents, "series_tconst", "inner")
    season = F.when(F.col("season_number") >= 1, F.col("season_number"))
    before = Window.partitionBy("series_tconst").orderBy(F.col("season_number").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    prev = F.coalesce(F.max(season).over(before), F.lit(0))
    seasons = per_season.select("series_tconst", "series_title", "season_number", "_episodes",
                                season.alias("_season"),
                                F.when(season > prev + 1, prev + 1).alias("_gap_start"))
    g = seasons.groupBy("series_tconst", "series_title").agg(
        F.sum("_episodes").alias("episodes"),
        F.coalesce(F.sum(F.when(F.col("season_number").isNull(), F.col("_episodes"))), F.lit(0)).cast("long")
        .alias("episodes_without_season"),
        F.count("_season").alias("seasons_present"), F.max("_season").alias("max_season"),
        F.min("_gap_start").alias("first_missing_season"))
    missing = F.coalesce(F.col("max_season"), F.lit(0)) - F.col("seasons_present")
    return g.select("series_tconst", "series_title", "episodes", "episodes_without_season", "seasons_present",
                    "max_season", missing.alias("missing_seasons"), "first_missing_season").filter(
        (F.col("missing_seasons") > 0) | (F.col("episodes_without_season") > 0))


def rating_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Titles in both of two loads of the ratings whose rating or votes differ, and by how much.

    A value that appears or vanishes counts as a difference, with a null change. Logs how many
    titles were compared and the share that differs.
    """
    both = earlier.select("tconst", F.col("average_rating").alias("old_rating"), F.col("num_votes").alias("old_votes")).join(
        later.select("tconst", F.col("average_rating").alias("new_rating"), F.col("num_votes").alias("new_votes")), "tconst")
    differs = ~(F.col("old_rating").eqNullSafe(F.col("new_rating")) & F.col("old_votes").eqNullSafe(F.col("new_votes")))
    compared, changed = both.agg(F.count(F.lit(1)), F.count_if(differs)).first()
    log.info("%d titles compared, %.1f %% of them changed", compared, 100 * changed / max(1, compared))
    return both.where(differs).select(
        "tconst", "old_rating", "new_rating", (F.col("new_rating") - F.col("old_rating")).alias("rating_change"),
        "old_votes", "new_votes", (F.col("new_votes").cast("long") - F.col("old_votes")).alias("votes_change"))


# Id references between staging tables: (table, column, target table, target
# key, whether the column holds a comma list of ids).
ID_REFERENCES = [
    ("title_ratings", "tconst", "title_basics", "tconst", False),
    ("title_crew", "tconst", "title_basics", "tconst", False),
    ("title_crew", "directors", "name_basics", "nconst", True),
    ("title_crew", "writers", "name_basics", "nconst", True),
    ("title_principals", "tconst", "title_basics", "tconst", False),
    ("title_principals", "nconst", "name_basics", "nconst", False),
    ("title_episode", "tconst", "title_basics", "tconst", False),
    ("title_episode", "parent_tconst", "title_basics", "tconst", False),
    ("title_akas", "title_id", "title_basics", "tconst", False),
    ("name_basics", "known_for_titles", "title_basics", "tconst", True),
]


def dangling_ids(staging: dict[str, DataFrame]) -> DataFrame:
    """Per id reference: ids checked, those naming no target row, and how many
    distinct ids dangle. List columns are split on commas and trimmed; empty
    and null ids are not checked.

    Rows are counted per id before the lookup (a map-side partial count), so
    an id carried by a third of all rows reaches the join as one row per task
    and the join sees each id once.
    """
    out = None
    for table, column, target, key, is_list in ID_REFERENCES:
        src = staging[table]
        ids = src.select((F.explode(split_list(column)) if is_list else F.col(column)).alias("_id"))
        per_id = ids.filter(F.col("_id").isNotNull() & (F.col("_id") != "")).groupBy("_id").agg(
            F.count(F.lit(1)).alias("_rows"))
        found = staging[target].select(F.col(key).alias("_id"), F.lit(True).alias("_found"))
        missing = F.col("_found").isNull()
        part = per_id.join(found, "_id", "left").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("checked_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("long").alias("dangling_rows"),
            F.count_if(missing).alias("dangling_ids"))
        part = part.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit(target).alias("target_table"), "checked_rows", "dangling_rows", "dangling_ids")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the raw tables and staging CTEs.
EPISODE_ORPHANS_SQL = """
SELECT CASE WHEN o.tconst IS NULL THEN 'episode_not_in_titles' WHEN e.parent_tconst IS NULL THEN 'parent_null'
            WHEN p.tconst IS NULL THEN 'parent_missing'
            WHEN p.title_type NOT IN ('tvSeries', 'tvMiniSeries') OR p.title_type IS NULL THEN 'parent_not_series'
            ELSE 'kept' END AS reason, count(*) AS episodes
FROM stg_title_episode e LEFT JOIN stg_title_basics o ON o.tconst = e.tconst
LEFT JOIN stg_title_basics p ON p.tconst = e.parent_tconst GROUP BY 1"""
DIARY_LATE_LOGS_SQL = """
SELECT strftime(entry_date, '%Y-%m') AS entry_month, count(*) AS entries,
       count(*) FILTER (WHERE date_diff('day', watched_date, entry_date) >= 30) AS late_entries,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE date_diff('day', watched_date, entry_date) >= 30) / count(*)
                       AS DECIMAL(38,12)), 2) AS DOUBLE) AS late_pct,
       CAST(round(CAST(avg(date_diff('day', watched_date, entry_date))
                           FILTER (WHERE date_diff('day', watched_date, entry_date) >= 30) AS DECIMAL(38,12)), 2)
            AS DOUBLE) AS avg_delay_days,
       max(date_diff('day', watched_date, entry_date))
           FILTER (WHERE date_diff('day', watched_date, entry_date) >= 30) AS max_delay_days
FROM stg_diary WHERE entry_date IS NOT NULL GROUP BY 1"""
TITLE_BASICS_KEY_CONFLICTS_SQL = r"""
SELECT 'title_basics' AS table_name, tconst AS key, count(*) AS lines,
       count(DISTINCT (title_type, primary_title, original_title, is_adult, start_year, end_year, runtime_minutes,
                       genres)) AS variants, min(line_no) AS kept_line, count(*) - 1 AS dropped_lines
FROM (SELECT line_no, NULLIF(tconst, '\N') AS tconst, title_type, primary_title, original_title, is_adult,
             start_year, end_year, runtime_minutes, genres FROM title_basics)
WHERE tconst IS NOT NULL GROUP BY tconst HAVING variants > 1"""
SERIES_SEASON_GAPS_SQL = """
SELECT * FROM (
WITH es AS (
    SELECT e.parent_tconst AS series_tconst, p.primary_title AS series_title, e.season_number
    FROM stg_title_episode e JOIN stg_title_basics o ON o.tconst = e.tconst
    JOIN stg_title_basics p ON p.tconst = e.parent_tconst WHERE p.title_type IN ('tvSeries', 'tvMiniSeries')),
per_series AS (
    SELECT series_tconst, series_title, count(*) AS episodes,
           count(*) FILTER (WHERE season_number IS NULL) AS episodes_without_season,
           count(DISTINCT season_number) FILTER (WHERE season_number >= 1) AS seasons_present,
           max(season_number) FILTER (WHERE season_number >= 1) AS max_season
    FROM es GROUP BY series_tconst, series_title),
present AS (SELECT DISTINCT series_tconst, season_number FROM es WHERE season_number >= 1),
candidates AS (
    SELECT series_tconst, 1 AS season_number FROM per_series
    UNION SELECT series_tconst, season_number + 1 FROM present),
first_missing AS (
    SELECT c.series_tconst, min(c.season_number) AS first_missing_season
    FROM candidates c JOIN per_series s ON s.series_tconst = c.series_tconst
    WHERE c.season_number <= s.max_season
      AND NOT EXISTS (SELECT 1 FROM present p WHERE p.series_tconst = c.series_tconst
                                                AND p.season_number = c.season_number)
    GROUP BY c.series_tconst)
SELECT s.series_tconst, s.series_title, s.episodes, s.episodes_without_season, s.seasons_present, s.max_season,
       coalesce(s.max_season, 0) - s.seasons_present AS missing_seasons, f.first_missing_season
FROM per_series s LEFT JOIN first_missing f ON f.series_tconst = s.series_tconst
WHERE coalesce(s.max_season, 0) - s.seasons_present > 0 OR s.episodes_without_season > 0)"""


def _dangling_sql(table: str, column: str, target: str, key: str, is_list: bool) -> str:
    ids = f"trim(unnest(string_split({column}, ',')))" if is_list else column
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, "
            f"count(*) AS checked_rows, count(*) FILTER (WHERE t.{key} IS NULL) AS dangling_rows, "
            f"count(DISTINCT s.id) FILTER (WHERE t.{key} IS NULL) AS dangling_ids "
            f"FROM (SELECT {ids} AS id FROM stg_{table}) s LEFT JOIN stg_{target} t ON t.{key} = s.id "
            f"WHERE s.id IS NOT NULL AND s.id <> ''")


DANGLING_IDS_SQL = "\nUNION ALL\n".join(_dangling_sql(*ref) for ref in ID_REFERENCES)
