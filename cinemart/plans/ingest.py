"""Loaders: raw dump tables to typed staging tables.

Every catalogue loader applies the shared cell rules, drops or rejects null
keys, keeps the earliest line per key, and inserts only keys that are not
stored yet, so loading the same input twice changes nothing. The diary
loader replaces its table as a whole and numbers entries in file order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemart.functions.cleaning import (
    diary_date, diary_double, diary_int, diary_text, dump_double, dump_int, dump_text, fail_when,
    nonzero_flag, strict_flag, yes_flag,
)
from cinemart.operators.keys import first_in_file, insert_if_absent
from cinemart.operators.serial import with_serial_id
from cinemart.schemas import DIARY_HEADERS, STAGING
from cinemart.sources.raw import require_columns


def _stage(raw: DataFrame, table: str, keys: dict[str, Column], cells: dict[str, Column],
           existing: DataFrame | None, drop_null_keys: bool = False, together: str | None = None) -> DataFrame:
    """Key, de-duplicate, then clean.

    Only the key is derived before the shuffle on it; the other cells are
    cleaned afterwards, in parallel tasks, and only for the surviving row of
    each key. ``together`` names a part of the key whose rows are to share a task.
    """
    r = require_columns(raw, ["line_no", *STAGING[table].fieldNames()], what=table)
    others = [c for c in STAGING[table].fieldNames() if c not in keys]
    keyed = r.select("line_no", *[e.alias(k) for k, e in keys.items()], *others)
    if drop_null_keys:
        keyed = keyed.dropna(subset=list(keys))
    if together:
        keyed = keyed.repartition(together)
    first = first_in_file(keyed, list(keys))
    staged = first.select(*[F.col(c) if c in keys else cells[c].alias(c) for c in STAGING[table].fieldNames()])
    return insert_if_absent(existing, staged, list(keys))


def _required_key(col: str, table: str, extra_check: Column | None = None, extra_message: str = "") -> Column:
    key = dump_text(col)
    checked = fail_when(key.isNull(), f"{table}: null {col}", key)
    if extra_check is not None:
        checked = fail_when(extra_check, f"{table}: {extra_message}", checked)
    return checked


def load_title_basics(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Typed titles, one row per ``tconst``.

    Years and runtime of 0 become null. ``is_adult`` is false for zero, true
    for any other integer; other text, like a null ``tconst``, fails the
    load. The failure is tied to ``tconst`` so every plan that reads the
    table checks it.
    """
    is_adult, bad_flag = nonzero_flag("is_adult")
    keys = {"tconst": _required_key("tconst", "title_basics", bad_flag, "is_adult is not an integer")}
    cells = {
        "title_type": dump_text("title_type"),
        "primary_title": dump_text("primary_title"),
        "original_title": dump_text("original_title"),
        "is_adult": is_adult,
        "start_year": dump_int("start_year", zero_is_null=True),
        "end_year": dump_int("end_year", zero_is_null=True),
        "runtime_minutes": dump_int("runtime_minutes", zero_is_null=True),
        "genres": dump_text("genres"),
    }
    return _stage(raw, "title_basics", keys, cells, existing)


def load_title_ratings(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Ratings outside 0-10 (or NaN) become null and the row stays; 0 votes stay 0."""
    keys = {"tconst": _required_key("tconst", "title_ratings")}
    cells = {"average_rating": dump_double("average_rating", 0.0, 10.0), "num_votes": dump_int("num_votes")}
    return _stage(raw, "title_ratings", keys, cells, existing)


def load_name_basics(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """People, one row per ``nconst``; names are not trimmed."""
    keys = {"nconst": _required_key("nconst", "name_basics")}
    cells = {
        "primary_name": dump_text("primary_name"),
        "birth_year": dump_int("birth_year"),
        "death_year": dump_int("death_year"),
        "primary_profession": dump_text("primary_profession"),
        "known_for_titles": dump_text("known_for_titles"),
    }
    return _stage(raw, "name_basics", keys, cells, existing)


def load_title_crew(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Director and writer lists kept as text, exactly as given."""
    keys = {"tconst": _required_key("tconst", "title_crew")}
    cells = {"directors": dump_text("directors"), "writers": dump_text("writers")}
    return _stage(raw, "title_crew", keys, cells, existing)


def load_title_principals(raw: DataFrame, existing: DataFrame | None = None, by_title: bool = False) -> DataFrame:
    """Credits keyed by (tconst, ordering); rows with a null key part are dropped.

    ``by_title`` brings the credits of a title into one task, for a table in buckets by title.
    """
    keys = {"tconst": dump_text("tconst"), "ordering": dump_int("ordering")}
    cells = {c: dump_text(c) for c in ("nconst", "category", "job", "characters")}
    return _stage(raw, "title_principals", keys, cells, existing, drop_null_keys=True,
                  together="tconst" if by_title else None)


def load_title_episode(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Episode to parent links; a null or dangling parent is kept, season 0 stays 0."""
    keys = {"tconst": dump_text("tconst")}
    cells = {"parent_tconst": dump_text("parent_tconst"), "season_number": dump_int("season_number"),
             "episode_number": dump_int("episode_number")}
    return _stage(raw, "title_episode", keys, cells, existing, drop_null_keys=True)


def load_title_akas(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Localised titles keyed by (title_id, ordering); ``is_original_title`` is 0/1 or null."""
    keys = {"title_id": dump_text("title_id"), "ordering": dump_int("ordering")}
    cells = {c: dump_text(c) for c in ("title", "region", "language", "types", "attributes")}
    cells["is_original_title"] = strict_flag("is_original_title")
    return _stage(raw, "title_akas", keys, cells, existing, drop_null_keys=True)


CATALOGUE_LOADERS = {
    "title_basics": load_title_basics,
    "title_ratings": load_title_ratings,
    "name_basics": load_name_basics,
    "title_crew": load_title_crew,
    "title_principals": load_title_principals,
    "title_episode": load_title_episode,
    "title_akas": load_title_akas,
}


def load_film_diary(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The typed diary, replacing the previous snapshot as a whole.

    Cells are stripped of white space and blank is null. Dates accept
    unpadded months and days; any other text fails the load. Repeated lines
    stay. ``diary_id`` numbers rows 1, 2, 3... in file order.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    r = require_columns(raw, ["line_no", *DIARY_HEADERS.values()], what="film_diary")
    typed = r.select(
        "line_no",
        diary_date("entry_date", "entry_date").alias("entry_date"),
        diary_text("film_name").alias("film_name"),
        diary_int("film_year").alias("film_year"),
        diary_text("letterboxd_uri").alias("letterboxd_uri"),
        diary_double("rating").alias("rating"),
        yes_flag("rewatch").alias("rewatch"),
        diary_text("tags").alias("tags"),
        diary_date("watched_date", "watched_date").alias("watched_date"),
    )
    numbered = with_serial_id(typed, "line_no", "diary_id")
    return numbered.select(
        "diary_id", "entry_date", "film_name", "film_year", "letterboxd_uri", "rating", "rewatch", "tags",
        "watched_date", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


# Reference SQL (DuckDB) for the staging tables, written from the loading rules
# directly; each is a CTE body over the raw table of the same name.
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_TXT = r"NULLIF({c}, '\N')"


def _sql_int(c: str, zero_null: bool = False) -> str:
    t = _TRIM.format(c=_TXT.format(c=c))
    expr = f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    return f"NULLIF({expr}, 0)" if zero_null else expr


def _sql_dbl(c: str) -> str:
    t = _TRIM.format(c=_TXT.format(c=c))
    v = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"CASE WHEN {v} BETWEEN 0 AND 10 THEN {v} END"


def _sql_txt(c: str) -> str:
    return _TXT.format(c=c)


def _dedup(cols: str, src: str, keys: str, where: str = "") -> str:
    return (f"SELECT {', '.join(n for n in (x.split(' AS ')[-1].strip() for x in cols.split(',,')))} FROM ("
            f"SELECT {cols.replace(',,', ',')}, row_number() OVER (PARTITION BY {keys} ORDER BY line_no) AS rn_ "
            f"FROM {src}) s WHERE rn_ = 1 {('AND ' + where) if where else ''}")


STAGING_TITLE_BASICS_SQL = _dedup(
    f"{_sql_txt('tconst')} AS tconst,, {_sql_txt('title_type')} AS title_type,, "
    f"{_sql_txt('primary_title')} AS primary_title,, {_sql_txt('original_title')} AS original_title,, "
    f"CASE WHEN {_sql_txt('is_adult')} IS NULL THEN NULL "
    f"ELSE NOT regexp_full_match({_TRIM.format(c=_sql_txt('is_adult'))}, '[+-]?0+') END AS is_adult,, "
    f"{_sql_int('start_year', True)} AS start_year,, {_sql_int('end_year', True)} AS end_year,, "
    f"{_sql_int('runtime_minutes', True)} AS runtime_minutes,, {_sql_txt('genres')} AS genres",
    "title_basics", _sql_txt("tconst"))

STAGING_TITLE_RATINGS_SQL = _dedup(
    f"{_sql_txt('tconst')} AS tconst,, {_sql_dbl('average_rating')} AS average_rating,, "
    f"{_sql_int('num_votes')} AS num_votes",
    "title_ratings", _sql_txt("tconst"))

STAGING_NAME_BASICS_SQL = _dedup(
    f"{_sql_txt('nconst')} AS nconst,, {_sql_txt('primary_name')} AS primary_name,, "
    f"{_sql_int('birth_year')} AS birth_year,, {_sql_int('death_year')} AS death_year,, "
    f"{_sql_txt('primary_profession')} AS primary_profession,, {_sql_txt('known_for_titles')} AS known_for_titles",
    "name_basics", _sql_txt("nconst"))

STAGING_TITLE_CREW_SQL = _dedup(
    f"{_sql_txt('tconst')} AS tconst,, {_sql_txt('directors')} AS directors,, {_sql_txt('writers')} AS writers",
    "title_crew", _sql_txt("tconst"))

STAGING_TITLE_PRINCIPALS_SQL = _dedup(
    f"{_sql_txt('tconst')} AS tconst,, {_sql_int('ordering')} AS ordering,, {_sql_txt('nconst')} AS nconst,, "
    f"{_sql_txt('category')} AS category,, {_sql_txt('job')} AS job,, {_sql_txt('characters')} AS characters",
    f"(SELECT * FROM title_principals WHERE {_sql_txt('tconst')} IS NOT NULL AND {_sql_int('ordering')} IS NOT NULL)",
    f"{_sql_txt('tconst')}, {_sql_int('ordering')}")

STAGING_TITLE_EPISODE_SQL = _dedup(
    f"{_sql_txt('tconst')} AS tconst,, {_sql_txt('parent_tconst')} AS parent_tconst,, "
    f"{_sql_int('season_number')} AS season_number,, {_sql_int('episode_number')} AS episode_number",
    f"(SELECT * FROM title_episode WHERE {_sql_txt('tconst')} IS NOT NULL)", _sql_txt("tconst"))

STAGING_TITLE_AKAS_SQL = _dedup(
    f"{_sql_txt('title_id')} AS title_id,, {_sql_int('ordering')} AS ordering,, {_sql_txt('title')} AS title,, "
    f"{_sql_txt('region')} AS region,, {_sql_txt('language')} AS language,, {_sql_txt('types')} AS types,, "
    f"{_sql_txt('attributes')} AS attributes,, "
    f"CASE {_TRIM.format(c=_sql_txt('is_original_title'))} WHEN '0' THEN false WHEN '1' THEN true END "
    f"AS is_original_title",
    f"(SELECT * FROM title_akas WHERE {_sql_txt('title_id')} IS NOT NULL AND {_sql_int('ordering')} IS NOT NULL)",
    f"{_sql_txt('title_id')}, {_sql_int('ordering')}")


def _sql_diary_txt(c: str) -> str:
    return f"NULLIF({_TRIM.format(c=c)}, '')"


def _sql_diary_date(c: str) -> str:
    return f"CAST(strptime({_sql_diary_txt(c)}, '%Y-%m-%d') AS DATE)"


STAGING_DIARY_SQL = (
    "SELECT row_number() OVER (ORDER BY line_no) AS diary_id, "
    f"{_sql_diary_date('entry_date')} AS entry_date, {_sql_diary_txt('film_name')} AS film_name, "
    f"CASE WHEN regexp_full_match({_sql_diary_txt('film_year')}, '[0-9]+') "
    f"THEN TRY_CAST({_sql_diary_txt('film_year')} AS INTEGER) END AS film_year, "
    f"{_sql_diary_txt('letterboxd_uri')} AS letterboxd_uri, "
    f"CASE WHEN regexp_full_match({_sql_diary_txt('rating')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({_sql_diary_txt('rating')} AS DOUBLE) END AS rating, "
    f"coalesce(lower({_sql_diary_txt('rewatch')}) IN ('yes', 'true', '1', 'y'), false) AS rewatch, "
    f"{_sql_diary_txt('tags')} AS tags, {_sql_diary_date('watched_date')} AS watched_date "
    "FROM film_diary")

# CTE name -> body, in dependency order.
STAGING_SQL = {
    "stg_title_basics": STAGING_TITLE_BASICS_SQL,
    "stg_title_ratings": STAGING_TITLE_RATINGS_SQL,
    "stg_name_basics": STAGING_NAME_BASICS_SQL,
    "stg_title_crew": STAGING_TITLE_CREW_SQL,
    "stg_title_principals": STAGING_TITLE_PRINCIPALS_SQL,
    "stg_title_episode": STAGING_TITLE_EPISODE_SQL,
    "stg_title_akas": STAGING_TITLE_AKAS_SQL,
    "stg_diary": STAGING_DIARY_SQL,
}
