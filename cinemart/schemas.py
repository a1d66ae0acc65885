"""Column lists and types of the staging tables and marts.

Raw inputs are all-string tables; these are the typed shapes the loaders and
mart builders produce, in output order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING = {
    "title_basics": struct([
        ("tconst", S), ("title_type", S), ("primary_title", S), ("original_title", S), ("is_adult", B),
        ("start_year", I), ("end_year", I), ("runtime_minutes", I), ("genres", S)]),
    "title_ratings": struct([("tconst", S), ("average_rating", D), ("num_votes", I)]),
    "name_basics": struct([
        ("nconst", S), ("primary_name", S), ("birth_year", I), ("death_year", I),
        ("primary_profession", S), ("known_for_titles", S)]),
    "title_crew": struct([("tconst", S), ("directors", S), ("writers", S)]),
    "title_principals": struct([
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S), ("characters", S)]),
    "title_episode": struct([("tconst", S), ("parent_tconst", S), ("season_number", I), ("episode_number", I)]),
    "title_akas": struct([
        ("title_id", S), ("ordering", I), ("title", S), ("region", S), ("language", S), ("types", S),
        ("attributes", S), ("is_original_title", B)]),
    "letterboxd_diary": struct([
        ("diary_id", L), ("entry_date", DT), ("film_name", S), ("film_year", I), ("letterboxd_uri", S),
        ("rating", D), ("rewatch", B), ("tags", S), ("watched_date", DT), ("loaded_at", TS)]),
}

# Primary keys of the staging tables.
STAGING_KEYS = {
    "title_basics": ["tconst"],
    "title_ratings": ["tconst"],
    "name_basics": ["nconst"],
    "title_crew": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_episode": ["tconst"],
    "title_akas": ["title_id", "ordering"],
    "letterboxd_diary": ["diary_id"],
}

# Raw input table (one Parquet file or one dump file each) behind every staging table.
RAW_INPUT = {
    "title_basics": "title_basics",
    "title_ratings": "title_ratings",
    "name_basics": "name_basics",
    "title_crew": "title_crew",
    "title_principals": "title_principals",
    "title_episode": "title_episode",
    "title_akas": "title_akas",
    "letterboxd_diary": "film_diary",
}

CATALOGUE_TABLES = [
    "title_basics", "title_ratings", "name_basics", "title_crew",
    "title_principals", "title_episode", "title_akas",
]

# Dump headers (camelCase, as published) and the staging column each one maps to.
DUMP_HEADERS = {
    "title_basics": {
        "tconst": "tconst", "titleType": "title_type", "primaryTitle": "primary_title",
        "originalTitle": "original_title", "isAdult": "is_adult", "startYear": "start_year",
        "endYear": "end_year", "runtimeMinutes": "runtime_minutes", "genres": "genres"},
    "title_ratings": {"tconst": "tconst", "averageRating": "average_rating", "numVotes": "num_votes"},
    "name_basics": {
        "nconst": "nconst", "primaryName": "primary_name", "birthYear": "birth_year",
        "deathYear": "death_year", "primaryProfession": "primary_profession",
        "knownForTitles": "known_for_titles"},
    "title_crew": {"tconst": "tconst", "directors": "directors", "writers": "writers"},
    "title_principals": {
        "tconst": "tconst", "ordering": "ordering", "nconst": "nconst", "category": "category",
        "job": "job", "characters": "characters"},
    "title_episode": {
        "tconst": "tconst", "parentTconst": "parent_tconst", "seasonNumber": "season_number",
        "episodeNumber": "episode_number"},
    "title_akas": {
        "titleId": "title_id", "ordering": "ordering", "title": "title", "region": "region",
        "language": "language", "types": "types", "attributes": "attributes",
        "isOriginalTitle": "is_original_title"},
}

# Diary export header, in file order, and the diary column each one maps to.
DIARY_HEADERS = {
    "Date": "entry_date", "Name": "film_name", "Year": "film_year", "Letterboxd URI": "letterboxd_uri",
    "Rating": "rating", "Rewatch": "rewatch", "Tags": "tags", "Watched Date": "watched_date",
}

MART_NAMES = {
    "titles_enriched": "mart_titles_enriched",
    "movie_credits": "mart_movie_credits",
    "director_credits": "mart_director_credits",
    "episode_credits": "mart_episode_credits",
    "series_people_rollup": "mart_series_people_rollup",
    "episode_enriched": "mart_episode_enriched",
    "series_akas": "mart_series_akas",
    "diary_rollup": "mart_letterboxd_diary",
    "movie_matches": "mart_letterboxd_movie_matches",
}

MOVIE_CREDITS_COLUMNS = [
    "tconst", "primary_title", "original_title", "start_year",
    "directors_nconsts", "directors_names", "actors_nconsts", "actors_names",
    "dop_nconsts", "dop_names", "editor_nconsts", "editor_names",
    "composer_nconsts", "composer_names", "average_rating", "num_votes", "last_refreshed_at",
]


def raw_schema(table: str) -> T.StructType:
    """The landed raw table behind a staging table: ``line_no`` and text cells."""
    names = list(DIARY_HEADERS.values()) if table == "letterboxd_diary" else STAGING[table].fieldNames()
    return T.StructType([T.StructField("line_no", L, True)] + [T.StructField(n, S, True) for n in names])


RAW_SCHEMAS = {RAW_INPUT[t]: raw_schema(t) for t in RAW_INPUT}
