"""The nine marts: denormalised tables rebuilt in full from staging tables.

Design notes for large inputs:

* Credits are semi-joined to movies or episodes before anything else, so the
  wide principals table is cut to the titles a mart needs in its first shuffle.
* Role lists are built in one pass over principals: each credit carries role
  flags and one aggregation collects all ten lists.
* Aggregations that follow a join on the same key reuse its partitioning, and
  distinct counts are planned as two-level partial aggregations, so a hot
  group (a long-running series, a prolific host) never lands in one task.
* Title matching explodes each movie's lower-cased titles into join keys and
  reduces the movie side to one best candidate per (year, title key) before
  joining the diary, so no diary entry is paired with all of its candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.functions.classify import (
    era, is_actor, is_composer, is_dop, is_editor, is_movie, is_series, rating_bucket,
)
from cinemart.functions.lists import sorted_distinct_join, split_list
from cinemart.operators.keys import best_per_key
from cinemart.operators.lookups import lookup, with_optional_ratings


def _stamp(refreshed_at: dt.datetime | None):
    when = refreshed_at or dt.datetime.now(dt.timezone.utc)
    return F.lit(when).cast("timestamp").alias("last_refreshed_at")


def titles_enriched(basics: DataFrame, ratings: DataFrame, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Every title with its rating, a rating bucket and a release era.

    Should a key repeat, the basics row with the latest year and the ratings
    row with most votes, then highest rating, are kept.
    """
    b = best_per_key(basics, ["tconst"], [F.col("start_year").desc_nulls_last()])
    r = best_per_key(ratings.select("tconst", "average_rating", "num_votes"), ["tconst"],
                     [F.col("num_votes").desc_nulls_last(), F.col("average_rating").desc_nulls_last()])
    j = b.join(r, "tconst", "left")
    return j.select(
        "tconst", "primary_title", "original_title", "title_type", "start_year", "end_year", "runtime_minutes",
        "genres", "is_adult", "average_rating", "num_votes",
        rating_bucket("average_rating").alias("rating_bucket"), era("start_year").alias("era"),
        _stamp(refreshed_at))


def with_current_ratings(titles_mart: DataFrame, ratings: DataFrame,
                         refreshed_at: dt.datetime | None = None) -> DataFrame:
    """The enriched titles mart with these ratings; rows they don't change keep their refresh time."""
    joined = titles_mart.join(ratings.select("tconst", F.struct("average_rating", "num_votes").alias("_now")), "tconst", "left")
    stale = ~(F.col("average_rating").eqNullSafe(F.col("_now.average_rating"))
              & F.col("num_votes").eqNullSafe(F.col("_now.num_votes")))
    return joined.withColumn("last_refreshed_at", F.when(stale, _stamp(refreshed_at)).otherwise(F.col("last_refreshed_at"))) \
        .withColumns({"average_rating": F.col("_now.average_rating"), "num_votes": F.col("_now.num_votes")}) \
        .withColumn("rating_bucket", rating_bucket("average_rating")).select(*titles_mart.columns)


def movies(basics: DataFrame) -> DataFrame:
    return basics.filter(is_movie()).select("tconst", "primary_title", "original_title", "start_year")


def crew_people(crew: DataFrame, column: str, role: str) -> DataFrame:
    """One row per element of a crew list (split on commas, trimmed, repeats kept)."""
    return crew.select("tconst", F.explode(split_list(column)).alias("nconst"), F.lit(role).alias("role"))


ROLE_FLAGS = ["director", "actor", "dop", "editor", "composer"]


def movie_role_credits(crew: DataFrame, principals: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """(tconst, nconst) per credit with a flag for each role it fills.

    Directors come from the crew lists only; the other four roles from
    principals with a person id. One principals row may fill several roles.
    """
    directors = (crew.join(movie_ids, "tconst", "left_semi")
                 .select("tconst", F.explode(split_list("directors")).alias("nconst"))
                 .select("tconst", "nconst", F.lit(True).alias("director"), F.lit(False).alias("actor"),
                         F.lit(False).alias("dop"), F.lit(False).alias("editor"), F.lit(False).alias("composer")))
    tagged = (principals.filter(F.col("nconst").isNotNull())
              .select("tconst", "nconst", F.lit(False).alias("director"), is_actor().alias("actor"),
                      is_dop().alias("dop"), is_editor().alias("editor"), is_composer().alias("composer"))
              .filter(F.col("actor") | F.col("dop") | F.col("editor") | F.col("composer"))
              .join(movie_ids, "tconst", "left_semi"))
    return directors.unionByName(tagged)


def credit_lists(movie_ids: DataFrame, crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Sorted id and name lists of five roles for the given movies that have any credit.

    Id lists and name lists are de-duplicated separately, so namesakes
    collapse and people without a name are left out of the name list.
    """
    credits = movie_role_credits(crew, principals, movie_ids.select("tconst"))
    named = lookup(credits, names, "nconst", "nconst", {"primary_name": "primary_name"})
    aggs = []
    for role in ROLE_FLAGS:
        aggs.append(F.collect_set(F.when(F.col(role), F.col("nconst"))).alias(f"_{role}_ids"))
        aggs.append(F.collect_set(F.when(F.col(role), F.col("primary_name"))).alias(f"_{role}_names"))
    lists = named.groupBy("tconst").agg(*aggs)
    prefix = {"director": "directors", "actor": "actors", "dop": "dop", "editor": "editor", "composer": "composer"}
    return lists.select("tconst", *(
        sorted_distinct_join(F.col(f"_{role}_{kind}"), sep).alias(f"{prefix[role]}_{suffix}")
        for role in ROLE_FLAGS
        for kind, sep, suffix in (("ids", ",", "nconsts"), ("names", ", ", "names"))))


def movie_credits(basics: DataFrame, crew: DataFrame, principals: DataFrame, names: DataFrame,
                  ratings: DataFrame | None = None, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """One row per movie with the lists of its credits; null lists for roles without a credit."""
    m = movies(basics)
    lists = credit_lists(m, crew, principals, names)
    j = with_optional_ratings(m.join(lists, "tconst", "left"), ratings)
    return j.select("tconst", "primary_title", "original_title", "start_year", *lists.columns[1:],
                    "average_rating", "num_votes", _stamp(refreshed_at))


def director_credits(basics: DataFrame, crew: DataFrame, principals: DataFrame, names: DataFrame,
                     ratings: DataFrame | None = None, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Director and cinematographer partnerships with per-pair totals.

    Each movie's directors (repeats kept) pair with its distinct
    cinematographers, or with a null one when it has none. A director listed
    twice counts the movie once but its votes and rating twice.
    """
    m = with_optional_ratings(basics.filter(is_movie()).select("tconst", "start_year"), ratings)
    directors = (crew.select("tconst", F.explode(split_list("directors")).alias("director_nconst"))
                 .join(m, "tconst", "inner"))
    dops = (principals.filter(F.col("nconst").isNotNull() & is_dop())
            .select("tconst", F.col("nconst").alias("dop_nconst")).distinct())
    pairs = directors.join(dops, "tconst", "left")
    # Two levels: per pair and movie first (a director listed twice keeps
    # both rows in the sums), then per pair, so counting distinct movies is a
    # plain count and no aggregation carries a distinct set.
    per_movie = pairs.groupBy("director_nconst", "dop_nconst", "tconst").agg(
        F.sum("average_rating").alias("_rating_sum"), F.count("average_rating").alias("_rating_n"),
        F.sum("num_votes").alias("_votes"), F.min("start_year").alias("_year"))
    agg = per_movie.groupBy("director_nconst", "dop_nconst").agg(
        F.count(F.lit(1)).cast("int").alias("movie_count"),
        F.try_divide(F.sum("_rating_sum"), F.sum("_rating_n").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.min("_year").alias("first_movie_year"),
        F.max("_year").alias("last_movie_year"))
    agg = lookup(agg, names, "director_nconst", "nconst", {"primary_name": "director_name"})
    # Movies without a cinematographer are many: a key per director that names
    # nobody keeps them from meeting in one task.
    no_one = F.concat(F.lit("none for "), F.coalesce("director_nconst", F.lit("")))
    agg = agg.withColumn("_dop_key", F.coalesce("dop_nconst", no_one))
    agg = lookup(agg, names, "_dop_key", "nconst", {"primary_name": "dop_name"})
    return agg.select("director_nconst", "director_name", "dop_nconst", "dop_name", "movie_count", "avg_rating",
                      "total_votes", "first_movie_year", "last_movie_year", _stamp(refreshed_at))


def episodes_with_series(episode: DataFrame, basics: DataFrame) -> DataFrame:
    """Episodes whose own title and parent series both exist.

    Orphans and parents that are not a series are dropped; the episode's
    own title type is not checked.
    """
    # Two lookups on different keys: the parent first, while rows are short, then the
    # episode's own id, by which the marts go on to join ratings, credits and localised titles.
    # Built from raw dumps each reads the de-duplicated titles; in a refresh
    # both read the stored staging table.
    b = basics.select("tconst", "title_type", "primary_title", "start_year", "runtime_minutes", "genres")
    own = b.select(F.col("tconst").alias("episode_tconst"), F.col("primary_title").alias("episode_title"),
                   "start_year", "runtime_minutes", "genres")
    parents = b.filter(is_series()).select(F.col("tconst").alias("series_tconst"),
                                           F.col("primary_title").alias("series_title"))
    e = episode.select(F.col("tconst").alias("episode_tconst"), F.col("parent_tconst").alias("series_tconst"),
                       "season_number", "episode_number")
    return e.join(parents, "series_tconst", "inner").join(own, "episode_tconst", "inner")


def episode_credits(basics: DataFrame, episode: DataFrame, principals: DataFrame, crew: DataFrame,
                    names: DataFrame, ratings: DataFrame | None = None,
                    refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Every person credited on every series episode.

    Principals give ``credit_type = lower(category)``; crew lists give
    directors and writers with null job and characters. Empty people are
    dropped and identical credits collapse, so a writer in both sources with
    a job appears twice.
    """
    eps = with_optional_ratings(episodes_with_series(episode, basics), ratings, key="episode_tconst")
    eps = eps.select("episode_tconst", "series_tconst", "series_title", "episode_title", "season_number",
                     "episode_number", "average_rating", "num_votes")
    null_s = F.lit(None).cast("string")
    from_principals = principals.select(F.col("tconst"), F.col("nconst").alias("person_nconst"),
                                        F.lower("category").alias("credit_type"), "job", "characters")
    from_crew = [crew.select("tconst", F.explode(split_list(col)).alias("person_nconst"),
                             F.lit(kind).alias("credit_type"), null_s.alias("job"), null_s.alias("characters"))
                 for col, kind in (("directors", "director"), ("writers", "writer"))]
    credits = from_principals.unionByName(from_crew[0]).unionByName(from_crew[1])
    credits = credits.filter(F.col("person_nconst").isNotNull() & (F.col("person_nconst") != ""))
    keyed = (credits.withColumnRenamed("tconst", "episode_tconst")
             .join(eps, "episode_tconst", "inner")
             .distinct())
    named = lookup(keyed, names, "person_nconst", "nconst", {"primary_name": "person_name"})
    return named.select("series_tconst", "series_title", "episode_tconst", "episode_title", "season_number",
                        "episode_number", "person_nconst", "person_name", "credit_type", "job", "characters",
                        "average_rating", "num_votes", _stamp(refreshed_at))


#: Series with more credits than this are long-running: one person's credits on them are shared out over many tasks.
LONG_RUNNING = 100_000


def series_people_rollup(episode_credits_mart: DataFrame, refreshed_at: dt.datetime | None = None,
                         by_person: bool = False) -> DataFrame:
    """One row per series, person and credit type with episode and season totals.

    Measures are over the credit rows, so an episode with two rows for one
    person counts once in ``episode_count`` but its votes twice.

    Most groups are a single credit, which no task can combine before a
    shuffle, so each credit is shuffled once, straight to its group. Only those
    of long-running series are first combined per episode in other tasks. The
    mart is read three times: store it first.

    With ``by_person`` the mart is stored in buckets by person, which hold every group
    whole and share out long-running series, so nothing is shuffled.
    """
    if by_person:
        return _people_totals(episode_credits_mart).withColumn("last_refreshed_at", _stamp(refreshed_at))
    sizes = episode_credits_mart.groupBy("series_tconst").agg(F.count(F.lit(1)).alias("_credits"))
    # At most one row per LONG_RUNNING credits.
    long_running = F.broadcast(sizes.where(F.col("_credits") > LONG_RUNNING).select("series_tconst"))
    others = episode_credits_mart.join(long_running, "series_tconst", "left_anti")
    together = others.select(*ROLLUP_READS).repartition("series_tconst", "person_nconst", "credit_type")
    spread = episode_credits_mart.join(long_running, "series_tconst", "left_semi")
    return _people_totals(together).unionByName(_people_totals(spread)).withColumn("last_refreshed_at", _stamp(refreshed_at))


ROLLUP_READS = ["series_tconst", "series_title", "person_nconst", "person_name", "credit_type", "episode_tconst",
                "season_number", "episode_number", "average_rating", "num_votes"]


def _people_totals(credits: DataFrame) -> DataFrame:
    keys = ["series_tconst", "series_title", "person_nconst", "person_name", "credit_type"]
    # Titles and names depend on the ids, so grouping on them changes no group
    # and keeps every key a hash key. Per episode first, then per group: the
    # distinct episode count becomes a plain count.
    per_episode = credits.groupBy(*keys, "episode_tconst").agg(
        F.min("season_number").alias("_season"), F.min("episode_number").alias("_ep_min"),
        F.max("episode_number").alias("_ep_max"), F.sum("average_rating").alias("_rating_sum"),
        F.count("average_rating").alias("_rating_n"), F.sum("num_votes").alias("_votes"))
    g = per_episode.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("episode_count"),
        F.count_distinct("_season").cast("int").alias("season_count"),
        F.min("_season").alias("first_season"),
        F.max("_season").alias("last_season"),
        F.min("_ep_min").alias("first_episode_number"),
        F.max("_ep_max").alias("last_episode_number"),
        F.try_divide(F.sum("_rating_sum"), F.sum("_rating_n").cast("double")).alias("avg_episode_rating"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("long").alias("total_episode_votes"))
    return g.select("series_tconst", "series_title", "person_nconst", "person_name", "credit_type",
                    "episode_count", "season_count", "first_season", "last_season", "first_episode_number",
                    "last_episode_number", "avg_episode_rating", "total_episode_votes")


def episode_enriched(basics: DataFrame, episode: DataFrame, akas: DataFrame, ratings: DataFrame | None = None,
                     refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Each series episode with its details, rating and localisation summary.

    Localised titles are aggregated per title before the join, so the join
    adds one row per episode. The aggregation runs in two steps, per (title,
    region, language) and then per title, each combined map-side: a title
    holding a third of all localised titles is spread over many tasks first
    and reaches the per-title step as a few rows per task.
    """
    eps = episodes_with_series(episode, basics)
    per_locale = akas.groupBy("title_id", "region", "language").agg(F.count(F.lit(1)).alias("_locale_n"))
    aka_summary = per_locale.groupBy("title_id").agg(
        F.sum("_locale_n").alias("_n"),
        F.collect_set("region").alias("_regions"),
        F.collect_set("language").alias("_languages"))
    j = with_optional_ratings(eps, ratings, key="episode_tconst")
    j = j.join(aka_summary, j["episode_tconst"] == aka_summary["title_id"], "left")
    return j.select(
        "series_tconst", "series_title", "episode_tconst", "episode_title", "season_number", "episode_number",
        "start_year", "runtime_minutes", "genres", "average_rating", "num_votes",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("episode_aka_count"),
        sorted_distinct_join(F.coalesce(F.col("_regions"), F.array().cast("array<string>")), ",")
        .alias("episode_regions"),
        sorted_distinct_join(F.coalesce(F.col("_languages"), F.array().cast("array<string>")), ",")
        .alias("episode_languages"),
        _stamp(refreshed_at))


def series_akas(episode_enriched_mart: DataFrame, akas: DataFrame,
                refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Per episode, region and language: how many localised titles, and all of them.

    An episode with none keeps one row with null region and language and a
    count of 0.

    Localised titles are aggregated per (title, region, language) before the
    join, with a map-side partial aggregation: a title holding a third of all
    localised titles reaches the join as one row per region and language,
    so the join never sees a hot key.
    """
    e = episode_enriched_mart.select("series_tconst", "series_title", "episode_tconst", "season_number",
                                     "episode_number")
    per_locale = akas.groupBy("title_id", "region", "language").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("title").alias("_titles"))
    j = e.join(per_locale, e["episode_tconst"] == per_locale["title_id"], "left")
    g = j.select("series_tconst", "series_title", "episode_tconst", "season_number", "episode_number",
                 "region", "language", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("aka_count"),
                 sorted_distinct_join(F.coalesce(F.col("_titles"), F.array().cast("array<string>")), " | ")
                 .alias("sample_titles"))
    return g.select("series_tconst", "series_title", "episode_tconst", "season_number", "episode_number",
                    "region", "language", "aka_count", "sample_titles", _stamp(refreshed_at))


TAG_KEY_LENGTH = 100


def diary_tags(tags_col: str = "tags"):
    """Tags of an entry: split on commas, trimmed of spaces, lower-cased, blanks dropped."""
    parts = F.transform(F.split(F.col(tags_col), ","), lambda t: F.lower(F.trim(t)))
    return F.coalesce(F.filter(parts, lambda t: t != ""), F.array().cast("array<string>"))


def diary_rollup(diary: DataFrame, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Diary measures overall, per activity month, per film year and per tag.

    Each entry emits one (metric_type, metric_key) pair per grain it belongs
    to, then a single aggregation computes every grain, tags included.
    Repeated tags in one entry count twice; tag keys are cut to 100
    characters.
    """
    activity = F.coalesce("watched_date", "entry_date")
    grains = F.array(
        F.struct(F.lit("overall").alias("metric_type"), F.lit("all").alias("metric_key")),
        F.struct(F.lit("watched_month").alias("metric_type"),
                 F.date_format(activity, "yyyy-MM").alias("metric_key")),
        F.struct(F.lit("film_year").alias("metric_type"), F.col("film_year").cast("string").alias("metric_key")),
    )
    tag_grains = F.transform(diary_tags(), lambda t: F.struct(
        F.lit("tag").alias("metric_type"), F.substring(t, 1, TAG_KEY_LENGTH).alias("metric_key")))
    rows = diary.select(
        F.explode(F.concat(grains, tag_grains)).alias("g"),
        F.coalesce("letterboxd_uri", "film_name").alias("_title"),
        "rating", "rewatch", activity.alias("activity_date"))
    rows = rows.select("g.metric_type", "g.metric_key", "_title", "rating", "rewatch", "activity_date") \
               .filter(F.col("metric_key").isNotNull())
    g = rows.groupBy("metric_type", "metric_key").agg(
        F.count(F.lit(1)).cast("int").alias("films_logged"),
        F.count_distinct("_title").cast("int").alias("unique_titles"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rewatch")).cast("int").alias("rewatch_count"),
        F.min("activity_date").alias("first_watch_date"),
        F.max("activity_date").alias("last_watch_date"))
    return g.select("metric_type", "metric_key", "films_logged", "unique_titles", "avg_rating", "rewatch_count",
                    "first_watch_date", "last_watch_date", _stamp(refreshed_at))


MATCH_LABELS = {1: "exact_primary_title_year", 2: "exact_original_title_year"}


def best_title_candidates(basics: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """For each (year, lower-cased title): the best movie and how many movies match.

    Rank 1 is a primary-title match, rank 2 an original-title match; a movie
    whose two titles agree counts once, at rank 1. The best candidate has the
    lowest rank, then most votes, highest rating (nulls last) and lowest id.
    """
    m = with_optional_ratings(
        basics.filter(is_movie() & F.col("start_year").isNotNull())
        .select("tconst", "primary_title", "original_title", "start_year"), ratings)
    keys = m.select(
        "*", F.posexplode(F.array_distinct(F.array(F.lower("primary_title"), F.lower("original_title"))))
        .alias("_pos", "title_key"))
    keys = keys.filter(F.col("title_key").isNotNull()).withColumn("match_rank", F.col("_pos") + 1)
    order = F.struct(
        F.col("match_rank"), F.col("num_votes").isNull(), -F.col("num_votes").cast("long"),
        F.col("average_rating").isNull(), -F.col("average_rating"), F.col("tconst"),
        F.col("primary_title"), F.col("original_title"), F.col("average_rating"), F.col("num_votes"))
    return keys.groupBy("start_year", "title_key").agg(
        F.count(F.lit(1)).cast("int").alias("candidate_count"), F.min(order).alias("best"))


def movie_matches(diary: DataFrame, basics: DataFrame, ratings: DataFrame | None = None,
                  refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Each diary entry linked to the catalogue movie it most likely names.

    Exact match on release year and lower-cased title; nothing is trimmed or
    normalised. One output row per diary row.
    """
    cands = best_title_candidates(basics, ratings)
    d = diary.withColumn("_key", F.lower("film_name"))
    j = d.join(cands, (d["film_year"] == cands["start_year"]) & (d["_key"] == cands["title_key"]), "left")
    best = F.col("best")
    label = F.when(best["match_rank"] == 1, MATCH_LABELS[1]).when(best["match_rank"] == 2, MATCH_LABELS[2]) \
        .otherwise("unmatched")
    return j.select(
        "diary_id", F.coalesce("watched_date", "entry_date").alias("activity_date"), "film_name", "film_year",
        "letterboxd_uri", F.col("rating").alias("letterboxd_rating"), "rewatch", "tags",
        best["tconst"].alias("matched_tconst"), best["primary_title"].alias("matched_primary_title"),
        best["original_title"].alias("matched_original_title"),
        F.when(best.isNotNull(), F.col("start_year")).alias("matched_start_year"),
        best["average_rating"].alias("imdb_average_rating"), best["num_votes"].alias("imdb_num_votes"),
        F.col("candidate_count"), label.alias("match_confidence"), _stamp(refreshed_at))


# Reference SQL (DuckDB) for the marts, written in the plain form of the
# rules (for example the title match as one OR join) over the staging CTEs.
# last_refreshed_at is left out: it is the build time.
_SPLIT_CREW = ("SELECT tconst, trim(unnest(string_split({col}, ','))) AS nconst "
               "FROM stg_title_crew WHERE {col} IS NOT NULL AND {col} <> ''")
_DOP_SQL = ("(category IN ('cinematographer', 'director of photography', 'director_of_photography') "
            "OR lower(job) LIKE '%director of photography%')")

MART_SQL = {
    "mart_titles_enriched": """
SELECT b.tconst, b.primary_title, b.original_title, b.title_type, b.start_year, b.end_year, b.runtime_minutes,
       b.genres, b.is_adult, r.average_rating, r.num_votes,
       CASE WHEN r.average_rating >= 8 THEN 'excellent' WHEN r.average_rating >= 6 THEN 'good'
            WHEN r.average_rating >= 4 THEN 'average' WHEN r.average_rating IS NOT NULL THEN 'poor'
            ELSE 'unrated' END AS rating_bucket,
       CASE WHEN b.start_year IS NULL THEN NULL WHEN b.start_year < 1950 THEN 'pre-1950'
            WHEN b.start_year < 1980 THEN '1950s-1970s' WHEN b.start_year < 2000 THEN '1980s-1990s'
            WHEN b.start_year < 2010 THEN '2000s' WHEN b.start_year < 2020 THEN '2010s' ELSE '2020s+' END AS era
FROM (SELECT DISTINCT ON (tconst) * FROM stg_title_basics ORDER BY tconst, start_year DESC NULLS LAST) b
LEFT JOIN (SELECT DISTINCT ON (tconst) * FROM stg_title_ratings
           ORDER BY tconst, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST) r ON r.tconst = b.tconst""",
    "m2_credits": f"""
SELECT tconst, nconst, 'director' AS role FROM ({_SPLIT_CREW.format(col='directors')})
UNION ALL SELECT tconst, nconst, 'actor' FROM stg_title_principals
  WHERE nconst IS NOT NULL AND category IN ('actor', 'actress')
UNION ALL SELECT tconst, nconst, 'dop' FROM stg_title_principals WHERE nconst IS NOT NULL AND {_DOP_SQL}
UNION ALL SELECT tconst, nconst, 'editor' FROM stg_title_principals
  WHERE nconst IS NOT NULL AND (category = 'editor' OR lower(job) LIKE '%editor%')
UNION ALL SELECT tconst, nconst, 'composer' FROM stg_title_principals
  WHERE nconst IS NOT NULL AND (category = 'composer' OR lower(job) LIKE '%composer%')""",
    "m2_lists": """
SELECT c.tconst,
  string_agg(DISTINCT c.nconst, ',' ORDER BY c.nconst) FILTER (WHERE role = 'director') AS directors_nconsts,
  string_agg(DISTINCT n.primary_name, ', ' ORDER BY n.primary_name) FILTER (WHERE role = 'director') AS directors_names,
  string_agg(DISTINCT c.nconst, ',' ORDER BY c.nconst) FILTER (WHERE role = 'actor') AS actors_nconsts,
  string_agg(DISTINCT n.primary_name, ', ' ORDER BY n.primary_name) FILTER (WHERE role = 'actor') AS actors_names,
  string_agg(DISTINCT c.nconst, ',' ORDER BY c.nconst) FILTER (WHERE role = 'dop') AS dop_nconsts,
  string_agg(DISTINCT n.primary_name, ', ' ORDER BY n.primary_name) FILTER (WHERE role = 'dop') AS dop_names,
  string_agg(DISTINCT c.nconst, ',' ORDER BY c.nconst) FILTER (WHERE role = 'editor') AS editor_nconsts,
  string_agg(DISTINCT n.primary_name, ', ' ORDER BY n.primary_name) FILTER (WHERE role = 'editor') AS editor_names,
  string_agg(DISTINCT c.nconst, ',' ORDER BY c.nconst) FILTER (WHERE role = 'composer') AS composer_nconsts,
  string_agg(DISTINCT n.primary_name, ', ' ORDER BY n.primary_name) FILTER (WHERE role = 'composer') AS composer_names
FROM m2_credits c LEFT JOIN stg_name_basics n ON n.nconst = c.nconst GROUP BY c.tconst""",
    "mart_movie_credits": """
SELECT m.tconst, m.primary_title, m.original_title, m.start_year, l.directors_nconsts, l.directors_names,
       l.actors_nconsts, l.actors_names, l.dop_nconsts, l.dop_names, l.editor_nconsts, l.editor_names,
       l.composer_nconsts, l.composer_names, r.average_rating, r.num_votes
FROM stg_title_basics m LEFT JOIN m2_lists l ON l.tconst = m.tconst
LEFT JOIN stg_title_ratings r ON r.tconst = m.tconst WHERE m.title_type = 'movie'""",
    "m3_pairs": f"""
SELECT d.nconst AS director_nconst, p.dop_nconst, m.tconst, m.start_year, r.average_rating, r.num_votes
FROM stg_title_basics m JOIN ({_SPLIT_CREW.format(col='directors')}) d ON d.tconst = m.tconst
LEFT JOIN stg_title_ratings r ON r.tconst = m.tconst
LEFT JOIN (SELECT DISTINCT tconst, nconst AS dop_nconst FROM stg_title_principals
           WHERE nconst IS NOT NULL AND {_DOP_SQL}) p ON p.tconst = m.tconst
WHERE m.title_type = 'movie'""",
    "mart_director_credits": """
SELECT a.director_nconst, dn.primary_name AS director_name, a.dop_nconst, pn.primary_name AS dop_name,
       a.movie_count, a.avg_rating, a.total_votes, a.first_movie_year, a.last_movie_year
FROM (SELECT director_nconst, dop_nconst, CAST(count(DISTINCT tconst) AS INTEGER) AS movie_count,
             avg(average_rating) AS avg_rating, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes,
             min(start_year) AS first_movie_year, max(start_year) AS last_movie_year
      FROM m3_pairs GROUP BY director_nconst, dop_nconst) a
LEFT JOIN stg_name_basics dn ON dn.nconst = a.director_nconst
LEFT JOIN stg_name_basics pn ON pn.nconst = a.dop_nconst""",
    "m4_episodes": """
SELECT e.tconst AS episode_tconst, e.parent_tconst AS series_tconst, p.primary_title AS series_title,
       b.primary_title AS episode_title, e.season_number, e.episode_number, b.start_year, b.runtime_minutes, b.genres
FROM stg_title_episode e JOIN stg_title_basics b ON b.tconst = e.tconst
JOIN stg_title_basics p ON p.tconst = e.parent_tconst WHERE p.title_type IN ('tvSeries', 'tvMiniSeries')""",
    "m4_credits": f"""
SELECT DISTINCT episode_tconst, person_nconst, credit_type, job, characters FROM (
  SELECT e.episode_tconst, pr.nconst AS person_nconst, lower(pr.category) AS credit_type, pr.job, pr.characters
  FROM m4_episodes e JOIN stg_title_principals pr ON pr.tconst = e.episode_tconst
  UNION ALL
  SELECT e.episode_tconst, d.nconst, 'director', NULL, NULL
  FROM m4_episodes e JOIN ({_SPLIT_CREW.format(col='directors')}) d ON d.tconst = e.episode_tconst
  UNION ALL
  SELECT e.episode_tconst, w.nconst, 'writer', NULL, NULL
  FROM m4_episodes e JOIN ({_SPLIT_CREW.format(col='writers')}) w ON w.tconst = e.episode_tconst
) WHERE person_nconst IS NOT NULL AND person_nconst <> ''""",
    "mart_episode_credits": """
SELECT e.series_tconst, e.series_title, c.episode_tconst, e.episode_title, e.season_number, e.episode_number,
       c.person_nconst, n.primary_name AS person_name, c.credit_type, c.job, c.characters,
       r.average_rating, r.num_votes
FROM m4_credits c JOIN m4_episodes e ON e.episode_tconst = c.episode_tconst
LEFT JOIN stg_name_basics n ON n.nconst = c.person_nconst
LEFT JOIN stg_title_ratings r ON r.tconst = c.episode_tconst""",
    "mart_series_people_rollup": """
SELECT series_tconst, max(series_title) AS series_title, person_nconst, max(person_name) AS person_name,
       credit_type, CAST(count(DISTINCT episode_tconst) AS INTEGER) AS episode_count,
       CAST(count(DISTINCT season_number) AS INTEGER) AS season_count,
       min(season_number) AS first_season, max(season_number) AS last_season,
       min(episode_number) AS first_episode_number, max(episode_number) AS last_episode_number,
       avg(average_rating) AS avg_episode_rating, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_episode_votes
FROM mart_episode_credits GROUP BY series_tconst, person_nconst, credit_type""",
    "m6_akas": """
SELECT title_id, count(*) AS n, string_agg(DISTINCT region, ',' ORDER BY region) AS regions,
       string_agg(DISTINCT language, ',' ORDER BY language) AS languages
FROM stg_title_akas GROUP BY title_id""",
    "mart_episode_enriched": """
SELECT e.series_tconst, e.series_title, e.episode_tconst, e.episode_title, e.season_number, e.episode_number,
       e.start_year, e.runtime_minutes, e.genres, r.average_rating, r.num_votes,
       CAST(coalesce(a.n, 0) AS INTEGER) AS episode_aka_count, a.regions AS episode_regions,
       a.languages AS episode_languages
FROM m4_episodes e LEFT JOIN stg_title_ratings r ON r.tconst = e.episode_tconst
LEFT JOIN m6_akas a ON a.title_id = e.episode_tconst""",
    "mart_series_akas": """
SELECT e.series_tconst, e.series_title, e.episode_tconst, e.season_number, e.episode_number, a.region, a.language,
       CAST(count(a.title_id) AS INTEGER) AS aka_count,
       string_agg(DISTINCT a.title, ' | ' ORDER BY a.title) AS sample_titles
FROM mart_episode_enriched e LEFT JOIN stg_title_akas a ON a.title_id = e.episode_tconst
GROUP BY e.series_tconst, e.series_title, e.episode_tconst, e.season_number, e.episode_number, a.region, a.language""",
    "m8_diary": "SELECT *, coalesce(watched_date, entry_date) AS activity_date FROM stg_diary",
    "m8_tags": """
SELECT * FROM (SELECT *, lower(trim(unnest(string_split(tags, ',')))) AS tag FROM m8_diary WHERE tags IS NOT NULL)
WHERE tag <> ''""",
    "mart_letterboxd_diary": """
SELECT 'overall' AS metric_type, 'all' AS metric_key, CAST(count(*) AS INTEGER) AS films_logged,
       CAST(count(DISTINCT coalesce(letterboxd_uri, film_name)) AS INTEGER) AS unique_titles,
       avg(rating) AS avg_rating, CAST(count(*) FILTER (WHERE rewatch) AS INTEGER) AS rewatch_count,
       min(activity_date) AS first_watch_date, max(activity_date) AS last_watch_date FROM m8_diary
UNION ALL
SELECT 'watched_month', strftime(activity_date, '%Y-%m'), CAST(count(*) AS INTEGER),
       CAST(count(DISTINCT coalesce(letterboxd_uri, film_name)) AS INTEGER), avg(rating),
       CAST(count(*) FILTER (WHERE rewatch) AS INTEGER), min(activity_date), max(activity_date)
FROM m8_diary WHERE activity_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'film_year', CAST(film_year AS VARCHAR), CAST(count(*) AS INTEGER),
       CAST(count(DISTINCT coalesce(letterboxd_uri, film_name)) AS INTEGER), avg(rating),
       CAST(count(*) FILTER (WHERE rewatch) AS INTEGER), min(activity_date), max(activity_date)
FROM m8_diary WHERE film_year IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'tag', substr(tag, 1, 100), CAST(count(*) AS INTEGER),
       CAST(count(DISTINCT coalesce(letterboxd_uri, film_name)) AS INTEGER), avg(rating),
       CAST(count(*) FILTER (WHERE rewatch) AS INTEGER), min(activity_date), max(activity_date)
FROM m8_tags GROUP BY 2""",
    "m9_cands": """
SELECT d.diary_id, m.tconst, m.primary_title, m.original_title, m.start_year, r.average_rating, r.num_votes,
       CASE WHEN lower(d.film_name) = lower(m.primary_title) THEN 1 ELSE 2 END AS match_rank
FROM stg_diary d JOIN stg_title_basics m ON m.title_type = 'movie' AND m.start_year = d.film_year
  AND (lower(d.film_name) = lower(m.primary_title) OR lower(d.film_name) = lower(m.original_title))
LEFT JOIN stg_title_ratings r ON r.tconst = m.tconst""",
    "m9_best": """
SELECT *, count(*) OVER (PARTITION BY diary_id) AS candidate_count,
       row_number() OVER (PARTITION BY diary_id ORDER BY match_rank, num_votes DESC NULLS LAST,
                          average_rating DESC NULLS LAST, tconst) AS rn
FROM m9_cands""",
    "mart_letterboxd_movie_matches": """
SELECT d.diary_id, coalesce(d.watched_date, d.entry_date) AS activity_date, d.film_name, d.film_year,
       d.letterboxd_uri, d.rating AS letterboxd_rating, d.rewatch, d.tags, b.tconst AS matched_tconst,
       b.primary_title AS matched_primary_title, b.original_title AS matched_original_title,
       b.start_year AS matched_start_year, b.average_rating AS imdb_average_rating, b.num_votes AS imdb_num_votes,
       CAST(b.candidate_count AS INTEGER) AS candidate_count,
       CASE b.match_rank WHEN 1 THEN 'exact_primary_title_year' WHEN 2 THEN 'exact_original_title_year'
            ELSE 'unmatched' END AS match_confidence
FROM stg_diary d LEFT JOIN m9_best b ON b.diary_id = d.diary_id AND b.rn = 1""",
}
