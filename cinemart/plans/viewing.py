"""The viewing diary against the catalogue: what was meant, what is left to watch, what may please.

``credits`` are the role flags per movie and person of ``marts.movie_role_credits``; ``matches``
is the mart of diary entries and their movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.functions.classify import is_movie
from cinemart.functions.names import simplified_name
from cinemart.operators.lookups import lookup, with_optional_ratings
from cinemart.operators.ordering import top_k

#: Roles by the flag that marks them, and those whose holders shape how a movie turns out.
ROLES = {"director": "director", "actor": "actor", "dop": "cinematographer", "editor": "editor", "composer": "composer"}
MAKERS = ["director", "dop", "editor", "composer"]

#: Where a name was found, most telling first.
FOUND_BY = ["primary", "original", "localised"]


def watched_movies(matches: DataFrame) -> DataFrame:
    """Per movie in the diary, repeat viewings included: the sum and number of its ratings."""
    return matches.where("matched_tconst IS NOT NULL").groupBy(F.col("matched_tconst").alias("tconst")).agg(
        F.coalesce(F.sum("letterboxd_rating"), F.lit(0.0)).alias("_stars"), F.count("letterboxd_rating").alias("_rated"))


def _own_mean():
    return F.try_divide(F.sum("_stars"), F.sum("_rated").cast("double"))


def watch_progress(credits: DataFrame, matches: DataFrame, names: DataFrame) -> DataFrame:
    """Per person and role: their movies, how many were watched and how they were rated, and those left."""
    held = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(role)) for flag, role in ROLES.items()]))
    roles = credits.where("nconst != ''").select("tconst", "nconst", F.explode(held).alias("role")).distinct()
    seen = roles.join(watched_movies(matches), "tconst", "left")
    unseen = F.when(F.col("_rated").isNull(), F.col("tconst"))
    per_role = seen.groupBy("nconst", "role").agg(
        F.count(F.lit(1)).alias("movies"), F.count("_rated").alias("watched_movies"), _own_mean().alias("own_rating"),
        F.sort_array(F.collect_list(unseen)).alias("unwatched"))
    named = lookup(per_role, names, "nconst", "nconst", {"primary_name": "person_name"})
    return named.select("nconst", "role", "person_name", "movies", "watched_movies",
                        (F.col("watched_movies") / F.col("movies")).alias("watched_share"), "own_rating", "unwatched")


def unseen_scores(credits: DataFrame, matches: DataFrame, basics: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Movies not in the diary, best first, by the mean taste for those of their makers who have one.

    The taste for a maker is the mean of all ratings that the diary gives to their movies. Makers
    are directors, cinematographers, editors and composers; several roles count once.
    """
    shaped = " OR ".join(MAKERS)
    makers = credits.where(f"nconst != '' AND ({shaped})").select("tconst", "nconst").distinct()
    watched = watched_movies(matches)
    taste = makers.join(watched, "tconst").groupBy("nconst").agg(_own_mean().alias("_taste")).where("_taste IS NOT NULL")
    scores = makers.join(watched, "tconst", "left_anti").join(taste, "nconst").groupBy("tconst").agg(
        F.count(F.lit(1)).alias("known_makers"), F.avg("_taste").alias("score"))
    movies = basics.where(is_movie()).select("tconst", F.col("primary_title").alias("title"), F.col("start_year").alias("year"))
    listed = with_optional_ratings(scores.join(movies, "tconst"), ratings)
    return top_k(listed.select("tconst", "title", "year", "average_rating", "num_votes", "known_makers", "score"),
                 [F.desc("score"), F.desc("known_makers"), F.asc("tconst")])


def match_suggestions(matches: DataFrame, basics: DataFrame, akas: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Movies that unmatched diary films may mean: names equal but for accents, case and spacing, in any
    of a movie's titles, and at most one year apart. Films without a year are matched by name alone.

    One row per film and candidate. Films are looked up by name and year together, so the many
    movies that share a title are only paired with films of their own time.
    """
    films = matches.where("match_confidence = 'unmatched' AND film_name IS NOT NULL").groupBy("film_name", "film_year").agg(
        F.count(F.lit(1)).alias("diary_rows")).withColumn("_name", simplified_name("film_name"))
    movies = basics.where(is_movie()).select("tconst", "primary_title", "original_title", "start_year")
    localised = akas.select(F.col("title_id").alias("tconst"), F.lit(2).alias("_by"), "title")
    own = movies.select("tconst", F.posexplode(F.array("primary_title", "original_title")).alias("_by", "title"))
    titles = own.unionByName(localised.join(movies, "tconst", "left_semi")).where("title IS NOT NULL").distinct()
    named = titles.select("tconst", "_by", simplified_name("title").alias("_name")).groupBy("_name", "tconst").agg(F.min("_by").alias("_by"))
    known = named.join(movies.drop("original_title"), "tconst")

    near = F.explode(F.array(*[F.col("film_year") + d for d in (-1, 0, 1)]))
    dated = films.where("film_year IS NOT NULL").withColumn("start_year", near).join(known, ["_name", "start_year"])
    undated = films.where("film_year IS NULL").join(known, "_name")
    found = with_optional_ratings(dated.unionByName(undated), ratings)
    return found.select("film_name", "film_year", "diary_rows", "tconst", "primary_title", "start_year", "num_votes",
                        F.get(F.array(*map(F.lit, FOUND_BY)), F.col("_by")).alias("found_by"))
