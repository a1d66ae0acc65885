"""Who worked with whom: how many shared movies separate people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemart.functions.classify import is_movie
from cinemart.operators.ordering import top_k
from cinemart.session import new_work_dir


def movie_people(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """``nconst, tconst`` for everyone who worked on a movie, archive footage left out."""
    credits = principals.where("nconst IS NOT NULL AND NOT category <=> 'archive_footage'").select("nconst", "tconst")
    return credits.distinct().join(basics.where(is_movie()).select("tconst"), "tconst", "left_semi")


def busiest_person(credits: DataFrame) -> str | None:
    """The person with the most movies, ties to the smallest id; None without credits."""
    counts = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("_movies"))
    top = top_k(counts, [F.desc("_movies"), F.asc("nconst")], 1).first()
    return top.nconst if top else None


def distances(credits: DataFrame, start: str | None = None) -> DataFrame:
    """``nconst, distance`` for everyone in ``credits(nconst, tconst)``: the least number of shared
    movies that lead from ``start`` to them, by default from the busiest person. Null if none do.

    People and movies are searched in turns: the movies of those reached last, then everyone new
    on these movies. People of one movie are therefore never paired with each other. Each movie
    is used up once it is found, so later turns read less and less. All turns are stored, and
    the search ends only when a turn reaches nobody.
    """
    spark = credits.sparkSession
    work = new_work_dir(spark, "distances")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    credits = stored(credits.select("nconst", "tconst"), "credits")
    start = start or busiest_person(credits)
    left, turn = credits, 0
    latest = stored(credits.where(F.col("nconst") == F.lit(start)).select("nconst").distinct(), "people/distance=0")
    while not latest.isEmpty():
        reached = spark.read.schema("nconst string, distance int").parquet(f"{work}/people")
        movies = stored(left.join(latest, "nconst", "left_semi").select("tconst").distinct(), f"movies/{turn}")
        met = left.join(movies, "tconst", "left_semi").select("nconst").distinct()
        turn += 1
        latest = stored(met.join(reached, "nconst", "left_anti"), f"people/distance={turn}")
        left = stored(left.join(movies, "tconst", "left_anti"), f"left/{turn}")
    reached = spark.read.schema("nconst string, distance int").parquet(f"{work}/people")
    return credits.select("nconst").distinct().join(reached, "nconst", "left")
