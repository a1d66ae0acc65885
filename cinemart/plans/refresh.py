"""Whole refreshes and resumable loads over stored tables.

Staging tables and marts are written as Parquet under one run folder; every
mart reads its inputs back from storage, which also cuts the lineage so a
lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemart.operators.keys import upsert
from cinemart.plans import ingest, marts
from cinemart.plans.quality import MART_INPUTS
from cinemart.schemas import CATALOGUE_TABLES, MART_NAMES, RAW_INPUT, STAGING_KEYS
from cinemart.sources.raw import read_raw_table
from cinemart.sources.tables import current_folder, read_snapshot, stored_bytes, table_exists, write_bucketed, write_snapshot

log = logging.getLogger(__name__)

# Mart build order: a mart starts only after the tables it reads are written.
BUILD_ORDER = ["titles_enriched", "movie_credits", "director_credits", "episode_credits", "series_people_rollup",
               "episode_enriched", "series_akas", "diary_rollup", "movie_matches"]
MART_AFTER = {"series_people_rollup": "episode_credits", "series_akas": "episode_enriched"}

# Columns to sort a mart's files by, so reports that filter on a type or look up an id
# read few files and row groups.
SORTED_BY = {
    "titles_enriched": ["title_type", "tconst"],
    "movie_credits": ["tconst"],
    "director_credits": ["director_nconst"],
    "episode_credits": ["series_tconst", "episode_tconst"],
    "series_people_rollup": ["series_tconst"],
    "episode_enriched": ["series_tconst", "episode_tconst"],
    "series_akas": ["series_tconst", "episode_tconst"],
    "diary_rollup": ["metric_type", "metric_key"],
    "movie_matches": ["diary_id"],
}

# Tables that a refresh stores in buckets, and by what: nearly all joins of the marts are by title or
# person. Localised titles aren't among them, as a single title can hold a large part of those.
BUCKETED_BY = {"title_basics": "tconst", "title_ratings": "tconst", "title_crew": "tconst", "title_principals": "tconst",
               "title_episode": "tconst", "name_basics": "nconst", "episode_credits": "person_nconst"}

#: Dumps of fewer bytes in all are stored without buckets: many small files would cost more than they save.
BUCKETS_FROM = 64 << 20


def _build(name: str, t: dict[str, DataFrame], m: dict[str, DataFrame], at: dt.datetime,
           bucketed: bool = False) -> DataFrame:
    r = t.get("title_ratings")
    if name == "titles_enriched":
        return marts.titles_enriched(t["title_basics"], t["title_ratings"], at)
    if name == "movie_credits":
        return marts.movie_credits(t["title_basics"], t["title_crew"], t["title_principals"], t["name_basics"], r, at)
    if name == "director_credits":
        return marts.director_credits(t["title_basics"], t["title_crew"], t["title_principals"], t["name_basics"],
                                      r, at)
    if name == "episode_credits":
        return marts.episode_credits(t["title_basics"], t["title_episode"], t["title_principals"], t["title_crew"],
                                     t["name_basics"], r, at)
    if name == "series_people_rollup":
        return marts.series_people_rollup(m["episode_credits"], at, by_person=bucketed)
    if name == "episode_enriched":
        return marts.episode_enriched(t["title_basics"], t["title_episode"], t["title_akas"], r, at)
    if name == "series_akas":
        return marts.series_akas(m["episode_enriched"], t["title_akas"], at)
    if name == "diary_rollup":
        return marts.diary_rollup(t["letterboxd_diary"], at)
    if name == "movie_matches":
        return marts.movie_matches(t["letterboxd_diary"], t["title_basics"], r, at)
    raise ValueError(name)


def refresh_all(spark: SparkSession, raw_root: str, out_root: str, min_rows: int = 1,
                refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Load the eight inputs, rebuild the nine marts in order, report row counts.

    A mart whose required input is missing or empty is not built, and
    neither is a mart that reads it.
    """
    at = refreshed_at or dt.datetime.now(dt.timezone.utc)
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int | None] = {}
    inputs = [f"{raw_root.rstrip('/')}/{RAW_INPUT[table]}.parquet" for table in CATALOGUE_TABLES]
    bucketed = sum(stored_bytes(spark, path) for path in inputs) >= BUCKETS_FROM

    def store(df: DataFrame, name: str, path: str) -> DataFrame:
        if bucketed and name in BUCKETED_BY:
            return write_bucketed(df, path, BUCKETED_BY[name], SORTED_BY.get(name))
        write_snapshot(df, path, SORTED_BY.get(name))
        return read_snapshot(spark, path)

    for table in [*CATALOGUE_TABLES, "letterboxd_diary"]:
        if not table_exists(spark, f"{raw_root.rstrip('/')}/{RAW_INPUT[table]}.parquet"):
            log.warning("%s has not landed", table)
            counts[table] = None
            continue
        raw = read_raw_table(spark, raw_root, RAW_INPUT[table])
        df = (ingest.load_film_diary(raw, loaded_at=at) if table == "letterboxd_diary"
              else ingest.load_title_principals(raw, by_title=bucketed) if table == "title_principals"
              else ingest.CATALOGUE_LOADERS[table](raw))
        stored[table] = store(df, table, f"{out_root}/{table}")
        counts[table] = stored[table].count()
    built: dict[str, DataFrame] = {}
    for mart in BUILD_ORDER:
        needs = [i for i, required in MART_INPUTS.get(mart, []) if required]
        if not all(counts.get(i) for i in needs):
            log.warning("skipping %s: a required input is missing or empty", mart)
            continue
        if mart in MART_AFTER and MART_AFTER[mart] not in built:
            log.warning("skipping %s: %s was not built", mart, MART_AFTER[mart])
            continue
        built[mart] = store(_build(mart, stored, built, at, bucketed), mart, f"{out_root}/{MART_NAMES[mart]}")
        counts[MART_NAMES[mart]] = built[mart].count()
    out = spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
    status = F.when(F.col("row_count").isNull(), "missing").when(F.col("row_count") >= min_rows, "ok")
    return out.withColumn("status", status.otherwise("below_min"))


def load_into(spark: SparkSession, table: str, raw: DataFrame, store: str) -> DataFrame:
    """Load a catalogue dump into ``<store>/<table>`` and return the stored table.

    Stored rows stay as they are and only keys not stored yet are appended, so loading
    the same dump again adds nothing.
    """
    path, keys = f"{store.rstrip('/')}/{table}", list(STAGING_KEYS[table])
    fresh = ingest.CATALOGUE_LOADERS[table](raw)
    folder = current_folder(spark, path)
    if folder is None:
        write_snapshot(fresh, path)
    else:
        stored = spark.read.parquet(folder).select(*keys)
        fresh.join(stored, keys, "left_anti").select(*fresh.columns).write.mode("append").parquet(folder)
    return read_snapshot(spark, path)


def update_ratings(spark: SparkSession, later: DataFrame, store: str,
                   refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Bring the stored ratings and the stored titles mart up to a later ratings dump.

    Each title of the dump takes its new row whole, nulls included; titles the dump lacks keep
    theirs. In the mart, only rows whose rating or votes no longer equal the stored ones change.
    As this is read off the mart itself, a run that stopped between the two tables is made good
    by the next. Returns the mart as stored; the ratings dump at hand decides nothing about
    titles that the catalogue doesn't know.
    """
    ratings, mart = f"{store.rstrip('/')}/title_ratings", f"{store.rstrip('/')}/{MART_NAMES['titles_enriched']}"
    write_snapshot(upsert(read_snapshot(spark, ratings), ingest.load_title_ratings(later), ["tconst"]), ratings)
    now = refreshed_at or dt.datetime.now(dt.timezone.utc)
    write_snapshot(marts.with_current_ratings(read_snapshot(spark, mart), read_snapshot(spark, ratings), now), mart,
                   SORTED_BY["titles_enriched"])
    return read_snapshot(spark, mart)


def resume_load(spark: SparkSession, table: str, raw: DataFrame, stored_path: str, out_path: str) -> DataFrame:
    """Rerun a catalogue load with the stored (partial) table in place.

    Stored keys are never updated and absent keys are inserted; the result
    is written to ``out_path`` and read back.
    """
    existing = read_snapshot(spark, stored_path)
    resumed = ingest.CATALOGUE_LOADERS[table](raw, existing=existing)
    write_snapshot(resumed, out_path)
    return read_snapshot(spark, out_path)


def row_mismatches(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of either table with no equal row in the other (all columns, nulls equal, multiset).

    ``keys`` says by which columns to bring rows together. Tables that a load has just dealt out by
    these keys aren't shuffled again.
    """
    cols = left.columns
    if keys:
        left, right = left.repartition(*keys), right.repartition(*keys)
    both = left.withColumn("_n", F.lit(1)).unionByName(right.select(*cols, F.lit(-1).alias("_n")))
    surplus = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return surplus.select(*cols, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")).drop("_copy")
