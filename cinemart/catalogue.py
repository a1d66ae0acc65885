"""Lazy wiring of raw inputs to staging tables and marts.

A ``Catalogue`` names a folder of landed raw tables. Staging tables and marts
are DataFrames built on first use and shared by everything that reads them,
so one report plan reaches from the raw scan to its result and Catalyst
prunes whatever the report does not read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cinemart.plans import ingest, marts
from cinemart.schemas import MART_NAMES, RAW_INPUT, STAGING
from cinemart.session import new_work_dir
from cinemart.sources.raw import read_raw_table
from cinemart.sources.tables import current_folder, read_snapshot, table_exists, write_snapshot


class Catalogue:
    """Staging tables and marts of one raw folder.

    With ``materialize``, each staging table is written once (Parquet, in a
    fresh folder under the shared checkpoint folder) and read back. Jobs
    that build several marts then load each input once, the lineage is cut
    at the staging tables, and every mart join reads a fresh shuffle, which
    lets adaptive execution split a hot key's partition. With a ``store``,
    tables already there are read as they are and new ones are added to it.
    """

    def __init__(self, spark: SparkSession, root: str, refreshed_at: dt.datetime | None = None,
                 with_ratings: bool = True, materialize: bool = False, store: str | None = None):
        self.spark = spark
        self.root = root
        self.refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc)
        self.with_ratings = with_ratings
        self.materialize = materialize
        self._folder = store.rstrip("/") if store else None
        self._written: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, RAW_INPUT.get(table, table))

    def has(self, table: str) -> bool:
        """Whether a staging table is stored or its input has landed."""
        if self._folder and current_folder(self.spark, f"{self._folder}/{table}"):
            return True
        return table_exists(self.spark, f"{self.root.rstrip('/')}/{RAW_INPUT.get(table, table)}.parquet")

    def _stored(self, table: str, load: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if not self.materialize:
            return load(self.raw(table))
        if self._folder is None:
            self._folder = new_work_dir(self.spark, "staging")
        path = f"{self._folder}/{table}"
        if current_folder(self.spark, path) is None:
            write_snapshot(load(self.raw(table)), path)
        return read_snapshot(self.spark, path)

    # Staging tables.
    @cached_property
    def title_basics(self) -> DataFrame:
        return self._stored("title_basics", ingest.load_title_basics)

    @cached_property
    def title_ratings(self) -> DataFrame:
        return self._stored("title_ratings", ingest.load_title_ratings)

    @property
    def optional_ratings(self) -> DataFrame | None:
        return self.title_ratings if self.with_ratings and self.has("title_ratings") else None

    @cached_property
    def name_basics(self) -> DataFrame:
        return self._stored("name_basics", ingest.load_name_basics)

    @cached_property
    def title_crew(self) -> DataFrame:
        return self._stored("title_crew", ingest.load_title_crew)

    @cached_property
    def title_principals(self) -> DataFrame:
        return self._stored("title_principals", ingest.load_title_principals)

    @cached_property
    def title_episode(self) -> DataFrame:
        return self._stored("title_episode", ingest.load_title_episode)

    @cached_property
    def title_akas(self) -> DataFrame:
        return self._stored("title_akas", ingest.load_title_akas)

    @cached_property
    def letterboxd_diary(self) -> DataFrame:
        return self._stored("letterboxd_diary", partial(ingest.load_film_diary, loaded_at=self.refreshed_at))

    def staging(self, table: str) -> DataFrame:
        return getattr(self, table)

    # Marts.
    @cached_property
    def titles_enriched(self) -> DataFrame:
        return marts.titles_enriched(self.title_basics, self.title_ratings, self.refreshed_at)

    @cached_property
    def movie_credits(self) -> DataFrame:
        return marts.movie_credits(self.title_basics, self.title_crew, self.title_principals, self.name_basics,
                                   self.optional_ratings, self.refreshed_at)

    @cached_property
    def director_credits(self) -> DataFrame:
        return marts.director_credits(self.title_basics, self.title_crew, self.title_principals, self.name_basics,
                                      self.optional_ratings, self.refreshed_at)

    @cached_property
    def episode_credits(self) -> DataFrame:
        return marts.episode_credits(self.title_basics, self.title_episode, self.title_principals, self.title_crew,
                                     self.name_basics, self.optional_ratings, self.refreshed_at)

    @cached_property
    def series_people_rollup(self) -> DataFrame:
        return marts.series_people_rollup(self.stored_mart("episode_credits"), self.refreshed_at)

    @cached_property
    def episode_enriched(self) -> DataFrame:
        return marts.episode_enriched(self.title_basics, self.title_episode, self.title_akas,
                                      self.optional_ratings, self.refreshed_at)

    @cached_property
    def series_akas(self) -> DataFrame:
        episodes = self.stored_mart("episode_enriched") if self.materialize else self.episode_enriched
        return marts.series_akas(episodes, self.title_akas, self.refreshed_at)

    @cached_property
    def diary_rollup(self) -> DataFrame:
        return marts.diary_rollup(self.letterboxd_diary, self.refreshed_at)

    @cached_property
    def movie_matches(self) -> DataFrame:
        return marts.movie_matches(self.letterboxd_diary, self.title_basics, self.optional_ratings,
                                   self.refreshed_at)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    def stored_mart(self, name: str) -> DataFrame:
        """The mart, written once to a fresh folder, for jobs that read it more than once."""
        if name not in self._written:
            path = f"{new_work_dir(self.spark, 'marts')}/{MART_NAMES[name]}"
            write_snapshot(self.mart(name), path)
            self._written[name] = read_snapshot(self.spark, path)
        return self._written[name]

    def credits_of(self, movies: DataFrame) -> DataFrame:
        """Credit lists of a few movies, without building the credits of all others."""
        return marts.credit_lists(movies, self.title_crew, self.title_principals, self.name_basics)


class StoredCatalogue:
    """Staging tables and marts as written by a refresh (``<folder>/<table>``).

    Reports read the stored tables instead of rebuilding them, so a report
    costs one scan of one mart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def has(self, table: str) -> bool:
        """Whether a staging table or a mart is stored."""
        return current_folder(self.spark, f"{self.folder}/{MART_NAMES.get(table, table)}") is not None

    @property
    def optional_ratings(self) -> DataFrame | None:
        return self.staging("title_ratings") if self.has("title_ratings") else None

    def staging(self, table: str) -> DataFrame:
        return read_snapshot(self.spark, f"{self.folder}/{table}")

    def mart(self, name: str) -> DataFrame:
        return self.staging(MART_NAMES[name])

    def stored_mart(self, name: str) -> DataFrame:
        return self.mart(name)

    def credits_of(self, movies: DataFrame) -> DataFrame:
        """Credit lists of a few movies."""
        return self.mart("movie_credits").join(movies.select("tconst"), "tconst", "left_semi")

    def __getattr__(self, name: str) -> DataFrame:
        if name in MART_NAMES:
            return self.mart(name)
        if name in STAGING:
            return self.staging(name)
        raise AttributeError(name)
