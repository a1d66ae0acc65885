"""Runnable jobs: each takes a Spark session and the folder of landed raw
tables, and returns the job's result as a DataFrame.

Parameters the reports need (a series name, a release year) are keyword
arguments with the defaults a routine run uses.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cinemart.catalogue import Catalogue, StoredCatalogue
from cinemart.operators.lookups import lookup
from cinemart.plans import audits, collaborations, dashboards, diary_reports, ingest, landing, marts, match_reports
from cinemart.plans import quality, search, validation, viewing
from cinemart.plans.quality import require_rows, required_inputs
from cinemart.plans.refresh import SORTED_BY, load_into, refresh_all, update_ratings
from cinemart.schemas import CATALOGUE_TABLES, MART_NAMES
from cinemart.session import ensure_checkpoint_dir, new_work_dir
from cinemart.sources.raw import read_raw_table
from cinemart.sources.tables import read_snapshot, table_exists, write_snapshot

log = logging.getLogger(__name__)


def _cat(spark: SparkSession, root: str, materialize: bool = False) -> Catalogue | StoredCatalogue:
    """The tables and marts of ``root``: as a refresh stored them there, or built from the dumps landed there."""
    if table_exists(spark, f"{root.rstrip('/')}/{MART_NAMES['titles_enriched']}"):
        return StoredCatalogue(spark, root)
    return Catalogue(spark, root, materialize=materialize)


def _shared(spark: SparkSession, root: str) -> Catalogue | StoredCatalogue:
    """For jobs that build several marts: staging tables are loaded once."""
    return _cat(spark, root, materialize=True)


def _warehouse(spark: SparkSession, root: str) -> StoredCatalogue:
    """For jobs about all stored tables: those of ``root``, or of a refresh from its dumps."""
    found = _cat(spark, root)
    if isinstance(found, StoredCatalogue):
        return found
    folder = new_work_dir(spark, "warehouse")
    refresh_all(spark, root, folder)
    return StoredCatalogue(spark, folder)


def land_published_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Land the files in ``folder`` as raw tables, by default in a fresh folder, and return every landed line."""
    out_root = out_root or new_work_dir(spark, "landed")
    landing.land(spark, folder, out_root)
    cat = _cat(spark, out_root)
    return landing.landed_lines({table: cat.raw(table) for table in [*CATALOGUE_TABLES, landing.DIARY]})


# Loaders. Each writes its staging table and returns it as stored.
def _load(spark: SparkSession, root: str, table: str, store: str | None) -> DataFrame:
    """Add the keys of a dump that ``store`` doesn't hold yet; without a store, to a new one."""
    return load_into(spark, table, _cat(spark, root).raw(table), store or new_work_dir(spark, "staging"))


def load_title_basics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_basics", store)


def load_title_ratings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_ratings", store)


def load_name_basics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "name_basics", store)


def load_title_crew(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_crew", store)


def load_title_principals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_principals", store)


def load_title_episode(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_episode", store)


def load_title_akas(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _load(spark, root, "title_akas", store)


def load_film_diary(spark: SparkSession, root: str) -> DataFrame:
    """The diary, written as a whole new table."""
    return _shared(spark, root).letterboxd_diary


# Mart builds. Each writes its mart as a whole new table. With a store, staging tables that the
# loads left there are read instead of loading them again, and the mart replaces the stored one.
def _build(spark: SparkSession, root: str, mart: str, store: str | None) -> DataFrame:
    c = Catalogue(spark, root, materialize=True, store=store)
    for table in required_inputs(mart):
        require_rows(c.staging(table) if c.has(table) else None, table)
    path = f"{store or new_work_dir(spark, 'marts')}/{MART_NAMES[mart]}"
    write_snapshot(c.mart(mart), path, SORTED_BY[mart])
    return read_snapshot(spark, path)


def build_titles_enriched(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "titles_enriched", store)


def build_movie_credits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "movie_credits", store)


def build_director_credits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "director_credits", store)


def build_episode_credits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "episode_credits", store)


def build_series_people_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "series_people_rollup", store)


def build_episode_enriched(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "episode_enriched", store)


def build_series_akas(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "series_akas", store)


def build_diary_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "diary_rollup", store)


def build_diary_movie_matches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _build(spark, root, "movie_matches", store)


def apply_ratings_update(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Apply a later ratings dump, landed as ``title_ratings_later``, to the ratings and titles mart in ``store``."""
    return update_ratings(spark, read_raw_table(spark, root, "title_ratings_later"), store)


def title_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose rating or votes differ between the ratings dump and the later one."""
    later = ingest.load_title_ratings(read_raw_table(spark, root, "title_ratings_later"))
    return audits.rating_drift(_cat(spark, root).title_ratings, later)


# Validation reports.
CATALOGUE_MARTS = ("titles_enriched", "movie_credits", "director_credits", "episode_credits", "series_people_rollup",
                   "episode_enriched", "series_akas")


def mart_freshness(spark: SparkSession, root: str) -> DataFrame:
    c = _warehouse(spark, root)
    return validation.mart_freshness({MART_NAMES[m]: c.mart(m) for m in CATALOGUE_MARTS})


def rated_share(spark, root):
    return validation.rated_share(_cat(spark, root).titles_enriched)


def bucket_counts(spark, root):
    return validation.bucket_counts(_cat(spark, root).titles_enriched)


def top_movies(spark, root):
    return validation.top_movies(_cat(spark, root).titles_enriched)


def era_counts(spark, root):
    return validation.era_counts(_cat(spark, root).titles_enriched)


def rating_by_type(spark, root):
    return validation.rating_by_type(_cat(spark, root).titles_enriched)


def credit_coverage(spark, root):
    return validation.credit_coverage(_cat(spark, root).movie_credits)


def top_credited_movies(spark, root):
    return validation.top_credited_movies(_cat(spark, root).movie_credits)


def busiest_years(spark, root):
    return validation.busiest_years(_cat(spark, root).movie_credits)


def director_coverage(spark, root):
    return validation.director_coverage(_cat(spark, root).director_credits)


def top_partnerships(spark, root):
    return validation.top_partnerships(_cat(spark, root).director_credits)


def top_directors(spark, root):
    return validation.top_directors(_cat(spark, root).director_credits)


def episode_credit_coverage(spark, root):
    return validation.episode_credit_coverage(_cat(spark, root).episode_credits)


def credit_type_counts(spark, root):
    return validation.credit_type_counts(_cat(spark, root).episode_credits)


def top_contributors(spark, root):
    return validation.top_contributors(_cat(spark, root).episode_credits)


def rollup_coverage(spark, root):
    return validation.rollup_coverage(_shared(spark, root).series_people_rollup)


def top_series_people(spark, root):
    return validation.top_series_people(_shared(spark, root).series_people_rollup)


def episode_coverage(spark, root):
    return validation.episode_coverage(_cat(spark, root).episode_enriched)


def top_episodes(spark, root):
    return validation.top_episodes(_cat(spark, root).episode_enriched)


def localization_coverage(spark, root):
    return validation.localization_coverage(_cat(spark, root).series_akas)


def top_locales(spark, root):
    return validation.top_locales(_cat(spark, root).series_akas)


DEFAULT_SERIES = "Harbor Lights Tonight"


def series_coverage(spark, root, series_name: str = DEFAULT_SERIES):
    return validation.series_coverage(_cat(spark, root).episode_credits, series_name)


def series_top_people(spark, root, series_name: str = DEFAULT_SERIES):
    return validation.series_top_people(_shared(spark, root).series_people_rollup, series_name)


def series_top_episodes(spark, root, series_name: str = DEFAULT_SERIES):
    return validation.series_top_episodes(_cat(spark, root).episode_enriched, series_name)


def diary_freshness(spark, root):
    return validation.diary_freshness(_cat(spark, root).diary_rollup)


def most_logged_films(spark, root):
    return validation.most_logged_films(_cat(spark, root).letterboxd_diary)


def top_film_entries(spark, root):
    return validation.top_film_entries(_cat(spark, root).letterboxd_diary)


# Diary reports.
def diary_overview(spark, root):
    return diary_reports.overview(_cat(spark, root).diary_rollup)


def diary_monthly(spark, root, year: int | None = None, limit: int = 20):
    return diary_reports.monthly(_cat(spark, root).diary_rollup, year, limit)


def diary_top_tags(spark, root, year: int | None = None, limit: int = 20):
    return diary_reports.top_tags(_cat(spark, root).letterboxd_diary, year, limit)


def diary_top_film_years(spark, root, year: int | None = None, limit: int = 20):
    return diary_reports.top_film_years(_cat(spark, root).letterboxd_diary, year, limit)


def diary_rewatch_months(spark, root, year: int | None = None, limit: int = 20):
    return diary_reports.rewatch_months(_cat(spark, root).diary_rollup, year, limit)


def diary_year_overview(spark, root, year: int = 2024):
    return diary_reports.year_overview(_cat(spark, root).letterboxd_diary, year)


def diary_recent_entries(spark, root, year: int | None = None, film_year: int | None = None, limit: int = 20):
    return diary_reports.recent_entries(_cat(spark, root).letterboxd_diary, year, film_year, limit)


def diary_film_year_entries(spark, root, film_year: int = 1999):
    return diary_reports.film_year_entries(_cat(spark, root).letterboxd_diary, film_year)


def diary_movie_entries(spark, root, film_name: str | None = None, film_year: int | None = None):
    """Entries of one film; without a name, of the most-logged film's name."""
    diary = _cat(spark, root).letterboxd_diary
    name = film_name if film_name is not None else diary_reports.most_logged_film(diary)
    return diary_reports.movie_entries(diary, name, film_year)


def diary_never_rewatched(spark, root, year: int | None = None, film_year: int | None = None, limit: int = 20):
    return diary_reports.never_rewatched(_cat(spark, root).letterboxd_diary, year, film_year, limit)


def diary_metrics_browse(spark, root, metric_type: str = "all", metric_key: str | None = None, limit: int = 25,
                         random: bool = False, sort_by: str = "films_logged", ascending: bool = False,
                         seed: int | str | None = None):
    return diary_reports.metrics_browse(_cat(spark, root).diary_rollup, metric_type, metric_key, limit, random,
                                        sort_by, ascending, seed)


# Match reports.
def match_overview(spark, root):
    return match_reports.match_overview(_cat(spark, root).movie_matches)


def match_quality(spark, root):
    return match_reports.match_quality(_cat(spark, root).movie_matches)


def rating_gap_monthly(spark, root, limit: int = 20):
    return match_reports.rating_gap_monthly(_cat(spark, root).movie_matches, limit)


def top_matched_movies(spark, root, limit: int = 20):
    return match_reports.top_matched_movies(_cat(spark, root).movie_matches, limit)


def unmatched_films(spark, root, limit: int = 20):
    return match_reports.unmatched(_cat(spark, root).movie_matches, limit)


def recent_matches(spark, root, film_year: int | None = None, limit: int = 20):
    return match_reports.recent_matches(_cat(spark, root).movie_matches, film_year, limit)


def film_year_matches(spark, root, film_year: int = 1999):
    return match_reports.film_year_matches(_cat(spark, root).movie_matches, film_year)


# The diary against the catalogue.
def _role_credits(c: Catalogue) -> DataFrame:
    """Who did what on each movie, stored, as the jobs below read it more than once."""
    path = new_work_dir(c.spark, "role_credits")
    write_snapshot(marts.movie_role_credits(c.title_crew, c.title_principals, marts.movies(c.title_basics).select("tconst")), path)
    return read_snapshot(c.spark, path)


def diary_match_suggestions(spark, root):
    c = _shared(spark, root)
    return viewing.match_suggestions(c.movie_matches, c.title_basics, c.title_akas, c.optional_ratings)


def people_watch_progress(spark, root):
    c = _shared(spark, root)
    return viewing.watch_progress(_role_credits(c), c.movie_matches, c.name_basics)


def unseen_movie_scores(spark, root):
    c = _shared(spark, root)
    return viewing.unseen_scores(_role_credits(c), c.movie_matches, c.title_basics, c.optional_ratings)


def collaboration_distance(spark, root, start: str | None = None):
    """Shared movies between each person and ``start``; by default the person with the most movies."""
    c = _cat(spark, root)
    far = collaborations.distances(collaborations.movie_people(c.title_basics, c.title_principals), start)
    return lookup(far, c.name_basics, "nconst", "nconst", {"primary_name": "primary_name"}).select(
        "nconst", "primary_name", "distance")


# Search and recommendation.
def filmography(spark, root, role: str = "actor", name: str | None = None):
    """Movies of one person in one role; without a name, the most credited name in that role."""
    m2 = _cat(spark, root).movie_credits
    if name is not None:
        return search.filmography(m2, role, name)
    # The mart feeds both the name count and the listing: build what they read once
    # and cut the lineage in the shared checkpoint folder.
    ensure_checkpoint_dir(spark)
    m2 = m2.select("tconst", "primary_title", "start_year", *search.ROLE_COLUMNS.values()).checkpoint(eager=True)
    return search.filmography(m2, role, search.most_credited_name(m2, role))


def recommend_movies(spark, root, count: int = 10, seed: int | str | None = None, min_votes: int = 10000,
                     era: str | None = None, start_year: int | None = None, genre: str | None = None,
                     buckets=search.DEFAULT_BUCKETS):
    """Random well-rated movies with their makers; only the picked movies' credits are put together."""
    c = _cat(spark, root)
    picks = search.pick_movies(c.titles_enriched, count, seed, min_votes, era, start_year, genre, buckets)
    # Every input of the credits is cut down to these ``count`` rows, which are drawn only once.
    picks = spark.createDataFrame(picks.toArrow(), picks.schema)
    return search.with_makers(picks, c.credits_of(picks))


def recommendation_distribution(spark, root, min_votes: int = 10000, era: str | None = None,
                                start_year: int | None = None, genre: str | None = None,
                                buckets=search.DEFAULT_BUCKETS):
    return search.eligible_distribution(_cat(spark, root).titles_enriched, min_votes, era, start_year, genre,
                                        buckets)


def movie_directors(spark, root):
    c = _cat(spark, root)
    return search.movie_directors(c.title_basics, c.title_crew, c.name_basics)


# Dashboards.
def buckets_by_era(spark, root):
    return dashboards.buckets_by_era(_cat(spark, root).titles_enriched)


def releases_over_time(spark, root):
    return dashboards.releases_over_time(_cat(spark, root).titles_enriched)


def genre_ratings(spark, root):
    return dashboards.genre_ratings(_cat(spark, root).titles_enriched)


def popularity_vs_rating(spark, root):
    return dashboards.popularity_vs_rating(_cat(spark, root).titles_enriched)


def top_movies_table(spark, root, n: int = 10):
    return dashboards.top_movies_table(_cat(spark, root).titles_enriched, n)


def director_productivity(spark, root):
    return dashboards.director_productivity(_cat(spark, root).director_credits)


def director_reach(spark, root):
    return dashboards.director_reach(_cat(spark, root).director_credits)


def director_quality_scale(spark, root):
    return dashboards.director_quality_scale(_cat(spark, root).director_credits)


def collaboration_matrix(spark, root):
    return dashboards.collaboration_matrix(_cat(spark, root).director_credits)


def credit_completeness(spark, root):
    return dashboards.credit_completeness(_cat(spark, root).movie_credits)


def season_ratings(spark, root, n: int = 5):
    return dashboards.season_ratings(_cat(spark, root).episode_enriched, n)


def season_votes(spark, root, n: int = 5):
    return dashboards.season_votes(_cat(spark, root).episode_enriched, n)


def episode_volume(spark, root):
    return dashboards.episode_volume(_cat(spark, root).episode_enriched)


def credit_mix(spark, root, by_series: bool = False):
    return dashboards.credit_mix(_cat(spark, root).episode_credits, by_series)


def recurring_people(spark, root, series_tconst: str | None = None):
    return dashboards.recurring_people(_shared(spark, root).series_people_rollup, series_tconst)


def people_impact(spark, root):
    return dashboards.people_impact(_shared(spark, root).series_people_rollup)


def akas_by_region(spark, root):
    return dashboards.akas_by_region(_cat(spark, root).series_akas)


def akas_by_language(spark, root):
    return dashboards.akas_by_language(_cat(spark, root).series_akas)


def localization_breadth(spark, root):
    return dashboards.localization_breadth(_cat(spark, root).series_akas)


def localization_breadth_approx(spark, root):
    return dashboards.localization_breadth_approx(_cat(spark, root).series_akas)


def coverage_ratios(spark, root):
    c = _shared(spark, root)
    # One mart after the other, each stored: in one plan they would all be built at the same time, two of them twice.
    return dashboards.coverage_ratios(*[c.stored_mart(m) for m in ("director_credits", "movie_credits", "episode_enriched", "series_akas")])


def saved_segments(spark, root):
    c = _warehouse(spark, root)
    marts = {m: c.mart(m) for m in MART_NAMES}
    return dashboards.segment_sizes(marts)


# Data quality.
def _staging(c: Catalogue | StoredCatalogue, with_diary: bool = True) -> dict[str, DataFrame | None]:
    """Staging tables by name; None where the input hasn't landed."""
    names = list(CATALOGUE_TABLES) + (["letterboxd_diary"] if with_diary else [])
    return {n: c.staging(n) if c.has(n) else None for n in names}


def check_sources(spark, root):
    return quality.check_sources(spark, _staging(_cat(spark, root)))


def check_row_counts(spark, root, min_rows: int = 1, overrides: dict[str, int] | None = None):
    c = _warehouse(spark, root)
    tables = _staging(c, with_diary=False)
    tables |= {MART_NAMES[m]: c.mart(m) if c.has(m) else None for m in CATALOGUE_MARTS}
    return quality.assert_counts_ok(quality.check_row_counts(spark, tables, min_rows, overrides))


def profile_staging(spark, root, log_samples: bool = True):
    landed = {name: df for name, df in _staging(_cat(spark, root)).items() if df is not None}
    return quality.profile_staging(spark, landed, log_samples)


def profile_marts(spark, root):
    c = _warehouse(spark, root)
    return quality.profile_marts({m: c.mart(m) for m in MART_NAMES})


# Exports.
def mart_search_documents(spark, root):
    from cinemart.plans import exports

    c = _warehouse(spark, root)
    return exports.mart_documents({m: c.mart(m) for m in MART_NAMES})


def _raw_dumps(c: Catalogue) -> dict[str, DataFrame]:
    """The dumps that can be read; the others are logged and left out."""
    found = {}
    for table in CATALOGUE_TABLES:
        try:
            found[table] = c.raw(table)
        except (ValueError, PySparkException) as error:
            log.error("%s left out: %s", table, error)
    return found


def catalogue_dump_documents(spark, root, id_column: str | None = None, op: str = "index"):
    from cinemart.plans import exports

    return exports.dump_documents(_raw_dumps(_cat(spark, root)), id_column, op)


def catalogue_dump_messages(spark, root, topic: str = "movies", key_column: str | None = None):
    from cinemart.plans import exports

    return exports.dump_messages(_raw_dumps(_cat(spark, root)), topic, key_column)


def dump_load_report(spark, folder: str, store: str | None = None):
    """Load every dump file in ``folder`` into its index in ``store``, and report on each file."""
    from cinemart.plans import exports

    return exports.load_dumps(spark, folder, store or new_work_dir(spark, "indexes"))


def index_field_types(spark, root):
    """The kinds of value that each field of the dumps holds, and the type that takes them all."""
    from cinemart.plans import exports

    return exports.field_types(_raw_dumps(_cat(spark, root)))


def bulk_load_rejects(spark, root):
    """Values that an index typed by its first documents turns down, by file and line."""
    from cinemart.plans import exports

    return exports.type_conflicts(_raw_dumps(_cat(spark, root)))


def bulk_index_marts(spark, root, store: str | None = None):
    """Deliver the documents of all marts to their indexes in ``store``, and count what arrived."""
    from cinemart.plans import exports

    return exports.deliver(mart_search_documents(spark, root), store or new_work_dir(spark, "indexes"))


def dump_load_dry_run(spark, root):
    from cinemart.plans import exports

    return exports.dry_run(_raw_dumps(_cat(spark, root)))


def refresh_all_marts(spark, root, out_root: str | None = None):
    """Load, rebuild and count everything into ``out_root`` (a fresh folder
    under the shared checkpoint folder by default)."""
    return refresh_all(spark, root, out_root or new_work_dir(spark, "refresh"))


def mart_database_sync(spark, root, url: str, table: str = "mart_director_credits", batch_size: int = 1000,
                       fetch_size: int = 2000):
    """Copy the partnership mart into a relational table and read it back."""
    from cinemart.sources import jdbc

    m3 = _cat(spark, root).director_credits.drop("last_refreshed_at")
    jdbc.write_table(m3, url, table, batch_size)
    return jdbc.read_table(spark, url, table, fetch_size, split_by="first_movie_year").select(*m3.columns)


# Audits.
def catalogue_key_conflicts(spark, root):
    return audits.all_key_conflicts(_raw_dumps(_cat(spark, root)))


def title_basics_key_conflicts(spark, root):
    return audits.key_conflicts(_cat(spark, root).raw("title_basics"), "title_basics")


def episode_orphans(spark, root):
    c = _cat(spark, root)
    return audits.episode_orphans(c.title_episode, c.title_basics)


def diary_late_logs(spark, root, min_days: int = 30):
    return audits.late_logs(_cat(spark, root).letterboxd_diary, min_days)


def series_season_gaps(spark, root):
    c = _cat(spark, root)
    return audits.season_gaps(c.title_episode, c.title_basics)


def dangling_ids(spark, root):
    c = _cat(spark, root)
    return audits.dangling_ids({t: c.staging(t) for t in CATALOGUE_TABLES})
