"""Every job with a reference SQL statement must return the same rows as
DuckDB running that statement over the same raw tables."""

import math

import duckdb
import pandas as pd
import pytest

from cinemart import jobs
from cinemart.plans import audits, dashboards, diary_reports, search
from cinemart.plans.reference_sql import mart_select, with_chain
from tests.conftest import data_dir

RAW_TABLES = ["title_basics", "title_ratings", "name_basics", "title_crew", "title_principals", "title_episode",
              "title_akas", "film_diary"]

CASES = {
    "load_title_basics": (jobs.load_title_basics, "SELECT * FROM stg_title_basics"),
    "load_title_ratings": (jobs.load_title_ratings, "SELECT * FROM stg_title_ratings"),
    "load_name_basics": (jobs.load_name_basics, "SELECT * FROM stg_name_basics"),
    "load_title_crew": (jobs.load_title_crew, "SELECT * FROM stg_title_crew"),
    "load_title_principals": (jobs.load_title_principals, "SELECT * FROM stg_title_principals"),
    "load_title_episode": (jobs.load_title_episode, "SELECT * FROM stg_title_episode"),
    "load_title_akas": (jobs.load_title_akas, "SELECT * FROM stg_title_akas"),
    "load_film_diary": (jobs.load_film_diary, "SELECT * FROM stg_diary"),
    "build_titles_enriched": (jobs.build_titles_enriched, "SELECT * FROM mart_titles_enriched"),
    "build_movie_credits": (jobs.build_movie_credits, "SELECT * FROM mart_movie_credits"),
    "build_director_credits": (jobs.build_director_credits, "SELECT * FROM mart_director_credits"),
    "build_episode_credits": (jobs.build_episode_credits, "SELECT * FROM mart_episode_credits"),
    "build_series_people_rollup": (jobs.build_series_people_rollup, "SELECT * FROM mart_series_people_rollup"),
    "build_episode_enriched": (jobs.build_episode_enriched, "SELECT * FROM mart_episode_enriched"),
    "build_series_akas": (jobs.build_series_akas, "SELECT * FROM mart_series_akas"),
    "build_diary_rollup": (jobs.build_diary_rollup, "SELECT * FROM mart_letterboxd_diary"),
    "build_diary_movie_matches": (jobs.build_diary_movie_matches, "SELECT * FROM mart_letterboxd_movie_matches"),
    "diary_overview": (jobs.diary_overview, diary_reports.DIARY_OVERVIEW_SQL),
    "diary_monthly": (jobs.diary_monthly, diary_reports.DIARY_MONTHLY_SQL),
    "diary_top_tags": (jobs.diary_top_tags, diary_reports.DIARY_TOP_TAGS_SQL),
    "diary_top_film_years": (jobs.diary_top_film_years, diary_reports.DIARY_TOP_FILM_YEARS_SQL),
    "diary_rewatch_months": (jobs.diary_rewatch_months, diary_reports.DIARY_REWATCH_MONTHS_SQL),
    "diary_year_overview": (jobs.diary_year_overview, diary_reports.DIARY_YEAR_OVERVIEW_SQL),
    "diary_recent_entries": (jobs.diary_recent_entries, diary_reports.DIARY_RECENT_ENTRIES_SQL),
    "diary_film_year_entries": (jobs.diary_film_year_entries, diary_reports.DIARY_FILM_YEAR_ENTRIES_SQL),
    "diary_movie_entries": (jobs.diary_movie_entries, diary_reports.DIARY_MOVIE_ENTRIES_SQL),
    "diary_never_rewatched": (jobs.diary_never_rewatched, diary_reports.DIARY_NEVER_REWATCHED_SQL),
    "diary_metrics_browse": (jobs.diary_metrics_browse, diary_reports.DIARY_METRICS_BROWSE_SQL),
    "filmography": (jobs.filmography, search.FILMOGRAPHY_SQL),
    "recommendation_distribution": (jobs.recommendation_distribution, search.RECOMMENDATION_DISTRIBUTION_SQL),
    "movie_directors": (jobs.movie_directors, search.MOVIE_DIRECTORS_SQL),
    "buckets_by_era": (jobs.buckets_by_era, dashboards.BUCKETS_BY_ERA_SQL),
    "releases_over_time": (jobs.releases_over_time, dashboards.RELEASES_OVER_TIME_SQL),
    "popularity_vs_rating": (jobs.popularity_vs_rating, dashboards.POPULARITY_VS_RATING_SQL),
    "top_movies_table": (jobs.top_movies_table, dashboards.TOP_MOVIES_TABLE_SQL),
    "director_productivity": (jobs.director_productivity, dashboards.DIRECTOR_PRODUCTIVITY_SQL),
    "director_reach": (jobs.director_reach, dashboards.DIRECTOR_REACH_SQL),
    "director_quality_scale": (jobs.director_quality_scale, dashboards.DIRECTOR_QUALITY_SCALE_SQL),
    "collaboration_matrix": (jobs.collaboration_matrix, dashboards.COLLABORATION_MATRIX_SQL),
    "credit_completeness": (jobs.credit_completeness, dashboards.CREDIT_COMPLETENESS_SQL),
    "season_ratings": (jobs.season_ratings, dashboards.SEASON_RATINGS_SQL),
    "season_votes": (jobs.season_votes, dashboards.SEASON_VOTES_SQL),
    "episode_volume": (jobs.episode_volume, dashboards.EPISODE_VOLUME_SQL),
    "credit_mix": (jobs.credit_mix, dashboards.CREDIT_MIX_SQL),
    "recurring_people": (jobs.recurring_people, dashboards.RECURRING_PEOPLE_SQL),
    "people_impact": (jobs.people_impact, dashboards.PEOPLE_IMPACT_SQL),
    "akas_by_region": (jobs.akas_by_region, dashboards.AKAS_BY_REGION_SQL),
    "akas_by_language": (jobs.akas_by_language, dashboards.AKAS_BY_LANGUAGE_SQL),
    "localization_breadth": (jobs.localization_breadth, dashboards.LOCALIZATION_BREADTH_SQL),
    "coverage_ratios": (jobs.coverage_ratios, dashboards.COVERAGE_RATIOS_SQL),
    "genre_ratings": (jobs.genre_ratings, dashboards.GENRE_RATINGS_SQL),
    "episode_orphans": (jobs.episode_orphans, audits.EPISODE_ORPHANS_SQL),
    "diary_late_logs": (jobs.diary_late_logs, audits.DIARY_LATE_LOGS_SQL),
    "series_season_gaps": (jobs.series_season_gaps, audits.SERIES_SEASON_GAPS_SQL),
    "dangling_ids": (jobs.dangling_ids, audits.DANGLING_IDS_SQL),
    "title_basics_key_conflicts": (jobs.title_basics_key_conflicts, audits.TITLE_BASICS_KEY_CONFLICTS_SQL),
}
# Columns holding the build or load time, which the statements cannot know.
CLOCK_COLUMNS = {"last_refreshed_at", "loaded_at"}
# The odd tables carry nulls, repeats and repeated keys; the marts and loaders are checked there too.
ODD_CASES = [n for n in CASES if n.startswith(("load_", "build_"))] + ["episode_orphans", "title_basics_key_conflicts",
                                                                          "series_season_gaps", "genre_ratings",
                                                                          "dangling_ids"]


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return str(v.date())
    return str(v)


def _frame(df: pd.DataFrame, cols) -> pd.DataFrame:
    return df[cols].map(_cell).astype(str).sort_values(cols).reset_index(drop=True)


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(scale):
        if scale not in cons:
            con = duckdb.connect()
            for t in RAW_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
            cons[scale] = con
        return cons[scale]

    yield get
    for con in cons.values():
        con.close()


def _compare(spark, duck, scale, name):
    job, sql = CASES[name]
    got = job(spark, data_dir(scale))
    cols = [c for c in got.columns if c not in CLOCK_COLUMNS]
    mine = got.select(*cols).toPandas()
    theirs = duck(scale).sql(with_chain(sql)).df()
    assert list(theirs[cols].columns) == cols
    a, b = _frame(mine, cols), _frame(theirs, cols)
    assert len(a) == len(b), f"{name}: {len(a)} rows, reference {len(b)}"
    assert a.equals(b), f"{name}: rows differ"


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, duck, name):
    _compare(spark, duck, "sf0.01", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_tables(spark, duck, name):
    _compare(spark, duck, "odd", name)


def test_mart_select_helper_names_the_mart():
    assert mart_select("mart_titles_enriched").strip().endswith("SELECT * FROM mart_titles_enriched")
