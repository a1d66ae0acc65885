"""Plan shape and invariants: no Python per row, no cartesian products,
pruned scans, skew splitting, unique grains, partition-count independence."""

import re

import pytest
from pyspark.sql import functions as F

from cinemart import jobs
from cinemart.catalogue import Catalogue
from tests.conftest import data_dir

MART_KEYS = {
    "titles_enriched": ["tconst"],
    "movie_credits": ["tconst"],
    "director_credits": ["director_nconst", "dop_nconst"],
    "episode_credits": ["episode_tconst", "person_nconst", "credit_type", "job", "characters"],
    "series_people_rollup": ["series_tconst", "person_nconst", "credit_type"],
    "episode_enriched": ["episode_tconst"],
    "series_akas": ["episode_tconst", "region", "language"],
    "diary_rollup": ["metric_type", "metric_key"],
    "movie_matches": ["diary_id"],
}

REPORT_JOBS = ["top_movies", "top_contributors", "season_ratings", "filmography", "diary_top_tags", "match_quality",
               "top_film_entries", "recommendation_distribution", "localization_breadth_approx", "credit_mix"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("mart", list(MART_KEYS))
def test_mart_plans_stay_native(cat, mart):
    plan = physical(cat.mart(mart))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plans_stay_native(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("mart", list(MART_KEYS))
def test_mart_grain_is_unique(cat, mart):
    keys = MART_KEYS[mart]
    df = cat.mart(mart)
    dupes = df.groupBy(*keys).count().filter(F.col("count") > 1).count()
    assert dupes == 0


def test_matches_keep_every_diary_row(cat):
    assert cat.movie_matches.count() == cat.letterboxd_diary.count()


def test_scan_reads_only_needed_columns(spark):
    plan = physical(jobs.releases_over_time(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.releases_over_time(
        spark, data_dir("sf0.01"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    basics = [s for s in schemas if "title_type" in s]
    assert basics and all("genres" not in s and "original_title" not in s for s in basics)
    assert "Scan parquet" in plan


def test_results_do_not_depend_on_partition_count(spark):
    def snapshot(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            cat = Catalogue(spark, data_dir("sf0.01"))
            cols = [c for c in cat.series_people_rollup.columns if c != "last_refreshed_at"]
            # Double sums depend on summation order in the last bits; compare at 9 places.
            out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in cat.series_people_rollup.select(*cols).collect()]
            return sorted(out, key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert snapshot(3) == snapshot(17)


def test_refresh_writes_every_table_and_reports_read_it_back(spark, tmp_path):
    from cinemart.catalogue import StoredCatalogue
    from cinemart.plans import validation
    from cinemart.plans.refresh import refresh_all

    out = {r["table_name"]: r for r in refresh_all(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    assert len(out) == 17 and all(r["status"] == "ok" for r in out.values())
    stored = StoredCatalogue(spark, str(tmp_path))
    assert stored.titles_enriched.count() == out["mart_titles_enriched"]["row_count"]
    live = Catalogue(spark, data_dir("sf0.001"))
    got = validation.top_movies(stored.titles_enriched).collect()
    want = validation.top_movies(live.titles_enriched).collect()
    assert got == want
