"""Jobs over stored marts: they read what a refresh wrote and rebuild nothing."""

import datetime as dt
import json

import pytest

from cinemart import jobs
from cinemart.plans import quality, refresh
from cinemart.plans.refresh import refresh_all
from cinemart.schemas import CATALOGUE_TABLES, MART_NAMES
from cinemart.sources.tables import read_snapshot, write_bucketed
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    refresh_all(spark, data_dir("sf0.001"), folder, refreshed_at=dt.datetime(2020, 5, 17, 3))
    return folder


def test_reports_read_the_warehouse(spark, warehouse):
    fresh = jobs.mart_freshness(spark, warehouse).collect()
    assert len(fresh) == 7 and {r.last_refreshed_at for r in fresh} == {dt.datetime(2020, 5, 17, 3)}
    for report in (jobs.top_contributors, jobs.season_ratings, jobs.diary_overview, jobs.movie_directors):
        assert sorted(map(str, report(spark, warehouse).collect())) == sorted(map(str, report(spark, data_dir("sf0.001")).collect()))
    plan = jobs.top_contributors(spark, warehouse)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_segments_are_parts_of_their_marts(spark, warehouse):
    rows = {r.check: r.value for r in jobs.profile_marts(spark, warehouse).where("mart = 'titles_enriched'").collect()}
    segments = jobs.saved_segments(spark, warehouse).collect()
    assert len(segments) == 36 and rows["row_count"] > 0
    assert all(value >= 0 for r in segments for value in r if isinstance(value, int))


def test_profile_of_a_mart(spark):
    """The films and pairs are made up."""
    columns = "tconst string, num_votes int, average_rating double, era string, rating_bucket string"
    films = [("a", 5, 7.0, "old", "good"), ("b", None, None, None, "unrated"), ("c", 9, 6.0, "old", "good")]
    found = [tuple(r)[1:] for r in quality.profile_mart("titles_enriched", spark.createDataFrame(films, columns)).collect()]
    counts = {row for row in found if row[0] != "sample"}
    assert counts == {("row_count", None, 3), ("rated_rows", None, 2), ("rows_per_era", "old", 2), ("rows_per_era", None, 1),
                      ("rows_per_bucket", "good", 2), ("rows_per_bucket", "unrated", 1)}
    assert [(json.loads(key)["tconst"], rank) for check, key, rank in found if check == "sample"] == [("c", 1), ("a", 2), ("b", 3)]


def test_tables_in_buckets_hold_the_same_rows(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "BUCKETS_FROM", 0)
    names = {t.name for t in spark.catalog.listTables()}
    counts = refresh_all(spark, data_dir("sf0.001"), str(tmp_path), refreshed_at=dt.datetime(2020, 5, 17, 3))
    assert {r.status for r in counts.collect()} == {"ok"}
    for table in [*CATALOGUE_TABLES, *MART_NAMES.values()]:
        plain, bucketed = (read_snapshot(spark, f"{folder}/{table}") for folder in (warehouse, tmp_path))
        assert bucketed.columns == plain.columns
        # Means depend on the order of their sums in the last digits.
        held = [sorted(repr([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in t.collect()) for t in (plain, bucketed)]
        assert held[0] == held[1], table
    assert {t.name for t in spark.catalog.listTables()} == names


def test_joins_by_the_bucket_key_shuffle_nothing(spark, tmp_path):
    """The titles and votes are made up."""
    titles = write_bucketed(spark.createDataFrame([("a", "A"), ("b", None), (None, "C")], "k string, title string"), f"{tmp_path}/t", "k")
    votes = write_bucketed(spark.createDataFrame([("a", 1), ("a", 2), ("c", 3)], "k string, n int"), f"{tmp_path}/v", "k", ["n"])
    joined = titles.join(votes, "k", "left").groupBy("k", "title").agg({"n": "sum"})
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in joined.collect()} == {("a", "A", 3), ("b", None, None), (None, "C", None)}
    # A later version doesn't change what the frame at hand reads, and is what others find.
    write_bucketed(titles.where("k = 'a'"), f"{tmp_path}/t", "k")
    assert (titles.count(), read_snapshot(spark, f"{tmp_path}/t").count()) == (3, 1)
