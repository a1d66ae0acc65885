"""Jobs do their costly steps once: each row is shuffled, each value typed and each mart built a single time."""

import re

import pytest

from cinemart import jobs
from cinemart.plans import marts
from cinemart.plans.refresh import row_mismatches
from tests.conftest import data_dir, rows


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unequal_rows_are_found_with_one_shuffle_per_table(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("b", None), ("c", 4)], "k string, v int")
    found = row_mismatches(left, right, ["k"])
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1), ("c", 3), ("c", 4)]
    assert len(re.findall(r"Exchange hashpartitioning", physical(row_mismatches(left, right, ["k"])))) == 2


def test_credits_of_long_running_series_count_the_same(spark, monkeypatch):
    credits = spark.createDataFrame(
        [("s1", "S", f"e{i // 2}", i // 4, i // 2, "p", "P", "actor", 8.0, 10) for i in range(12)]
        + [("s2", "T", "x", None, 1, "p", "P", "actor", None, None), (None, None, "y", 1, 1, "p", "P", "actor", 6.0, 1)],
        "series_tconst string, series_title string, episode_tconst string, season_number int, episode_number int, "
        "person_nconst string, person_name string, credit_type string, average_rating double, num_votes int")
    whole = rows(marts.series_people_rollup(credits).drop("last_refreshed_at"), ["series_tconst"])
    monkeypatch.setattr(marts, "LONG_RUNNING", 5)
    assert rows(marts.series_people_rollup(credits).drop("last_refreshed_at"), ["series_tconst"]) == whole
    first = whole[0]
    assert (first["episode_count"], first["season_count"], first["total_episode_votes"]) == (6, 3, 120) and len(whole) == 3


@pytest.mark.parametrize("name", ["top_series_people", "rollup_coverage", "recurring_people", "people_impact", "coverage_ratios"])
def test_reports_read_stored_marts(spark, name):
    """No join of credits with names or titles is left in the report's own plan."""
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "title_principals" not in plan and "name_basics" not in plan
