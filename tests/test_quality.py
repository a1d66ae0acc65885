"""Input guards, row-count floors and profiles."""

import pytest

from cinemart.plans import quality
from cinemart.schemas import STAGING
from tests.conftest import rows


def test_check_sources_reports_missing_empty_and_optional(spark):
    basics = spark.createDataFrame([("tt1", "movie", "A", "A", False, 2000, None, 90, "Drama")],
                                   STAGING["title_basics"])
    empty_crew = spark.createDataFrame([], STAGING["title_crew"])
    staging = {"title_basics": basics, "title_crew": empty_crew, "title_ratings": None}
    out = {(r["mart"], r["input"]): r for r in rows(quality.check_sources(spark, staging))}
    assert out[("titles_enriched", "title_basics")]["status"] == "ok"
    assert out[("titles_enriched", "title_ratings")]["status"] == "missing"
    assert out[("movie_credits", "title_ratings")]["status"] == "warn"
    assert out[("movie_credits", "title_crew")]["status"] == "empty"
    assert out[("movie_credits", "title_crew")]["row_count"] == 0
    assert out[("diary_rollup", "letterboxd_diary")]["row_count"] is None
    blocked = quality.blocked_marts(quality.check_sources(spark, staging))
    assert "titles_enriched" in blocked and "movie_credits" in blocked


def test_row_count_floors_and_failure(spark):
    one = spark.range(1)
    out = {r["table_name"]: r for r in rows(quality.check_row_counts(
        spark, {"a": one, "b": one, "c": None}, min_rows=1, overrides={"b": 5}))}
    assert (out["a"]["status"], out["b"]["status"], out["c"]["status"]) == ("ok", "below_min", "missing")
    with pytest.raises(RuntimeError, match="b=below_min"):
        quality.assert_counts_ok(quality.check_row_counts(spark, {"a": one, "b": one}, overrides={"b": 5}))
    with pytest.raises(ValueError):
        quality.require_rows(spark.range(0), "empty")


def test_profile_staging_counts_cinematographers(spark):
    principals = spark.createDataFrame(
        [("tt1", 1, "nm1", "cinematographer", None, None), ("tt1", 2, "nm2", "self", "Director of Photography", None),
         ("tt1", 3, "nm3", "actor", None, None)], STAGING["title_principals"])
    out = rows(quality.profile_staging(spark, {"title_principals": principals}, log_samples=True))
    assert out == [{"table_name": "title_principals", "row_count": 3, "dop_rows": 2}]
