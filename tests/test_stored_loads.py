"""Jobs that store their tables, and jobs whose optional inputs are absent."""

import os

import pytest

from cinemart import jobs
from cinemart.plans.refresh import load_into

RATINGS = "line_no bigint, tconst string, average_rating string, num_votes string"


def test_second_load_adds_only_new_keys(spark, tmp_path):
    store = str(tmp_path)
    first = spark.createDataFrame([(1, "tt1", "5.0", "10"), (2, "tt2", "6.0", "20")], RATINGS)
    later = spark.createDataFrame([(1, "tt1", "9.0", "99"), (2, "tt3", "7.0", "30")], RATINGS)
    assert load_into(spark, "title_ratings", first, store).count() == 2
    assert load_into(spark, "title_ratings", first, store).count() == 2
    stored = load_into(spark, "title_ratings", later, store)
    assert {r.tconst: r.num_votes for r in stored.collect()} == {"tt1": 10, "tt2": 20, "tt3": 30}


@pytest.fixture()
def without_ratings(tmp_path):
    """A folder with links to all raw tables but the ratings."""
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for name in os.listdir(source):
        if not name.startswith("title_ratings"):
            os.symlink(f"{source}/{name}", tmp_path / name)
    return str(tmp_path)


def test_builds_without_ratings_have_null_ratings(spark, without_ratings):
    built = jobs.build_movie_credits(spark, without_ratings)
    assert built.count() > 0 and built.where("average_rating IS NOT NULL").isEmpty()
    with pytest.raises(ValueError, match="title_ratings is missing"):
        jobs.build_titles_enriched(spark, without_ratings)


def test_source_check_reports_absent_tables(spark, without_ratings):
    found = {(r.mart, r.input): r.status for r in jobs.check_sources(spark, without_ratings).collect()}
    assert found["titles_enriched", "title_ratings"] == "missing"
    assert found["movie_credits", "title_ratings"] == "warn"
    assert found["movie_credits", "title_basics"] == "ok"


TITLES = ("line_no bigint, tconst string, title_type string, primary_title string, original_title string, "
          "is_adult string, start_year string, end_year string, runtime_minutes string, genres string")


def test_later_ratings_reach_the_stored_mart(spark, tmp_path):
    """Titles 1 to 5: changed, kept as missing from the later dump, turned null, new, and only written differently."""
    root, store = str(tmp_path / "raw"), str(tmp_path / "store")
    titles = [(i, f"tt{i}", "movie", f"T{i}", f"T{i}", "0", "2000", "\\N", "90", "Drama") for i in range(1, 6)]
    first = [(1, "tt1", "7.9", "10"), (2, "tt2", "6.0", "20"), (3, "tt3", "5.0", "30"), (4, "tt5", "7.1", "50")]
    later = [(1, "tt1", "8.0", "12"), (2, "tt3", "\\N", "31"), (3, "tt4", "3.5", "5"), (4, "tt5", " 7.10", "50"),
             (5, "tt9", "9.0", "9"), (6, "tt1", "1.0", "1")]
    spark.createDataFrame(titles, TITLES).write.parquet(f"{root}/title_basics.parquet")
    spark.createDataFrame(first, RATINGS).write.parquet(f"{root}/title_ratings.parquet")
    spark.createDataFrame(later, RATINGS).write.parquet(f"{root}/title_ratings_later.parquet")
    jobs.load_title_ratings(spark, root, store)
    before = {r.tconst: r for r in jobs.build_titles_enriched(spark, root, store).collect()}
    updated = jobs.apply_ratings_update(spark, root, store)
    got = {r.tconst: (r.average_rating, r.num_votes, r.rating_bucket) for r in updated.collect()}
    assert got == {"tt1": (8.0, 12, "excellent"), "tt2": (6.0, 20, "good"), "tt3": (None, 31, "unrated"),
                   "tt4": (3.5, 5, "poor"), "tt5": (7.1, 50, "good")}
    touched = {r.tconst for r in updated.collect() if r.last_refreshed_at != before[r.tconst].last_refreshed_at}
    assert touched == {"tt1", "tt3", "tt4"}
    rebuilt = jobs.build_titles_enriched(spark, root, store).drop("last_refreshed_at")
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, updated.drop("last_refreshed_at").collect()))
    again = jobs.apply_ratings_update(spark, root, store)
    assert {r.tconst: (r.average_rating, r.num_votes, r.rating_bucket) for r in again.collect()} == got

    drift = {r.tconst: tuple(r)[1:] for r in jobs.title_rating_drift(spark, root).collect()}
    assert set(drift) == {"tt1", "tt3"}
    assert drift["tt3"] == (5.0, None, None, 30, 31, 1)
    assert drift["tt1"][2] == pytest.approx(0.1) and drift["tt1"][5] == 2
