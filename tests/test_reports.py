"""Report, search and export cases on small hand-built marts."""

import datetime as dt
import json

import pytest

from cinemart import jobs
from cinemart.catalogue import Catalogue
from cinemart.plans import diary_reports, search
from cinemart.schemas import STAGING
from cinemart.sources import documents
from tests.conftest import data_dir, rows


def diary_table(spark, data):
    full = [(i + 1, *d, None) for i, d in enumerate(data)]
    return spark.createDataFrame(full, STAGING["letterboxd_diary"])


def test_never_rewatched_filters_apply_before_grouping(spark):
    d = diary_table(spark, [(dt.date(2023, 3, 1), "Heat", 1995, None, 4.0, False, None, None),
                            (dt.date(2024, 3, 1), "Heat", 1995, None, 5.0, True, None, None)])
    assert rows(diary_reports.never_rewatched(d)) == []
    only_2023 = rows(diary_reports.never_rewatched(d, year=2023))
    assert [(r["film_name"], r["diary_entries"]) for r in only_2023] == [("Heat", 1)]
    with pytest.raises(ValueError):
        diary_reports.never_rewatched(d, year=1500)
    with pytest.raises(ValueError):
        diary_reports.recent_entries(d, limit=0)


def test_movie_entries_name_with_apostrophe_and_missing_name(spark):
    d = diary_table(spark, [(dt.date(2020, 1, 1), "Schindler's List", 1993, None, 5.0, False, None, None),
                            (dt.date(2020, 1, 2), " schindler's list", 1993, None, 4.0, False, None, None)])
    out = rows(diary_reports.movie_entries(d, "SCHINDLER'S LIST", 1993))
    assert [r["diary_id"] for r in out] == [2, 1]
    with pytest.raises(ValueError):
        diary_reports.movie_entries(d, None)


def test_year_overview_without_entries_keeps_one_row(spark):
    d = diary_table(spark, [(dt.date(2020, 1, 1), "A", 1993, None, 5.0, False, None, None)])
    out = rows(diary_reports.year_overview(d, 2024))
    assert out == [{"watched_year": "2024", "films_logged": 0, "unique_titles": 0, "avg_rating": None,
                    "rewatch_count": 0, "first_watch_date": None, "last_watch_date": None}]


def credits_mart(spark, data):
    cols = ["tconst", "primary_title", "start_year", "directors_names", "actors_names", "dop_names",
            "editor_names", "composer_names"]
    return spark.createDataFrame(data, ", ".join(f"{c} {'int' if c == 'start_year' else 'string'}" for c in cols))


def test_filmography_exact_member_only(spark):
    """The people are made up."""
    m2 = credits_mart(spark, [("tt1", "Salt", 2004, None, "Ines Quay", None, None, None),
                              ("tt2", "Peat", 2011, "Ines Quay", "Ora Fenn, Ines Quay III", None, None, None),
                              ("tt3", "Silt", 2015, None, "Ora Fenn, Ines Quay", None, None, None)])
    out = rows(search.filmography(m2, "actor", " INES quay "))
    assert {r["tconst"] for r in out} == {"tt1", "tt3"} and out[0]["dop"] == ""
    assert rows(search.filmography(m2, "actor", "Ora Fenn, Ines Quay")) == []


def test_recommend_genre_tokens_and_seed(spark):
    m1 = spark.createDataFrame(
        [("tt1", "A", "movie", 2000, "Music", 7.0, 20000, "good", "2000s"),
         ("tt2", "B", "movie", 2000, "Musical", 7.0, 20000, "good", "2000s"),
         ("tt3", "C", "movie", 2000, "Action,Sci-Fi", 9.0, 50000, "excellent", "2000s"),
         ("tt4", "D", "movie", 2000, "Drama", 2.0, 50000, "poor", "2000s")],
        "tconst string, primary_title string, title_type string, start_year int, genres string, "
        "average_rating double, num_votes int, rating_bucket string, era string")
    m2 = credits_mart(spark, [("tt1", "A", 2000, "Dir", None, "Dop", None, None)])
    music = rows(search.with_makers(search.pick_movies(m1, genre="music", seed=1), m2))
    assert [(r["tconst"], r["director"], r["cinematographer"]) for r in music] == [("tt1", "Dir", "Dop")]
    assert [r["tconst"] for r in rows(search.with_makers(search.pick_movies(m1, genre="sci", seed=1), m2))] == ["tt3"]
    first = {r["tconst"] for r in rows(search.pick_movies(m1, count=2, seed=7))}
    again = {r["tconst"] for r in rows(search.pick_movies(m1, count=2, seed=7))}
    assert first == again and len(first) == 2 and "tt4" not in first
    dist = {r["rating_bucket"]: r for r in rows(search.eligible_distribution(m1))}
    assert dist["poor"]["selected"] is False and dist["good"]["eligible_total"] == 4
    assert dist["good"]["selected_total"] == 3


def test_recommended_movies_have_the_makers_of_the_credits_mart(spark):
    root = data_dir("sf0.01")
    picked = rows(jobs.recommend_movies(spark, root, count=40, seed=3, min_votes=0))
    mart = {r["tconst"]: r for r in rows(Catalogue(spark, root).movie_credits)}
    assert len(picked) == len({r["tconst"] for r in picked}) == 40 and any(r["director"] for r in picked)
    for r in picked:
        want = mart[r["tconst"]]
        assert (r["title"], r["director"], r["cinematographer"]) == (
            want["primary_title"], want["directors_names"] or "", want["dop_names"] or "")


def test_document_ids_and_sources(spark):
    m3 = spark.createDataFrame([("nm1", None, "D", None), ("nm2", "", "E", "F")],
                               "director_nconst string, dop_nconst string, director_name string, dop_name string")
    docs = rows(documents.to_documents(m3, "director_credits", "mart_director_credits"), ["_id"])
    assert [d["_id"] for d in docs] == ["nm1::none", "nm2::none"]
    assert json.loads(docs[0]["_source"]) == {"director_nconst": "nm1", "dop_nconst": None, "director_name": "D",
                                              "dop_name": None}
    m7 = spark.createDataFrame([("tt1", None, "")], "episode_tconst string, region string, language string")
    assert rows(documents.to_documents(m7, "series_akas", "x"))[0]["_id"] == "tt1::na::na"


def test_bulk_writer_retries_then_reports(spark):
    docs = spark.createDataFrame([("idx", str(i), json.dumps({"n": i})) for i in range(7)],
                                 "_index string, _id string, _source string")

    def flaky_factory():
        class Flaky:
            calls = 0

            def bulk(self, index, actions):
                Flaky.calls += 1
                if Flaky.calls == 1:
                    raise documents.ConnectionFailure("connection refused")
                return [{"ok": a["_id"] != "3", "status": 201 if a["_id"] != "3" else 400,
                         "error": None if a["_id"] != "3" else {"type": "mapper_parsing_exception",
                                                                 "reason": "bad"}} for a in actions]
        return Flaky()

    status = documents.write_documents(docs.coalesce(1), flaky_factory, chunk=3, backoff_seconds=0.01)
    out = rows(status, ["_id"])
    assert len(out) == 7 and sum(1 for r in out if r["ok"]) == 6
    assert out[0]["attempts"] == 2
    dead = rows(documents.rejects(status))
    assert [(d["_id"], d["error_reason"]) for d in dead] == [("3", "mapper_parsing_exception: bad")]
    with pytest.raises(RuntimeError):
        documents.fail_on_errors(documents.index_summary(status))


def test_genre_ratings_tokens_and_movies_without_genre(spark):
    from cinemart.plans import dashboards, marts

    def title(tconst, title_type, genres):
        return (tconst, title_type, tconst, tconst, False, 2001, None, 90, genres)

    basics = spark.createDataFrame([
        title("m1", "movie", "Drama,Drama"), title("m2", "movie", " Comedy , Drama,"),
        title("m3", "movie", None), title("m4", "movie", ""), title("m5", "movie", "Comedy"),
        title("s1", "tvSeries", "Drama"),
    ], STAGING["title_basics"])
    ratings = spark.createDataFrame([("m1", 8.5, 100), ("m2", 6.0, 50), ("m3", 9.0, 10), ("s1", 9.9, 1000)],
                                    STAGING["title_ratings"])
    out = rows(dashboards.genre_ratings(marts.titles_enriched(basics, ratings)), order=["genre"])
    assert out == [
        {"genre": "Comedy", "movie_count": 2, "rated_count": 1, "avg_rating": 6.0, "total_votes": 50,
         "excellent_count": 0},
        {"genre": "Drama", "movie_count": 2, "rated_count": 2, "avg_rating": 7.25, "total_votes": 150,
         "excellent_count": 1},
        {"genre": None, "movie_count": 2, "rated_count": 1, "avg_rating": 9.0, "total_votes": 10,
         "excellent_count": 1},
    ]
