"""Hand-computed mart cases, one or more per semantic trap."""

import datetime as dt

from cinemart.plans import marts
from cinemart.schemas import STAGING
from tests.conftest import rows

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def table(spark, name, data):
    return spark.createDataFrame(data, STAGING[name])


def basics_row(tconst, title_type, title, start_year=2000, original=None):
    return (tconst, title_type, title, original or title, False, start_year, None, 90, "Drama")


def test_titles_enriched_buckets_and_eras(spark):
    years = [1949, 1950, 1980, 2000, 2010, 2020, None]
    ratings = [8.0, 6.0, 4.0, 3.9, None, 7.0, 9.0]
    basics = table(spark, "title_basics", [basics_row(f"tt{i}", "movie", f"T{i}", y) for i, y in enumerate(years)])
    rt = table(spark, "title_ratings", [(f"tt{i}", r, 10) for i, r in enumerate(ratings) if r is not None])
    out = rows(marts.titles_enriched(basics, rt, AT), ["tconst"])
    assert [r["rating_bucket"] for r in out] == ["excellent", "good", "average", "poor", "unrated", "good",
                                                 "excellent"]
    assert [r["era"] for r in out] == ["pre-1950", "1950s-1970s", "1980s-1990s", "2000s", "2010s", "2020s+", None]


def credits_inputs(spark, crew_rows, principal_rows, name_rows, basics_rows=None):
    basics = table(spark, "title_basics", basics_rows or [basics_row("tt1", "movie", "Film")])
    crew = table(spark, "title_crew", crew_rows)
    principals = table(spark, "title_principals", principal_rows)
    names = table(spark, "name_basics", [(n, p, None, None, None, None) for n, p in name_rows])
    return basics, crew, principals, names


def test_movie_credits_namesakes_and_unknown_people(spark):
    basics, crew, principals, names = credits_inputs(
        spark, [("tt1", "nm9,nm1", None)],
        [("tt1", 1, "nm2", "actor", None, None), ("tt1", 2, "nm3", "actress", None, None),
         ("tt1", 3, "nm4", "self", "Director of Photography", None), ("tt1", 4, None, "actor", None, None),
         ("tt1", 5, "nm5", "producer", "supervising editor", None)],
        [("nm1", "Dee Rector"), ("nm2", "Sam Same"), ("nm3", "Sam Same"), ("nm4", "Pho Tog"), ("nm5", "Ed It")])
    r = rows(marts.movie_credits(basics, crew, principals, names, None, AT))[0]
    assert r["directors_nconsts"] == "nm1,nm9" and r["directors_names"] == "Dee Rector"
    assert r["actors_nconsts"] == "nm2,nm3" and r["actors_names"] == "Sam Same"
    assert r["dop_nconsts"] == "nm4" and r["editor_nconsts"] == "nm5" and r["composer_nconsts"] is None
    assert r["average_rating"] is None and r["num_votes"] is None


def test_director_credits_repeated_director_and_no_dop(spark):
    basics, crew, principals, names = credits_inputs(spark, [("tt1", "nm1,nm1", None)], [], [("nm1", "D")])
    ratings = table(spark, "title_ratings", [("tt1", 7.0, 100)])
    out = rows(marts.director_credits(basics, crew, principals, names, ratings, AT))
    assert len(out) == 1
    r = out[0]
    assert r["dop_nconst"] is None and r["movie_count"] == 1 and r["total_votes"] == 200
    assert r["avg_rating"] == 7.0 and r["director_name"] == "D"
    no_ratings = rows(marts.director_credits(basics, crew, principals, names, None, AT))[0]
    assert no_ratings["total_votes"] == 0 and no_ratings["avg_rating"] is None


def series_inputs(spark):
    basics = table(spark, "title_basics", [
        basics_row("ttS", "tvSeries", "Show"), basics_row("ttE1", "tvEpisode", "Pilot"),
        basics_row("ttE2", "tvEpisode", "Two"), basics_row("ttM", "movie", "Not A Show"),
        basics_row("ttE3", "tvEpisode", "Orphaned")])
    episode = table(spark, "title_episode", [("ttE1", "ttS", 1, 1), ("ttE2", "ttS", 1, 2), ("ttE3", "ttM", 1, 1),
                                             ("ttE9", "ttS", 2, 1)])
    return basics, episode


def test_episode_credits_and_rollup_count_writer_twice(spark):
    basics, episode = series_inputs(spark)
    crew = table(spark, "title_crew", [("ttE1", None, "nm7"), ("ttE2", "", "nm7, ,")])
    principals = table(spark, "title_principals", [("ttE1", 1, "nm7", "Writer", "story", None),
                                                   ("ttE1", 2, "", "actor", None, None)])
    names = table(spark, "name_basics", [("nm7", "Wri Ter", None, None, None, None)])
    ratings = table(spark, "title_ratings", [("ttE1", 8.0, 10)])
    m4 = marts.episode_credits(basics, episode, principals, crew, names, ratings, AT)
    out = rows(m4, ["episode_tconst", "job"])
    assert [(r["episode_tconst"], r["credit_type"], r["job"]) for r in out] == [
        ("ttE1", "writer", "story"), ("ttE1", "writer", None), ("ttE2", "writer", None)]
    assert {r["series_title"] for r in out} == {"Show"}
    m5 = rows(marts.series_people_rollup(m4, AT))
    assert len(m5) == 1
    assert m5[0]["episode_count"] == 2 and m5[0]["total_episode_votes"] == 20 and m5[0]["season_count"] == 1


def test_episode_enriched_and_series_akas(spark):
    basics, episode = series_inputs(spark)
    akas = table(spark, "title_akas", [("ttE1", 1, "Pilote", "FR", "fr", None, None, True),
                                       ("ttE1", 2, "Piloto", "ES", None, None, None, False),
                                       ("ttE1", 3, "Pilote", "FR", "fr", None, None, False)])
    m6 = marts.episode_enriched(basics, episode, akas, None, AT)
    out = {r["episode_tconst"]: r for r in rows(m6)}
    assert set(out) == {"ttE1", "ttE2"}
    assert out["ttE1"]["episode_aka_count"] == 3 and out["ttE1"]["episode_regions"] == "ES,FR"
    assert out["ttE1"]["episode_languages"] == "fr"
    assert out["ttE2"]["episode_aka_count"] == 0 and out["ttE2"]["episode_regions"] is None
    m7 = rows(marts.series_akas(m6, akas, AT), ["episode_tconst", "region"])
    assert [(r["episode_tconst"], r["region"], r["aka_count"], r["sample_titles"]) for r in m7] == [
        ("ttE1", "ES", 1, "Piloto"), ("ttE1", "FR", 2, "Pilote"), ("ttE2", None, 0, None)]


def diary_table(spark, data):
    full = [(i + 1, *d, None) for i, d in enumerate(data)]
    return spark.createDataFrame(full, STAGING["letterboxd_diary"])


def test_diary_rollup_tags_and_missing_dates(spark):
    d = diary_table(spark, [(None, "Film", 2000, None, 4.0, False, "A, a,,b", None),
                            (dt.date(2021, 5, 1), "Film", None, "u", None, True, None, dt.date(2021, 4, 30))])
    out = {(r["metric_type"], r["metric_key"]): r for r in rows(marts.diary_rollup(d, AT))}
    assert out[("overall", "all")]["films_logged"] == 2 and out[("overall", "all")]["unique_titles"] == 2
    assert out[("tag", "a")]["films_logged"] == 2 and out[("tag", "b")]["films_logged"] == 1
    assert out[("watched_month", "2021-04")]["rewatch_count"] == 1
    assert ("film_year", "2000") in out and len([k for k in out if k[0] == "watched_month"]) == 1


def test_movie_matches_ranks_counts_and_labels(spark):
    basics = table(spark, "title_basics", [
        basics_row("tt1", "movie", "Alpha", 2000, original="Beta"),
        basics_row("tt2", "movie", "Beta", 2000),
        basics_row("tt3", "movie", "Gamma", 2001),
        basics_row("tt4", "movie", "Delta", 2002, original="Orig Delta"),
        basics_row("tt5", "tvSeries", "Gamma", 2001)])
    ratings = table(spark, "title_ratings", [("tt1", 5.0, 500), ("tt2", 5.0, 5)])
    d = diary_table(spark, [(dt.date(2020, 1, 1), "beta", 2000, None, 3.0, False, None, None),
                            (dt.date(2020, 1, 2), "Gamma", 2001, None, 3.0, False, None, None),
                            (dt.date(2020, 1, 3), "Gamma", None, None, 3.0, False, None, None),
                            (dt.date(2020, 1, 4), "orig delta", 2002, None, 3.0, False, None, None),
                            (dt.date(2020, 1, 5), "Gamma ", 2001, None, 3.0, False, None, None)])
    out = {r["diary_id"]: r for r in rows(marts.movie_matches(d, basics, ratings, AT))}
    assert len(out) == 5
    assert out[1]["matched_tconst"] == "tt2" and out[1]["candidate_count"] == 2
    assert out[1]["match_confidence"] == "exact_primary_title_year"
    assert out[2]["matched_tconst"] == "tt3" and out[2]["candidate_count"] == 1
    assert out[3]["match_confidence"] == "unmatched" and out[3]["candidate_count"] is None
    assert out[4]["match_confidence"] == "exact_original_title_year" and out[4]["matched_start_year"] == 2002
    assert out[5]["match_confidence"] == "unmatched"
