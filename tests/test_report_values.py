"""Validation and match reports on a few invented rows, with answers worked out by hand."""

import datetime as dt

import pytest

from cinemart.plans import validation

MARCH, APRIL = dt.date(2021, 3, 9), dt.date(2021, 4, 2)


def found(df):
    return [tuple(r) for r in df.collect()]


def table(spark, columns, rows):
    """``columns`` maps names to types; cells left off the end of a row are null."""
    ddl = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return spark.createDataFrame([(*r, *[None] * (len(columns) - len(r))) for r in rows], ddl)


def test_title_reports(spark):
    columns = dict(tconst="string", title_type="string", primary_title="string", start_year="int", average_rating="double",
                   num_votes="int", rating_bucket="string", era="string")
    titles = table(spark, columns, [
        ("a", "movie", "Kelp", 2001, 8.0, 50, "excellent", "2000s"), ("b", "movie", "Loam", 1980, None, None, "unrated", "old"),
        ("c", "short", "Moss", None, 6.5, 50, "good", None), ("d", "movie", "Nook", 2010, 6.0, 50, "good", "2010s"),
        ("e", "short", "Ochre", 2010, 7.0, 3, "good", "2010s")])
    assert found(validation.rated_share(titles)) == [(5, 4, 80.0)]
    assert found(validation.bucket_counts(titles)) == [("good", 3), ("excellent", 1), ("unrated", 1)]
    assert found(validation.era_counts(titles)) == [("2000s", 1), ("2010s", 2), ("old", 1), (None, 1)]
    assert found(validation.rating_by_type(titles)) == [("movie", 7.0, 2), ("short", 6.75, 2)]
    assert found(validation.top_movies(titles)) == [
        ("a", "Kelp", 2001, 8.0, 50), ("d", "Nook", 2010, 6.0, 50), ("b", "Loam", 1980, None, None)]
    assert found(validation.rated_share(titles.limit(0))) == [(0, 0, None)]


def test_credit_reports(spark):
    roles = ["directors", "actors", "dop", "editor", "composer"]
    columns = dict(tconst="string", primary_title="string", start_year="int", average_rating="double", num_votes="int")
    columns |= {f"{role}_{kind}": "string" for role in roles for kind in ("nconsts", "names")}
    credits = table(spark, columns, [
        ("a", "Kelp", 2001, 8.0, 9, "p1,p2", "Ada, Bo", "p3", "Cy", "", "", "p1", "Ada"), ("b", "Loam", 2001, 9.0, 9, "p2", "Bo"),
        ("c", "Moss", None, None, None), ("d", "Nook", 1999, 5.0, 70)])
    assert found(validation.credit_coverage(credits)) == [(4, 2, 1, 0, 1, 0, 3)]
    assert found(validation.busiest_years(credits, 2)) == [(2001, 2), (1999, 1)]
    top = found(validation.top_credited_movies(credits))
    assert [r[0] for r in top] == ["d", "b", "a", "c"]
    assert top[2] == ("a", "Kelp", 2001, "Ada, Bo", "Cy", "", "Ada", None, 8.0, 9)


def test_partnership_reports(spark):
    columns = dict(director_nconst="string", dop_nconst="string", director_name="string", dop_name="string", movie_count="int",
                   avg_rating="double", total_votes="long", first_movie_year="int", last_movie_year="int")
    pairs = table(spark, columns, [
        ("p1", "q1", "Ada", "Cy", 3, 7.0, 100, 1990, 1999), ("p1", None, "Ada", None, 1, None, 5, 2001, 2001),
        ("p1", "q2", "Ada", "Di", 1, 8.25, 0, 2003, 2003), ("p2", "q1", None, "Cy", 3, 4.0, 105, 1970, 1971)])
    assert found(validation.director_coverage(pairs)) == [(4, 3, 3, 8, 210)]
    assert found(validation.top_partnerships(pairs, 2)) == [
        ("p2", "q1", None, "Cy", 3, 4.0, 105, 1970, 1971), ("p1", "q1", "Ada", "Cy", 3, 7.0, 100, 1990, 1999)]
    # Equal votes; the mean of 7.0 and 8.25 is 7.625.
    assert found(validation.top_directors(pairs)) == [("p1", "Ada", 3, 5, 105, 7.63), ("p2", None, 1, 3, 105, 4.0)]


def test_episode_credit_reports(spark):
    columns = dict(series_tconst="string", series_title="string", episode_tconst="string", person_nconst="string",
                   person_name="string", credit_type="string", average_rating="double")
    credits = table(spark, columns, [
        ("s1", "Tide", "e1", "p1", "Ada", "self", 7.0), ("s1", "Tide", "e2", "p1", "Ada", "self"),
        ("s1", "Tide", "e2", "p1", "Ada", "writer"), ("s2", "TIDE", "e3", "p2", "Ada", "self", 6.0), ("s3", "Reef", "e4", "p3", None, "self")])
    assert found(validation.episode_credit_coverage(credits)) == [(5, 3, 4, 3, 2)]
    assert found(validation.credit_type_counts(credits)) == [("self", 4), ("writer", 1)]
    assert found(validation.top_contributors(credits)) == [("Ada", "self", 3, 2), ("Ada", "writer", 1, 1), (None, "self", 1, 1)]
    assert found(validation.series_coverage(credits, "tide")) == [(3, 2, 4)]


def test_people_rollup_reports(spark):
    columns = dict(series_tconst="string", person_nconst="string", series_title="string", person_name="string", credit_type="string",
                   episode_count="int", season_count="int", avg_episode_rating="double", total_episode_votes="long")
    people = table(spark, columns, [
        ("s1", "p1", "Tide", "Ada", "self", 9, 2, 7.0, 40), ("s1", "p2", "Tide", "Bo", "writer", 9, 2, None, 41),
        ("s2", "p1", "Reef", "Ada", "self", 2, 1, 6.01, 1)])
    assert found(validation.rollup_coverage(people)) == [(3, 2, 2, 6.67, 6.51)]
    assert [r[:2] for r in found(validation.top_series_people(people))] == [("s1", "p2"), ("s1", "p1"), ("s2", "p1")]
    assert found(validation.series_top_people(people, "TIDE", 1)) == [("s1", "p2", "Bo", "writer", 9, 2, None, 41)]


def test_episode_and_locale_reports(spark):
    columns = dict(episode_tconst="string", series_title="string", season_number="int", episode_number="int", episode_title="string",
                   average_rating="double", num_votes="int", episode_aka_count="int", episode_regions="string", episode_languages="string")
    episodes = table(spark, columns, [
        ("e1", "Tide", 1, 1, "One", 6.0, 10, 2, "DE,FR", "de"), ("e2", "Tide", 1, 2, "Two", 7.5, 10, 0, "", ""),
        ("e3", "Reef", None, None, None, None, None, 3)])
    assert found(validation.episode_coverage(episodes)) == [(3, 2, 6.75, 5)]
    assert [r[0] for r in found(validation.top_episodes(episodes))] == ["e2", "e1", "e3"]
    assert found(validation.series_top_episodes(episodes, "tide"))[1] == ("e1", 1, 1, "One", 6.0, 10, 2, "DE,FR", "de")
    locales = table(spark, dict(episode_tconst="string", region="string", language="string", aka_count="int"), [
        ("e1", "DE", "de", 1), ("e1", "FR", None, 2), ("e2", "DE", "de", 1), ("e3", None, None, 0)])
    assert found(validation.localization_coverage(locales)) == [(4, 3, 2, 1, 4)]
    assert found(validation.top_locales(locales)) == [("DE", "de", 2), ("FR", None, 2), (None, None, 0)]


def test_freshness_reports(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2, 3)
    mart = table(spark, dict(metric_type="string", last_refreshed_at="timestamp"), [("tag", old), ("tag", new), ("overall", old)])
    assert found(validation.diary_freshness(mart)) == [("overall", 1, old), ("tag", 2, new)]
    assert found(validation.mart_freshness({"b": mart, "a": mart.limit(0)})) == [("a", 0, None), ("b", 3, new)]


def test_most_logged_films(spark):
    columns = dict(diary_id="long", film_name="string", film_year="int", rating="double", rewatch="boolean", entry_date="date",
                   watched_date="date", tags="string", letterboxd_uri="string")
    diary = table(spark, columns, [
        (1, "Kelp", None, 3.0, False, MARCH), (2, "Kelp", None, None, True, APRIL, MARCH), (3, "Kelp", None, 4.5, True, APRIL),
        (4, "Kelp", 2001, 1.0, False, APRIL), (5, "Loam", 1980, None, False, MARCH)])
    assert found(validation.most_logged_films(diary, 2)) == [("Kelp", None, 3, 3.75, 2, MARCH, APRIL), ("Kelp", 2001, 1, 1.0, 0, APRIL, APRIL)]
    assert [r[:2] for r in found(validation.top_film_entries(diary))] == [(3, APRIL), (2, MARCH), (1, MARCH)]
