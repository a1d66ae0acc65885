"""Diary and collaboration jobs against small plain versions of the same questions."""

import itertools
import random
import unicodedata
from collections import defaultdict

import pytest

from cinemart.plans import collaborations, viewing
from cinemart.schemas import STAGING

CREDITS = "tconst string, nconst string, director boolean, actor boolean, dop boolean, editor boolean, composer boolean"
MATCHES = "matched_tconst string, letterboxd_rating double, film_name string, film_year int, match_confidence string"
FLAGS = ["director", "actor", "dop", "editor", "composer"]


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_equal_a_plain_search(spark, seed):
    """A dense group, a chain of twelve movies that hangs on it, and a group of its own."""
    rng = random.Random(seed)
    casts = [[f"a{rng.randrange(40)}" for _ in range(rng.randint(1, 4))] for _ in range(25)]
    casts += [["a0", "c0"]] + [[f"c{i}", f"c{i + 1}"] for i in range(12)] + [["z1", "z2"], ["z2", "z3", "z3"]]
    credits = [(p, f"m{i}") for i, cast in enumerate(casts) for p in cast]
    near = defaultdict(set)
    for cast in casts:
        for a, b in itertools.permutations(set(cast), 2):
            near[a].add(b)
    want, front, steps = {"a0": 0}, {"a0"}, 0
    while front:
        steps += 1
        front = {b for a in front for b in near[a]} - set(want)
        want |= dict.fromkeys(front, steps)
    found = collaborations.distances(spark.createDataFrame(set(credits), "nconst string, tconst string"), "a0")
    assert {r.nconst: r.distance for r in found.collect()} == {p: want.get(p) for p, _ in credits}
    assert want["c12"] == 13 and "z1" not in want


def test_busiest_person_starts_and_empty_credits_give_nothing(spark):
    credits = spark.createDataFrame([("b", "m1"), ("a", "m2"), ("a", "m3"), ("b", "m3")], "nconst string, tconst string")
    assert {r.nconst: r.distance for r in collaborations.distances(credits).collect()} == {"a": 0, "b": 1}
    assert collaborations.distances(credits.limit(0)).count() == 0


@pytest.fixture(scope="module")
def diary():
    """Credits of 30 movies with people in several roles and namesakes, and a diary of 40 entries."""
    rng = random.Random(3)
    credits = [(f"tt{i:02}", f"nm{rng.randrange(25)}", *[rng.random() < 0.3 for _ in FLAGS]) for i in range(30) for _ in range(6)]
    credits.append(("tt01", "", True, True, True, True, True))
    matches = [(rng.choice([None, *[f"tt{i:02}" for i in range(0, 30, 2)]]), rng.choice([None, 0.5, 3.0, 4.5]), "F", 2000, "x")
               for _ in range(40)]
    return credits, matches


def mean(values):
    return sum(values) / len(values) if values else None


def test_watch_progress_adds_up(spark, diary):
    credits, matches = diary
    names = spark.createDataFrame([(f"nm{i}", "Same Name") for i in range(20)], "nconst string, primary_name string")
    movies = defaultdict(set)
    for tconst, nconst, *flags in credits:
        for role, held in zip(viewing.ROLES.values(), flags):
            if held and nconst:
                movies[nconst, role].add(tconst)
    watched = {m[0] for m in matches}
    found = viewing.watch_progress(spark.createDataFrame(credits, CREDITS), spark.createDataFrame(matches, MATCHES), names)
    found = {(r.nconst, r.role): r for r in found.collect()}
    assert set(found) == set(movies)
    for key, own in movies.items():
        r = found[key]
        assert (r.movies, r.watched_movies, r.unwatched) == (len(own), len(own & watched), sorted(own - watched))
        assert r.watched_share == len(own & watched) / len(own)
        assert r.own_rating == pytest.approx(mean([m[1] for m in matches if m[0] in own and m[1] is not None]))
        assert r.person_name == ("Same Name" if int(key[0][2:]) < 20 else None)


def test_unseen_scores_follow_the_makers(spark, diary):
    credits, matches = diary
    basics = spark.createDataFrame(
        [(f"tt{i:02}", "movie", f"T{i}", None, False, 1990 + i, None, None, None) for i in range(30)], STAGING["title_basics"])
    makers = defaultdict(set)
    for tconst, nconst, director, _, *rest in credits:
        if nconst and (director or any(rest)):
            makers[tconst].add(nconst)
    taste = {p: mean([m[1] for m in matches if m[1] is not None and p in makers[m[0]]]) for p in set().union(*makers.values())}
    want = {}
    for tconst in set(makers) - {m[0] for m in matches}:
        known = [taste[p] for p in makers[tconst] if taste[p] is not None]
        if known:
            want[tconst] = (len(known), mean(known))
    found = viewing.unseen_scores(spark.createDataFrame(credits, CREDITS), spark.createDataFrame(matches, MATCHES), basics, None)
    rows = found.collect()
    assert {r.tconst: (r.known_makers, pytest.approx(r.score)) for r in rows} == want and want
    assert rows == sorted(rows, key=lambda r: (-r.score, -r.known_makers, r.tconst))


def test_suggestions_see_through_accents_spacing_and_years(spark):
    cafe = "Caf\u00e9 Noir"
    basics = spark.createDataFrame([
        ("tt1", "movie", cafe, "Black Coffee", False, 2000, None, None, None),
        ("tt2", "movie", "Other", "cafe  noir", False, 2001, None, None, None),
        ("tt3", "movie", "Third", None, False, 1999, None, None, None),
        ("tt4", "movie", cafe, cafe, False, 2002, None, None, None),
        ("tt5", "short", cafe, cafe, False, 2000, None, None, None),
        ("tt6", "movie", "\u0130zmir", "x", False, None, None, None, None)], STAGING["title_basics"])
    akas = spark.createDataFrame([
        ("tt3", 1, " CAFE\u0301 noir ", None, None, None, None, None), ("tt1", 1, cafe, None, None, None, None, None),
        ("tt9", 1, cafe, None, None, None, None, None)], STAGING["title_akas"])
    ratings = spark.createDataFrame([("tt1", 7.0, 11)], STAGING["title_ratings"])
    plain, spaced, composed = "cafe noir", "Cafe\u00a0 Noir", unicodedata.normalize("NFD", cafe)
    entries = [(plain, 2000), (plain, 2000), (spaced, 2000), (composed, 2000), ("izmir", None), (plain, None), ("\u0301", 2000),
               (None, 2000), ("none", 2000)]
    matches = spark.createDataFrame([(None, None, n, y, "unmatched") for n, y in entries] + [("tt1", 4.0, cafe, 2000, "exact")], MATCHES)
    found = defaultdict(set)
    for r in viewing.match_suggestions(matches, basics, akas, ratings).collect():
        found[r.film_name, r.film_year, r.diary_rows].add((r.tconst, r.found_by, r.num_votes))
    near = {("tt1", "primary", 11), ("tt2", "original", None), ("tt3", "localised", None)}
    assert found == {(plain, 2000, 2): near, (spaced, 2000, 1): near, (composed, 2000, 1): near,
                     ("izmir", None, 1): {("tt6", "primary", None)}, (plain, None, 1): near | {("tt4", "primary", None)}}
