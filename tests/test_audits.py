"""Audit cases on small hand-built staging tables."""

from cinemart.plans import audits
from cinemart.schemas import STAGING
from tests.conftest import rows


def _title(tconst, title_type, name):
    return (tconst, title_type, name, name, False, 2000, None, 30, "Drama")


def test_season_gaps_by_hand(spark):
    basics = spark.createDataFrame([
        _title("s1", "tvSeries", "Gappy"), _title("s2", "tvMiniSeries", "Late Start"),
        _title("s3", "tvSeries", "Complete"), _title("s4", "tvSeries", "Unnumbered"),
        _title("m1", "movie", "A Film"),
    ] + [_title(f"e{i}", "tvEpisode", f"Episode {i}") for i in range(1, 16)], STAGING["title_basics"])
    episode = spark.createDataFrame([
        # Seasons 1, 2 and 4 with a special (season 0) and one episode without a season: 3 is missing.
        ("e1", "s1", 1, 1), ("e2", "s1", 1, 2), ("e3", "s1", 2, 1), ("e4", "s1", 4, 1), ("e5", "s1", 0, 1),
        ("e6", "s1", None, None),
        # Starts at season 2: season 1 is missing.
        ("e7", "s2", 2, 1), ("e8", "s2", 3, 1),
        # Seasons 1 and 2: nothing to report.
        ("e9", "s3", 1, 1), ("e10", "s3", 2, 1),
        # Only unnumbered episodes.
        ("e11", "s4", None, None), ("e12", "s4", None, 3),
        # Parent is not a series, parent unknown, and an episode with no title row of its own.
        ("e13", "m1", 5, 1), ("e14", "zz", 9, 1), ("e99", "s3", 7, 1),
    ], STAGING["title_episode"])
    out = rows(audits.season_gaps(episode, basics), order=["series_tconst"])
    assert out == [
        {"series_tconst": "s1", "series_title": "Gappy", "episodes": 6, "episodes_without_season": 1,
         "seasons_present": 3, "max_season": 4, "missing_seasons": 1, "first_missing_season": 3},
        {"series_tconst": "s2", "series_title": "Late Start", "episodes": 2, "episodes_without_season": 0,
         "seasons_present": 2, "max_season": 3, "missing_seasons": 1, "first_missing_season": 1},
        {"series_tconst": "s4", "series_title": "Unnumbered", "episodes": 2, "episodes_without_season": 2,
         "seasons_present": 0, "max_season": None, "missing_seasons": 0, "first_missing_season": None},
    ]


def test_dangling_ids_by_hand(spark):
    empty = {t: spark.createDataFrame([], STAGING[t]) for t in
             ("title_basics", "title_ratings", "name_basics", "title_crew", "title_principals", "title_episode",
              "title_akas")}
    staging = dict(empty)
    staging["title_basics"] = spark.createDataFrame([_title("t1", "movie", "One"), _title("t2", "movie", "Two")],
                                                    STAGING["title_basics"])
    staging["name_basics"] = spark.createDataFrame([
        ("n1", "Ada", None, None, None, "t1, t9,,t9"), ("n2", "Bo", None, None, None, None)],
        STAGING["name_basics"])
    staging["title_ratings"] = spark.createDataFrame([("t1", 7.0, 10), ("t8", 6.0, 5)], STAGING["title_ratings"])
    staging["title_crew"] = spark.createDataFrame([("t1", "n1, n7", ""), ("t7", None, "n7,n7")],
                                                  STAGING["title_crew"])
    staging["title_principals"] = spark.createDataFrame([
        ("t1", 1, "n1", "actor", None, None), ("t1", 2, "n5", "actress", None, None),
        ("t6", 1, "n5", "actor", None, None), ("t6", 2, None, "actor", None, None)], STAGING["title_principals"])
    out = {(r["table_name"], r["column_name"]): (r["target_table"], r["checked_rows"], r["dangling_rows"],
                                                 r["dangling_ids"])
           for r in rows(audits.dangling_ids(staging))}
    assert out == {
        ("title_ratings", "tconst"): ("title_basics", 2, 1, 1),
        ("title_crew", "tconst"): ("title_basics", 2, 1, 1),
        ("title_crew", "directors"): ("name_basics", 2, 1, 1),
        ("title_crew", "writers"): ("name_basics", 2, 2, 1),
        ("title_principals", "tconst"): ("title_basics", 4, 2, 1),
        ("title_principals", "nconst"): ("name_basics", 3, 2, 1),
        ("title_episode", "tconst"): ("title_basics", 0, 0, 0),
        ("title_episode", "parent_tconst"): ("title_basics", 0, 0, 0),
        ("title_akas", "title_id"): ("title_basics", 0, 0, 0),
        ("name_basics", "known_for_titles"): ("title_basics", 3, 2, 1),
    }
