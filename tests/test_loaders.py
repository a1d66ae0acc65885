"""The loads, rule by rule: what each kind of cell turns into, and which line of a key counts."""

import datetime as dt

import pytest

from cinemart.plans import ingest
from cinemart.schemas import DIARY_HEADERS, STAGING

NULL = "\\N"


def lines(spark, table, *rows, **defaults):
    """A raw table of one line per row; cells that a row doesn't name have the default or are null."""
    names = list(DIARY_HEADERS.values()) if table == "film_diary" else STAGING[table].fieldNames()
    absent = None if table == "film_diary" else NULL
    cells = [(i, *[({**defaults, **row}).get(name, absent) for name in names]) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(cells, ", ".join(["line_no long", *[f"{name} string" for name in names]]))


def cells_become(spark, table, column, pairs, **others):
    """Load one keyed line per raw cell and compare what the cells become."""
    key = STAGING[table].fieldNames()[0]
    raw = lines(spark, table, *[{key: f"k{i:02}", column: cell} for i, cell in enumerate(pairs)], **others)
    loaded = ingest.CATALOGUE_LOADERS[table](raw).orderBy(key).collect()
    assert [r[column] for r in loaded] == list(pairs.values())


def test_integers_are_plain_digits(spark):
    cells_become(spark, "title_episode", "season_number", {
        "3": 3, " 04 ": 4, "0": 0, NULL: None, "": None, "-3": None, "+3": None, "3.0": None, "3e1": None, "III": None,
        "٣": None, "99999999999": None, "2147483647": 2147483647})


@pytest.mark.parametrize("column", ["start_year", "end_year", "runtime_minutes"])
def test_title_numbers_have_no_zero(spark, column):
    cells_become(spark, "title_basics", column, {"0": None, "000": None, "1": 1, " 88 ": 88, "8 8": None}, is_adult="0")


def test_ratings_lie_between_zero_and_ten(spark):
    cells_become(spark, "title_ratings", "average_rating", {
        "0": 0.0, "10.00": 10.0, " 6.4": 6.4, ".5": 0.5, "1e1": 10.0, "10.01": None, "-0.1": None, "NaN": None, "inf": None, "6,4": None, NULL: None})


def test_text_is_kept_to_the_letter(spark):
    cells_become(spark, "name_basics", "primary_name", {
        NULL: None, "": "", "  Odo ": "  Odo ", 'Mae "Jo': 'Mae "Jo', "\\n": "\\n", "N/A": "N/A", "Éa": "Éa"})


def test_adult_flags_are_numbers_or_fail(spark):
    cells_become(spark, "title_basics", "is_adult", {"0": False, "00": False, " 1": True, "-7": True, NULL: None})
    with pytest.raises(Exception, match="is_adult is not an integer"):
        ingest.load_title_basics(lines(spark, "title_basics", {"tconst": "k", "is_adult": "false"})).collect()


def test_original_flags_are_zero_or_one(spark):
    cells_become(spark, "title_akas", "is_original_title", {"1": True, " 0 ": False, "2": None, "true": None, NULL: None}, ordering="1")


@pytest.mark.parametrize("table", ["title_basics", "title_ratings", "name_basics", "title_crew"])
def test_tables_of_record_fail_without_a_key(spark, table):
    with pytest.raises(Exception, match=f"{table}: null"):
        ingest.CATALOGUE_LOADERS[table](lines(spark, table, {}, is_adult="0")).collect()


def test_link_tables_leave_out_lines_without_a_key(spark):
    for table, first, second in (("title_principals", "tconst", "ordering"), ("title_akas", "title_id", "ordering")):
        raw = lines(spark, table, {first: "k"}, {second: "1"}, {first: "k", second: "first"}, {first: "k", second: " 2"})
        assert [(r[first], r[second]) for r in ingest.CATALOGUE_LOADERS[table](raw).collect()] == [("k", 2)]
    assert ingest.load_title_episode(lines(spark, "title_episode", {"parent_tconst": "s"})).isEmpty()


def test_the_first_line_of_a_key_counts_whole(spark):
    raw = lines(spark, "title_crew", {"tconst": "k", "writers": "w"}, {"tconst": "k", "directors": "d"}, {"tconst": "m", "directors": "d,,d"})
    stored = ingest.load_title_crew(lines(spark, "title_crew", {"tconst": "m"}))
    assert {tuple(r) for r in ingest.load_title_crew(raw.repartition(3)).collect()} == {("k", None, "w"), ("m", "d,,d", None)}
    assert {tuple(r) for r in ingest.load_title_crew(raw, existing=stored).collect()} == {("k", None, "w"), ("m", None, None)}


def test_diary_entries(spark):
    """The diary's lines are made up; each shows another kind of cell."""
    when = dt.datetime(2026, 2, 3)
    raw = lines(spark, "film_diary",
                {"film_name": " Fen ", "film_year": " 1987 ", "rating": " 3.5", "rewatch": "YES", "watched_date": "2025-1-9"},
                {"film_name": "  ", "film_year": "1987?", "rating": "good", "rewatch": "no", "tags": "", "watched_date": " "},
                {"film_name": "  ", "film_year": "1987?", "rating": "good", "rewatch": "no", "tags": "", "watched_date": " "},
                entry_date="2025-01-10")
    first, *blank = [tuple(r) for r in ingest.load_film_diary(raw.repartition(3), loaded_at=when).orderBy("diary_id").collect()]
    assert first[:-1] == (1, dt.date(2025, 1, 10), "Fen", 1987, None, 3.5, True, None, dt.date(2025, 1, 9))
    assert [r[:-1] for r in blank] == [(i, dt.date(2025, 1, 10), None, None, None, None, False, None, None) for i in (2, 3)]
    for wrong in ("10/01/2025", "2025-02-30", "soon"):
        with pytest.raises(Exception, match="malformed entry_date"):
            ingest.load_film_diary(lines(spark, "film_diary", {"entry_date": wrong})).collect()
