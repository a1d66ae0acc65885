"""Dump and diary files read from disk, then loaded."""

import pytest
from pyspark.sql import functions as F
from cinemart.plans import ingest, refresh
from cinemart.schemas import RAW_SCHEMAS
from cinemart.sources.raw import read_diary_csv, read_raw_table, read_tsv, scan_directory, target_name
from cinemart.sources.tables import read_snapshot, write_snapshot
from tests.conftest import rows


def test_tsv_keeps_quotes_and_empty_cells(spark, tmp_path):
    lines = [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
        'tt1\tmovie\t"Quoted" tail\tOrig\t0\t1999\t\\N\t90\tDrama',
        'tt2\tmovie\tUnclosed "quote\tOrig\t0\t2000\t\\N\t0\t',
        "tt3\tshort\t\t\t1\t2001\t\\N\t5\tComedy",
        "tt1\tmovie\tLater\tLater\t0\t1990\t\\N\t1\tDrama",
    ]
    path = tmp_path / "title.basics.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = read_tsv(spark, str(path), table="title_basics")
    out = {r["tconst"]: r for r in rows(ingest.load_title_basics(raw))}
    assert set(out) == {"tt1", "tt2", "tt3"}
    assert out["tt1"]["primary_title"] == '"Quoted" tail' and out["tt1"]["start_year"] == 1999
    assert out["tt2"]["primary_title"] == 'Unclosed "quote' and out["tt2"]["runtime_minutes"] is None
    assert out["tt2"]["genres"] == ""
    assert out["tt3"]["primary_title"] == "" and out["tt3"]["is_adult"] is True


def test_diary_csv_quoted_fields(spark, tmp_path):
    text = ("Date,Name,Year,Letterboxd URI,Rating,Rewatch,Tags,Watched Date\n"
            '2021-05-14,"Crouching Tiger, Hidden Dragon",2000,uri/a,4.5,,"wuxia, cinema",2021-05-09\n'
            '2021-5-15,"Line\nBreak",2006,uri/b,2,Yes,,\n')
    path = tmp_path / "diary.csv"
    path.write_text(text, encoding="utf-8")
    out = rows(ingest.load_film_diary(read_diary_csv(spark, str(path))), ["diary_id"])
    assert [r["film_name"] for r in out] == ["Crouching Tiger, Hidden Dragon", "Line\nBreak"]
    assert out[0]["tags"] == "wuxia, cinema" and out[1]["rewatch"] is True and out[1]["watched_date"] is None


def test_scan_directory_names_and_missing(spark, tmp_path):
    (tmp_path / "Title Ratings!.tsv").write_text("tconst\taverageRating\tnumVotes\ntt1\t7.0\t10\n")
    (tmp_path / "notes.txt").write_text("ignored")
    found = scan_directory(spark, str(tmp_path))
    assert list(found) == ["movies-title-ratings"]
    assert found["movies-title-ratings"].count() == 1
    with pytest.raises(FileNotFoundError):
        scan_directory(spark, str(tmp_path), pattern="*.csv")
    assert target_name("..Odd__Name..", "") == "odd__name"
    assert target_name("", "") == "dataset"


def test_scan_directory_joins_files_of_one_index(spark, tmp_path):
    (tmp_path / "Title Ratings.tsv").write_text("tconst\tnumVotes\ntt1\t10\n")
    (tmp_path / "title-ratings.tsv").write_text("tconst\tnumVotes\ntt2\t20\n")
    found = scan_directory(spark, str(tmp_path))["movies-title-ratings"].collect()
    assert sorted(r["tconst"] for r in found) == ["tt1", "tt2"] and len({r["line_no"] for r in found}) == 2


def test_landed_table_without_a_column_fails(spark, tmp_path):
    names = [n for n in RAW_SCHEMAS["film_diary"].names if n != "tags"]
    row = spark.sql("SELECT " + ", ".join(f"{1 if n == 'line_no' else repr('x')} AS {n}" for n in names))
    row.write.parquet(str(tmp_path / "film_diary.parquet"))
    with pytest.raises(ValueError, match="tags"):
        read_raw_table(spark, str(tmp_path), "film_diary")


def test_stored_titles_mart_reads_back_as_written(spark, tmp_path):
    rows_in = [("tt2", ""), ("tt1", "movie"), ("tt3", None)]
    df = spark.createDataFrame(rows_in, "tconst string, title_type string")
    refresh.write_snapshot(df, str(tmp_path / "t"), refresh.SORTED_BY["titles_enriched"])
    back = refresh.read_snapshot(spark, str(tmp_path / "t"))
    assert back.columns == df.columns and sorted(map(tuple, back.collect())) == sorted(rows_in)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    path = tmp_path / "numbers.tsv"
    path.write_text("n\ttext\n" + "".join(f"{i}\t{'x' * (i % 37)}\n" for i in range(1, 5001)))
    size, parts = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    old = {k: spark.conf.get(k) for k in (size, parts)}
    try:
        spark.conf.set(size, "7000b")
        spark.conf.set(parts, "0b")
        found = read_tsv(spark, str(path))
        assert found.rdd.getNumPartitions() > 5
        assert {(r.line_no, int(r.n)) for r in found.collect()} == {(i, i) for i in range(1, 5001)}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_columns_are_found_by_header_name(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text('numVotes\textra\ttconst\taverageRating\n 7 \tx\ttt1\t"5\n\\N\ty\ttt2\n\n')
    found = [tuple(r) for r in read_tsv(spark, str(path), "title_ratings").orderBy("line_no").collect()]
    assert found == [(1, "tt1", '"5', " 7 "), (2, "tt2", "", "\\N"), (3, "", "", "")]
    path.write_text("tconst\tnumVotes\ntt1\t5\n")
    with pytest.raises(ValueError, match="averageRating"):
        read_tsv(spark, str(path), "title_ratings")
    path.write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_tsv(spark, str(path))


def test_failed_write_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)
    write_snapshot(spark.range(10), path)
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_snapshot(failing, path)
    assert read_snapshot(spark, path).count() == 10
    write_snapshot(read_snapshot(spark, path).where("id < 5"), path)
    assert read_snapshot(spark, path).count() == 5
