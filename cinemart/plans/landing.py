"""Landing: the published files, stored as the raw tables that every load reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemart.schemas import CATALOGUE_TABLES
from cinemart.sources.raw import read_diary_csv, read_tsv

DIARY = "film_diary"


def land(spark: SparkSession, folder: str, root: str) -> None:
    """Store ``<table>.tsv`` for each catalogue dump and ``film_diary.csv`` of ``folder`` under ``root``.

    Each becomes the Parquet table ``<root>/<table>.parquet`` of text cells with their line
    numbers. All files are opened first, so one without an expected column fails the run before
    anything is written. A table that has landed already isn't overwritten.
    """
    files = {table: read_tsv(spark, f"{folder}/{table}.tsv", table) for table in CATALOGUE_TABLES}
    files[DIARY] = read_diary_csv(spark, f"{folder}/{DIARY}.csv")
    for table, rows in files.items():
        rows.write.parquet(f"{root}/{table}.parquet")


def landed_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Every line of these raw tables: ``table_name``, ``line_no`` and its ``cells`` in column order."""
    parts = [
        rows.select(F.lit(name).alias("table_name"), "line_no", F.array(*[c for c in rows.columns if c != "line_no"]).alias("cells"))
        for name, rows in tables.items()
    ]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.union(part)
    return lines
