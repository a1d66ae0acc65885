"""Raw inputs: all-string tables with a ``line_no`` giving file order.

The catalogue arrives either as Parquet tables (one per dump, as landed by an
ingest step) or as the published files themselves: headered TSV dumps with
``\\N`` for null and a quoted diary CSV export.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemart.schemas import DIARY_HEADERS, DUMP_HEADERS, RAW_SCHEMAS


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed raw table ``name`` under ``root`` (``<root>/<name>.parquet``).

    Fails when the stored file lacks a column of a known table; reading it with
    a declared schema instead would fill the column with nulls.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return require_columns(df, RAW_SCHEMAS[name].names, what=name) if name in RAW_SCHEMAS else df


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Fail when a column is missing; extra columns are ignored."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns: {', '.join(missing)}")
    return df.select(*names)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, value`` for every line of a text file, numbered from 1 in file order.

    The file is read in splits. Spark's own row ids run on without gaps inside a split, so one
    pass that counts each split's lines gives every split the number of lines before it. Only
    that table, a row per split, is sent to all tasks; no line is shuffled.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_block_start").alias("_split"), "value").withColumn(
        "_row", F.monotonically_increasing_id())
    splits = lines.groupBy("_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_split", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(F.broadcast(offsets), "_split").select((F.col("_row") + F.col("_offset")).alias("line_no"), "value")


def read_tsv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """A headered tab-separated dump with every cell as text.

    Quotes and backslashes are ordinary characters, so a stray quote cannot swallow later
    lines and the file stays splittable. Cells that are empty or missing from a short line are
    ''. ``line_no`` counts the lines after the header from 1. With ``table``, columns are found
    by their published names and renamed to staging names; others are ignored. Fails for a
    file without a header.
    """
    lines = numbered_lines(spark, path)
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if first is None or not first.value.strip():
        raise ValueError(f"{path} has no header")
    header = first.value.lstrip("\ufeff").rstrip("\r").split("\t")
    cells = F.split(F.regexp_replace("value", "\r$", ""), "\t", -1)
    df = lines.where("line_no > 1").select((F.col("line_no") - 1).alias("line_no"), cells.alias("_cells"))
    wanted = {name: name for name in header} if table is None else DUMP_HEADERS[table]
    missing = [name for name in wanted if name not in header]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    return df.select("line_no", *(F.coalesce(F.get("_cells", F.lit(header.index(published))), F.lit("")).alias(name)
                                  for published, name in wanted.items()))


def read_diary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The diary CSV export: comma-separated, double-quoted, header row.

    Quoted cells may hold commas, quotes and line breaks, so one task reads the whole file and
    numbers its entries from 1 as it goes. Empty cells are null.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("inferSchema", False).csv(path))
    df = require_columns(df, DIARY_HEADERS.keys(), what=path)
    return df.select((F.monotonically_increasing_id() + 1).alias("line_no"),
                     *[F.nullif(F.col(f"`{h}`"), F.lit("")).alias(n) for h, n in DIARY_HEADERS.items()])


def target_name(stem: str, prefix: str = "movies") -> str:
    """Index name for a file: ``prefix-stem`` lower-cased, runs outside
    ``[a-z0-9._-]`` turned into ``-``, ends stripped of ``-._``, cut to 255."""
    name = f"{prefix}-{stem}".lower() if prefix else stem.lower()
    name = re.sub(r"[^a-z0-9._-]+", "-", name).strip("-._")[:255]
    return name or "dataset"


def list_files(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Paths under ``directory`` matching ``pattern``, sorted, via the cluster's file system."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{directory.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(glob) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def scan_directory(spark: SparkSession, directory: str, pattern: str = "*.tsv",
                   prefix: str = "movies") -> dict[str, DataFrame]:
    """Every matching dump, each read with its own header, keyed by its index name.

    Files whose names lead to the same index are read as one table. Fails when no
    file matches.
    """
    paths = list_files(spark, directory, pattern)
    if not paths:
        raise FileNotFoundError(f"no file matches {pattern} in {directory}")
    out = {}
    for path in paths:
        stem = path.rsplit("/", 1)[-1]
        stem = stem[: stem.rfind(".")] if "." in stem else stem
        name, df = target_name(stem, prefix), read_tsv(spark, path)
        if name in out:
            both = out[name].drop("line_no").unionByName(df.drop("line_no"), allowMissingColumns=True)
            df = both.withColumn("line_no", F.monotonically_increasing_id())
        out[name] = df
    return out
