"""Stored tables: complete versions in Parquet, and schema upgrades.

A table is a folder with one subfolder per version. Spark marks a version as complete in a
single step once all its rows are written, and readers take the latest complete one. So a
write that fails, or is still going on, changes nothing for them, and a table can be read
and replaced in one job. Versions are never deleted here: how long old ones stay is up to
the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names of a table's versions and whether each is complete."""
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {n: table_exists(spark, f"{path}/{n}/_SUCCESS") for n in names if n.startswith("version-")}


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table's rows: its latest complete version, or ``path``
    itself for a table stored without versions. None if there is no complete table."""
    path = path.rstrip("/")
    versions = _versions(spark, path)
    if not versions:
        return path if table_exists(spark, path) else None
    complete = [name for name, done in versions.items() if done]
    return f"{path}/{max(complete)}" if complete else None


def _next_version(spark: SparkSession, path: str) -> str:
    number = max((int(name.split("-")[1]) for name in _versions(spark, path)), default=0) + 1
    return f"{path}/version-{number:08d}"


def write_snapshot(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` as a whole, or leave it as it is on failure.

    ``sort_by`` orders rows within each file so lookups by those columns skip row groups
    by their min/max statistics.
    """
    path = path.rstrip("/")
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.option("compression", "zstd").parquet(_next_version(df.sparkSession, path))


def write_bucketed(df: DataFrame, path: str, key: str, sort_by: list[str] | None = None) -> DataFrame:
    """Like ``write_snapshot``, with the rows in buckets by ``key``; returns the table as stored.

    Joins and groups by ``key`` that read the returned frame don't shuffle it again. There are as
    many buckets as shuffle partitions, so rows that were just shuffled by ``key`` make one file
    a bucket. For any other reader it is a plain table.
    """
    spark = df.sparkSession
    # Spark writes buckets only for tables with a name. It is given up at once: the rows belong to the path.
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.write.option("compression", "zstd").option("path", _next_version(spark, path.rstrip("/")))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(*(sort_by or [key])).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The table as last completely written; later writes don't change what this frame reads."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring an older table up to ``schema``: missing columns become typed
    nulls, existing ones keep their values, output follows schema order."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``; 0 if there is none."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0
