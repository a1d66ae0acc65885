"""Streaming ingest of the title dump into the title staging table.

Lines arrive as micro-batches in file order. Each batch is cleaned by the
title loader's rules, thinned to its earliest line per title id, and only
ids not yet stored are appended. Progress lives in the checkpoint, and the
insert is an anti-join against the stored table, so a replayed batch adds
nothing and the result does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinemart.plans import ingest
from cinemart.schemas import STAGING
from cinemart.sources.tables import table_exists

RAW_TITLE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(f.name, T.StringType()) for f in STAGING["title_basics"].fields])


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Insert the batch's new title ids into the stored staging table."""
    existing = spark.read.schema(STAGING["title_basics"]).parquet(table_path) \
        if table_exists(spark, table_path) else None
    staged = ingest.load_title_basics(batch)
    if existing is not None:
        staged = staged.join(existing.select("tconst"), "tconst", "left_anti")
    staged.select(*STAGING["title_basics"].fieldNames()).write.mode("append").parquet(table_path)


def start_title_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                       files_per_batch: int = 1, available_now: bool = True):
    """Start the stream over raw title files landing in ``source_dir``."""
    stream = (spark.readStream.schema(RAW_TITLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _epoch: merge_batch(spark, df, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
