"""The streaming title load: batch boundaries, restarts and replays change nothing."""

from pyspark.sql import functions as F

from cinemart.plans import ingest
from cinemart.sources.raw import read_raw_table
from cinemart.streaming.title_stream import merge_batch, start_title_stream
from tests.conftest import data_dir


def _land(raw, folder, lo, hi):
    raw.filter((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_stream_with_restart_equals_batch_load(spark, tmp_path):
    raw = read_raw_table(spark, data_dir("sf0.001"), "title_basics")
    hi = raw.agg(F.max("line_no")).first()[0] + 1
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    cut = hi // 3
    _land(raw, landing, 0, cut)
    _land(raw, landing, cut, 2 * cut)
    start_title_stream(spark, landing, table, ckpt).awaitTermination()
    first_count = spark.read.parquet(table).count()
    _land(raw, landing, 2 * cut, hi)
    start_title_stream(spark, landing, table, ckpt).awaitTermination()
    streamed = spark.read.parquet(table)
    batch = ingest.load_title_basics(raw)
    assert 0 < first_count < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_replayed_batch_adds_nothing(spark, tmp_path):
    raw = read_raw_table(spark, data_dir("sf0.001"), "title_basics")
    table = str(tmp_path / "table")
    part = raw.filter(F.col("line_no") < 200)
    merge_batch(spark, part, table)
    once = spark.read.parquet(table).count()
    merge_batch(spark, part, table)
    assert spark.read.parquet(table).count() == once
