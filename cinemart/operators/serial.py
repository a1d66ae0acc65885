"""Dense 1, 2, 3... numbering in a global order without a single-task window.

Rows are cut into fixed-width ranges of the order column. Each range is
numbered by its own window task, and a running total over the per-range
counts (one row per range, so small) gives each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_serial_id(df: DataFrame, order_col: str, id_col: str, range_width: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` numbering rows from 1 in ascending ``order_col``.

    ``order_col`` must be unique, so no range holds more than ``range_width`` rows.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(range_width)).cast("long"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy(order_col)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets, on="_range", how="inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_offset", "_local"))
