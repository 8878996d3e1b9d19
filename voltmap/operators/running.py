"""Running totals over a whole table, without a window that holds it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_LOW_BITS = 33


def running_total(df: DataFrame, order_by: list[Column], value: str, total: str, position: str) -> DataFrame:
    """Add ``position`` (from 1) and ``total``, the sum of ``value`` up to and including each row.

    Rows are range-partitioned and sorted by ``order_by``, which must tell them apart, and stored.
    Windows then run within partitions, and each partition's start is added from a
    table of one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order_by).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_at", _LOW_BITS)).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"))
    within = Window.partitionBy("_part").orderBy("_at")
    summed = placed.withColumns({"_row": F.row_number().over(within),
                                 "_sum": F.coalesce(F.sum(value).over(within), F.lit(0))})
    return summed.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_rows_before") + F.col("_row")).alias(position),
        (F.col("_sum_before") + F.col("_sum")).alias(total))
