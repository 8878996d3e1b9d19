"""Dense surrogate ids 1..N in a chosen order, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the order columns, tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the partition in the low 33 bits) and materialised with ``checkpoint`` into
the shared checkpoint folder, so the tags never change on recomputation.  Per
partition row counts (one row per partition, a bound fixed by the plan) are
turned into running offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_LOW_BITS = 33


def dense_id(df: DataFrame, order_by: list, name: str) -> DataFrame:
    """Prepend column ``name`` numbering rows 1..N in ``order_by`` order.

    Rows that tie on ``order_by`` get distinct ids in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running offset needs no shuffle of data rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    numbered = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + low + 1).cast("long")))
    return numbered.select(name, *df.columns)

