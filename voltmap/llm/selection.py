"""The k-th largest value of a column, found by counting instead of sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest value of a double column; the smallest if there are fewer.

    Each pass counts the rows of equal-width bins (a partial count in every task) and
    narrows down to the bin that holds the k-th value, until that bin holds one
    value.  No row is sorted or collected.  Missing values don't count; without any
    value the result is None.
    """
    value = F.col(column)
    low, high, rows = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not rows:
        return None
    if k >= rows:
        return low
    left = max(k, 1)
    while low < high:
        width = (high - low) / _BINS
        bin_no = (F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(_BINS - 1))
                  if low + width > low else (value > F.lit(low)).cast("long"))
        counts = (df.where(value.between(low, high)).groupBy(bin_no.alias("bin"))
                  .agg(F.count(value).alias("rows"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy(F.desc("bin")).collect())
        for found in counts:
            if left <= found["rows"]:
                low, high = found["low"], found["high"]
                break
            left -= found["rows"]
    return low
