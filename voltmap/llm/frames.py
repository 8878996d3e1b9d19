"""Small helpers shared by the operators: fresh column names, stored intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have yet (case ignored)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared scratch space and read back.

    Cuts the lineage: later stages restart from the files, so a lost executor
    costs no recomputation, and work that several branches need is done once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def uniform(*keys, seed: int = 0):
    """A repeatable number in (0, 1) for each combination of ``keys`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
