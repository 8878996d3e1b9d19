"""Data-quality checks.  Each returns a DataFrame of violations; ``enforce`` raises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """A data-quality rule that a job enforces did not hold."""


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail when ``df`` lacks any of ``required`` (a schema check, no Spark job)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise CheckFailed(f"{what}: missing required columns {missing}")


def enforce_empty(violations: DataFrame, message: str, sample: int = 10) -> None:
    """Raise with a bounded sample when ``violations`` has any row."""
    rows = violations.limit(sample).collect()
    if rows:
        raise CheckFailed(f"{message}: {[r.asDict() for r in rows]}")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL (any part) or held by two or more rows, with ``n_rows``."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return counted.where(any_null | (F.col("n_rows") > 1))


def foreign_key_violations(child: DataFrame, child_col: str, parent: DataFrame,
                           parent_col: str) -> DataFrame:
    """Non-NULL ``child_col`` values with no parent row, with ``n_rows``."""
    parent_keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
    missing = (child.where(F.col(child_col).isNotNull())
               .join(parent_keys, F.col(child_col) == F.col("_pk"), "left_anti"))
    return missing.groupBy(child_col).agg(F.count(F.lit(1)).alias("n_rows"))


def non_null_counts(df: DataFrame, columns: dict[str, str], total: str = "total_rows") -> DataFrame:
    """One row: ``total`` rows and, per output name, the non-NULL count of its column."""
    return df.agg(F.count(F.lit(1)).alias(total),
                  *[F.count(F.col(src)).alias(out) for out, src in columns.items()])
