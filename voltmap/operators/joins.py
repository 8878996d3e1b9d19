"""Join operators with explicit cardinality rules.

Broadcast policy: a side is hinted for broadcast only when its size is bounded
by construction (a generated calendar, a one-row parameter table, per-partition
offsets).  Dimension tables that could grow are joined plainly; adaptive query
execution measures them at run time and broadcasts only below
``spark.sql.autoBroadcastJoinThreshold``, keeping a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CardinalityError(ValueError):
    """A join input broke its declared one-to-one or many-to-one rule."""


def duplicated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with their row count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise :class:`CardinalityError` when ``keys`` do not identify rows of ``df``."""
    sample = duplicated_keys(df, keys).limit(5).collect()
    if sample:
        raise CardinalityError(f"{what}: {keys} not unique, e.g. {[r.asDict() for r in sample]}")


def join_many_to_one(left: DataFrame, right: DataFrame, on, how: str = "left",
                     right_keys: list[str] | None = None, what: str = "join") -> DataFrame:
    """Join after proving each left row can match at most one right row."""
    keys = right_keys or ([on] if isinstance(on, str) else list(on))
    assert_unique(right, keys, what)
    return left.join(right, on, how)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by how it was built."""
    return F.broadcast(df)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct values of ``child_col`` with no equal ``parent_col``; NULL counts as one.

    Returns ``(child_col, n)`` with the number of child rows holding each value.
    """
    parent_keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
    missing = child.join(parent_keys, F.col(child_col) == F.col("_pk"), "left_anti")
    return missing.groupBy(child_col).agg(F.count(F.lit(1)).alias("n"))
