"""Expansion of census-tract range lists such as ``De 1 a 3, 7 y 9``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def expand_ranges(c) -> Column:
    """``array<int>`` of every integer a range list names, in text order.

    ``De `` is dropped, `` y `` reads as ``,``, spaces are deleted and the text
    is split on ``,``.  A part ``AaB`` gives A..B (nothing when B < A), digits
    alone give that number, anything else gives nothing.  NULL gives an empty
    array, so an ``explode`` emits no rows for it.
    """
    text = F.replace(F.replace(F.replace(col_of(c), F.lit("De "), F.lit("")),
                               F.lit(" y "), F.lit(",")), F.lit(" "), F.lit(""))
    parts = F.split(F.coalesce(text, F.lit("")), ",")

    def part_values(p: Column) -> Column:
        lo = F.regexp_extract(p, r"^(\d+)a(\d+)$", 1).try_cast("int")
        hi = F.regexp_extract(p, r"^(\d+)a(\d+)$", 2).try_cast("int")
        single = F.when(p.rlike(r"^\d+$"), p.try_cast("int"))
        return (F.when(p.contains("a"),
                       F.when(lo.isNotNull() & hi.isNotNull() & (hi >= lo), F.sequence(lo, hi))
                        .otherwise(F.array().cast("array<int>")))
                 .when(single.isNotNull(), F.array(single))
                 .otherwise(F.array().cast("array<int>")))

    return F.flatten(F.transform(parts, part_values))
