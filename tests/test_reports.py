"""Report-grid jobs: SQL statements where they apply, hand-built grids for parsing rules."""

from __future__ import annotations

import pytest
from voltmap.functions.ranges import expand_ranges


def test_expand_ranges(spark):
    cases = [("De 1 a 3, 7 y 9", [1, 2, 3, 7, 9]), ("5 a 3", []), ("x", []), (None, []),
             ("De 1, 2 a 4 y s/n", [1, 2, 3, 4]), ("9 a 7, 10", [10])]
    df = spark.createDataFrame(cases, "t string, e array<int>")
    got = [list(r.x) for r in df.select(expand_ranges("t").alias("x")).collect()]
    assert got == [e for _, e in cases]


def _grid(spark, name, rows):
    return spark.createDataFrame([(name, i + 1, cells) for i, cells in enumerate(rows)],
                                 "report string, row_no bigint, cells array<string>")
