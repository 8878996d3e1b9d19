"""Spreadsheet report grids: one row per sheet row, ``(report, row_no, cells)``.

A grid keeps its title block, header rows and subtotal lines among the data;
the operators here pick rows and cells by position and build column names
from the header rows.  Only header rows (a bounded handful of cells) are
brought to the driver; data rows stay distributed.  A sheet holds at most
1,048,576 rows, which bounds the per-report windows used for forward fills.
"""

from __future__ import annotations

import os
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import conform_column_name


def report(grid_rows: DataFrame, name: str) -> DataFrame:
    """Rows of one report."""
    return grid_rows.where(F.col("report") == name)


def cell(i: int, cells: str = "cells") -> Column:
    """Cell ``i`` (1-based) of a grid row; NULL past the row's end."""
    return F.try_element_at(F.col(cells), F.lit(i))


def header_rows(grid: DataFrame, *row_nos: int) -> list[list[str]]:
    """Cells of the header rows ``row_nos`` as stripped text (NULL as ''), read at once."""
    found = {row.row_no: row.cells for row in grid.where(F.col("row_no").isin(*row_nos)).select("row_no", "cells").collect()}
    return [[("" if c is None else str(c)).strip() for c in found.get(row_no, [])] for row_no in row_nos]


def header_cells(grid: DataFrame, row_no: int) -> list[str]:
    """Cells of one header row."""
    return header_rows(grid, row_no)[0]


def column_names(grid: DataFrame, row_no: int, fallback_row_no: int) -> list[str]:
    """Conformed names of all columns: the header cell or, where it is empty, the fallback row's."""
    names, spare = ([conform_column_name(cell) for cell in row] for row in header_rows(grid, row_no, fallback_row_no))
    return [name or other for name, other in zip_longest(names, spare, fillvalue="")]


def forward_fill(df: DataFrame, col: str, partition: str = "report", order: str = "row_no") -> Column:
    """Last non-NULL value of ``col`` at or before each row, in ``order`` within ``partition``."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(col), ignorenulls=True).over(w)


def read_grid_text(spark: SparkSession, path: str, report_name: str | None = None,
                   sep: str = ";") -> DataFrame:
    """Read delimited text exports of report sheets into grid rows.

    Each file is read whole (``wholetext``), so row numbers follow the file's
    line order; the cost grows with the number of files, not their size.  The
    report name defaults to the file name without extension.  A byte-order mark
    at the start of a file is dropped; quoted newlines are not supported.
    """
    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    text = F.regexp_replace("value", "^\\x{FEFF}", "")
    lines = files.select("_file", F.posexplode(F.split(text, "\r?\n")).alias("_pos", "_line"))
    # A sheet row always has its separators, so an empty line is only the
    # remainder after the final newline.
    lines = lines.where(F.col("_line") != "")
    name = (F.lit(report_name) if report_name else
            F.regexp_extract(F.col("_file"), r"([^/]+?)(\.[^./]*)?$", 1))
    return lines.select(name.alias("report"), (F.col("_pos") + 1).cast("long").alias("row_no"),
                        F.split(F.col("_line"), sep, -1).alias("cells"))


def grid_file_name(path: str) -> str:
    return os.path.splitext(os.path.basename(path))[0]
