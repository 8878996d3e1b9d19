"""Operators over wide daily readings: one row per station, pollutant, point and month,
with day values ``d01``..``d31`` and validity flags ``v01``..``v31``.

Deliveries are re-sent: a month can arrive again later with corrected values,
and some rows arrive twice.  The *current* readings of a reading key
``(estacion, magnitud, punto_muestreo, ano, mes)`` are its rows with the
greatest ``loaded_at``, identical rows counted once.

Monthly sums are computed across the 31 day columns inside each row (no
explode), so a month costs one row, not 31; only operators that need single
days (percentiles, the long table) generate day rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws

READING_KEY = ["estacion", "magnitud", "punto_muestreo", "ano", "mes"]
DAYS = tuple(range(1, 32))


def value_col(day: int) -> str:
    return f"d{day:02d}"


def flag_col(day: int) -> str:
    return f"v{day:02d}"


def is_valid_day(day: int) -> Column:
    """Day is valid when its flag, trimmed, is exactly ``V`` and its value is present."""
    return F.coalesce((trim_ws(flag_col(day)) == F.lit("V")) & F.col(value_col(day)).isNotNull(),
                      F.lit(False))


def in_month(day: int, year="ano", month="mes") -> Column:
    """True when ``day`` exists in the month (leap years counted)."""
    return F.lit(day) <= F.dayofmonth(F.last_day(F.make_date(F.col(year), F.col(month), F.lit(1))))


def current_readings(readings: DataFrame) -> DataFrame:
    """Rows holding the latest delivery of each reading key, exact repeats removed.

    Exact repeats are removed first: the distinct is a partial aggregation, so
    even a group of copies holding a large share of all rows collapses inside
    each task before any shuffle.  The latest-delivery window then runs over
    distinct rows only, partitioned by the reading key.
    """
    latest = F.max("loaded_at").over(Window.partitionBy(*READING_KEY))
    return (readings.dropDuplicates()
            .withColumn("_latest", latest)
            .where(F.col("loaded_at") == F.col("_latest"))
            .drop("_latest"))


def current_totals(readings: DataFrame, calendar_days: bool = False) -> DataFrame:
    """``n_valid`` and ``sum_valid`` of the latest delivery of each reading key.

    The 31 days are summed inside each row first, so only two numbers a row are shuffled
    and hot keys and copies collapse in every task.  Rows with the same key and
    ``loaded_at`` are copies of each other.
    """
    totals = valid_day_totals(readings.where(F.col("loaded_at").isNotNull()), calendar_days)
    last = F.max(F.struct("loaded_at", "n_valid", "sum_valid")).alias("last")
    return totals.groupBy(*READING_KEY).agg(last).select(*READING_KEY, "last.n_valid", "last.sum_valid")


def site_id(col: str = "punto_muestreo") -> Column:
    """Sampling-site id: the first ``_``-separated token of the sampling point, trimmed."""
    return trim_ws(F.substring_index(F.col(col), "_", 1))


def valid_day_totals(readings: DataFrame, calendar_days: bool = False) -> DataFrame:
    """Add ``n_valid`` and ``sum_valid`` (count and sum of valid day values) to each row.

    With ``calendar_days`` only days that exist in the row's month count.  The
    31 validity flags are one projection and the two sums the next, which
    keeps every generated method small enough for whole-stage code generation.
    """
    month_len = F.dayofmonth(F.last_day(F.make_date("ano", "mes", F.lit(1))))

    def valid(day: int) -> Column:
        flag = is_valid_day(day)
        return (flag & (F.lit(day) <= month_len)) if calendar_days else flag

    flagged = readings.select("*", *[valid(d).alias(f"_ok{d:02d}") for d in DAYS])
    n_valid = reduce(lambda a, b: a + b, [F.col(f"_ok{d:02d}").cast("int") for d in DAYS])
    sum_valid = reduce(lambda a, b: a + b, [F.when(F.col(f"_ok{d:02d}"), F.col(value_col(d))).otherwise(F.lit(0.0))
                                            for d in DAYS])
    return (flagged.withColumn("n_valid", n_valid).withColumn("sum_valid", sum_valid)
            .drop(*[f"_ok{d:02d}" for d in DAYS]))


def unpivot_days(readings: DataFrame, keep: list[str], calendar_only: bool = True) -> DataFrame:
    """One row per input row and day: ``dia``, ``valor``, ``validez`` (trimmed flag), ``valido``.

    Values and flags are paired inside the row (an inline of an array of
    structs), so repeated input rows are never multiplied against each other.
    With ``calendar_only`` days past the month's end are not emitted.
    """
    days = F.array(*[
        F.struct(F.lit(d).alias("dia"), F.col(value_col(d)).alias("valor"),
                 trim_ws(flag_col(d)).alias("validez"), is_valid_day(d).alias("valido"))
        for d in DAYS])
    out = readings.select(*keep, "ano", "mes", F.inline(days))
    if calendar_only:
        out = out.where(F.col("dia") <= F.dayofmonth(F.last_day(F.make_date("ano", "mes", F.lit(1)))))
    return out
