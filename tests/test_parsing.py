"""Numbers, months, tract labels and delays on hand-built rows, written as the exports misprint them."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from test_air import _reading_rows
from voltmap.functions.numbers import parse_decimal_comma, parse_int_code, parse_plain_double
from voltmap.plans import air, charging

GRID = "report string, row_no bigint, cells array<string>"


@pytest.mark.parametrize("text,want", [("12", 12.0), (" 1e3 ", 1000.0), ("-.5", -0.5), ("12d", None), ("3f", None),
                                       ("Infinity", None), ("NaN", None), ("0x1p3", None), ("-", None), ("", None)])
def test_only_plain_numbers_parse(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_plain_double("t").alias("a"), parse_decimal_comma("t").alias("b")).first()
    assert (row.a, row.b) == (want, want)


def test_codes_are_whole_numbers(spark):
    rows = spark.createDataFrame([("011",), (" 11",), ("2016d",), ("1.5",)], "t string")
    assert [r[0] for r in rows.select(parse_int_code("t")).collect()] == [11, 11, None, None]


def test_half_a_second_over_thirty_days_is_late(spark):
    month_end = dt.datetime(2025, 2, 1)
    rows = [dict(estacion=e, punto=f"S{e}_8_6", ano=2025, mes=1, values=[1.0], flags=["V"],
                 loaded_at=month_end + dt.timedelta(days=30, microseconds=extra))
            for e, extra in ((1, 0), (2, 500_000))]
    got = air.delivery_lateness(_reading_rows(spark, rows)).first()
    assert (got.n_rows, got.n_keys, got.n_late, got.max_delay_days) == (2, 2, 1, 30)


def test_station_listed_twice_counts_once(spark):
    readings = _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[10.0, 20.0, 30.0],
                                          flags=["V"] * 3, loaded_at=dt.datetime(2025, 2, 2))])
    station = ("S1", 1, 11, 1, "Zona", "Distrito")
    stations = spark.createDataFrame([station, station], "id_estacion_site string, estacion bigint, cod_bar int, "
                                     "cod_dis int, nombre_barrio string, nombre_distrito string")
    assert air.air_quality_monthly(readings, stations).first().dias_validos_total == 3
    got = air.no2_percentiles(readings, stations).first()
    assert (got.n_days, got.p50, got.p95) == (3, 20.0, 30.0)


def test_every_unmatched_spelling_is_logged(spark, caplog):
    pairs = spark.range(50).select(F.concat(F.lit("b"), "id").alias("barrio"), F.lit("d").alias("distrito"),
                                   F.lit(1).alias("n_sites"))
    with caplog.at_level(logging.WARNING):
        charging.report_unmatched(pairs)
    assert len(caplog.records) == 50
