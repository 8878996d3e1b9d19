"""Air-quality jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from voltmap.plans import air, statement_sql
from voltmap.sources.tables import Tables

SQL_JOBS = ["unpivot_daily_readings", "no2_station_month", "pollutant_monthly_city",
            "station_reading_coverage", "late_delivery_report", "orphan_station_readings",
            "station_outlier_days", "zone_no2_year_change"]


@pytest.mark.parametrize("name", ["no2_station_month", "late_delivery_report", "orphan_station_readings"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(air, name)(spark, odd), duck(odd, statement_sql(name)))


def _reading_rows(spark, rows):
    cols = ["provincia", "municipio", "estacion", "magnitud", "punto_muestreo", "ano", "mes"]
    cols += [f"d{d:02d}" for d in range(1, 32)] + [f"v{d:02d}" for d in range(1, 32)] + ["loaded_at"]
    full = []
    for r in rows:
        values = r["values"] + [None] * (31 - len(r["values"]))
        flags = r["flags"] + [None] * (31 - len(r["flags"]))
        full.append(("28", "079", r["estacion"], r.get("magnitud", 8), r["punto"], r["ano"], r["mes"],
                     *values, *flags, r["loaded_at"]))
    schema = ", ".join(f"{c} {t}" for c, t in zip(
        cols, ["string", "string", "bigint", "int", "string", "int", "int"] + ["double"] * 31
        + ["string"] * 31 + ["timestamp"]))
    return spark.createDataFrame(full, schema)


def test_current_delivery_and_mean_of_means(spark):
    t1, t2 = dt.datetime(2025, 2, 3), dt.datetime(2025, 5, 1)
    rows = [
        # Station A, first delivery, replaced by a later one with other values.
        dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[99.0], flags=["V"], loaded_at=t1),
        dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[10.0, 20.0, 30.0],
             flags=["V", " V", "V"], loaded_at=t2),
        # Exact repeat of the current delivery: counted once.
        dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[10.0, 20.0, 30.0],
             flags=["V", " V", "V"], loaded_at=t2),
        # Station B: one valid day, one lower-case flag (invalid), one NULL value.
        dict(estacion=2, punto="S2_8_6", ano=2025, mes=1, values=[40.0, 50.0, None],
             flags=["V", "v", "V"], loaded_at=t1),
    ]
    readings = _reading_rows(spark, rows)
    sm = air.station_months(readings).orderBy("estacion").collect()
    assert [(r.estacion, r.dias_validos, r.no2_media_mes) for r in sm] == [(1, 3, 20.0), (2, 1, 40.0)]
    stations = spark.createDataFrame(
        [("S1", 1, 11, 1, "Zona", "Distrito"), ("S2", 2, 11, 1, "Zona", "Distrito")],
        "id_estacion_site string, estacion bigint, cod_bar int, cod_dis int, "
        "nombre_barrio string, nombre_distrito string")
    zone = air.air_quality_monthly(readings, stations, run_date="2025-06-01").collect()
    assert len(zone) == 1
    z = zone[0]
    assert (z.no2_media_mes_barrio, z.no2_media_mes_barrio_weighted, z.dias_validos_total,
            z.n_estaciones) == (30.0, 25.0, 4, 2)


def test_unpivot_stops_at_month_end(spark):
    rows = [dict(estacion=1, punto="S1_8_6", ano=2024, mes=2, values=[1.0] * 31, flags=["V"] * 31,
                 loaded_at=dt.datetime(2024, 3, 2))]
    out = air.daily_readings(_reading_rows(spark, rows))
    assert out.count() == 29
    assert out.agg(F.max("fecha")).first()[0] == dt.date(2024, 2, 29)


def test_active_station_without_site_fails(spark):
    stations = spark.createDataFrame(
        [(1, "alta", "1", "11", "Zona", "Distrito"), (9, " ALTA ", "1", "12", "Otra", "Distrito")],
        "estacion bigint, situacion string, cod_dis string, cod_bar string, "
        "nombre_barrio string, nombre_distrito string")
    readings = _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[1.0],
                                          flags=["V"], loaded_at=dt.datetime(2025, 2, 1))])
    with pytest.raises(ValueError):
        air.checked_active_stations(stations, readings).collect()


def test_percentiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    stations = air.checked_active_stations(t.air_stations, t.air_daily).select(
        F.col("id_estacion_site").alias("site"), "cod_bar").distinct()
    days = air.daily_readings(t.air_daily.where("magnitud = 8")).where("valido").select(
        air.site_id().alias("site"), F.year("fecha").alias("ano"), "valor").join(stations, "site")
    approx = air.approx_no2_percentiles(spark, sf001)
    ranks = days.join(approx, ["cod_bar", "ano"]).groupBy("cod_bar", "ano").agg(
        F.avg((F.col("valor") < F.col("p50")).cast("double")).alias("under50"),
        F.avg((F.col("valor") <= F.col("p50")).cast("double")).alias("upto50"),
        F.avg((F.col("valor") < F.col("p95")).cast("double")).alias("under95"),
        F.avg((F.col("valor") <= F.col("p95")).cast("double")).alias("upto95")).collect()
    assert ranks
    for r in ranks:
        assert r.under50 - 0.01 <= 0.5 <= r.upto50 + 0.01 and r.under95 - 0.01 <= 0.95 <= r.upto95 + 0.01
