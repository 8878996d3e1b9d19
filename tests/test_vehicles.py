"""Registry jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from voltmap.plans import vehicles

SQL_JOBS = ["build_dim_vehicles", "build_dim_vehicle_history", "ev_share_by_district_year",
            "zone_ev_growth", "fleet_age_by_zone_year", "approx_distinct_vehicle_profiles",
            "registry_profile_by_year", "registry_rejected_rows", "forecast_demand",
            "forecast_backtest", "registry_name_drift"]


SCHEMA = ("ejercicio int, cod_distrito string, distrito string, cod_barrio string, barrio string, "
          "tipo_vehiculo string, clasificacion_ambiental string, tipo_carburante string, "
          "anio_matriculacion string, contador bigint, fichero string")


def test_weighted_age_masks_unknown_years(spark):
    rows = [(2025, "1", "Centro", "11", "Sol", "TURISMO", "ECO", "ELÉCTRICO", "2016", 10, "f"),
            (2025, "1", "Centro", "11", "Sol", "TURISMO", "C", "GASOLINA", "Desconocido", 3, "f"),
            (2025, "1", "Centro", "11", "Sol ", "turismo", None, None, "0", None, "f")]
    out = vehicles.dim_vehicles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.barrio == "SOL"
    assert r.antiguedad_media == 10.0
    assert (r.total_vehiculos, r.total_turismos, r.vehiculos_eco, r.vehiculos_electricos) == (13, 13, 10, 10)


def test_rejected_plus_kept_equals_all(spark, odd):
    from voltmap.sources.tables import Tables

    reg = Tables(spark, odd).vehicle_registry
    kept = vehicles.kept_rows(reg).count()
    assert vehicles.rejected_rows(reg).count() + kept == reg.count()


def test_forecast_single_year_carries_value(spark):
    hist = spark.createDataFrame([(11, 2025, 40), (12, 2024, 10), (12, 2025, 5)],
                                 "fk_cod_bar bigint, anio int, vehiculos_eco_cero bigint")
    got = {(r.fk_cod_bar, r.anio): r.vehiculos_eco_cero_prediccion
           for r in vehicles.forecast(hist, (2026, 2027)).collect()}
    assert got[(11, 2026)] == 40.0 and got[(11, 2027)] == 40.0
    assert got[(12, 2026)] == 0.0


@pytest.mark.parametrize("job", [vehicles.dim_vehicles, vehicles.dim_vehicle_history])
def test_codes_are_parsed_after_summing(spark, job):
    plan = job(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate ["):].split("\n", 1)[1]
    assert "RLIKE" in plan and "RLIKE" not in below


def test_slices_count_each_distinct_row_once(spark):
    row = (2025, "1", "Centro", "11", "Sol", "TURISMO", "ECO", None, "2016", 4, "f")
    others = [(2025, "1", None, str(i % 7), "Sol", None, "ECO", None, "2016", i % 5, "f") for i in range(70)]
    registry = spark.createDataFrame([row] * 3 + others, SCHEMA).coalesce(1)
    sliced = vehicles.counted_rows(registry, task_rows=10)
    assert sliced._jdf.queryExecution().analyzed().toString().count("Aggregate [") == 8
    counts = {tuple(r)[:-1]: r["_copies"] for r in sliced.collect()}
    assert sliced.count() == len(counts) == 36
    assert counts.pop(row) == 3 and set(counts.values()) == {2}
