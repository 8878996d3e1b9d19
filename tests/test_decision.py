"""Decision layer: payback worked cases, score laws, top-k order."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voltmap.plans import decision

CARD = ("fk_cod_bar bigint, nombre_barrio string, nombre_distrito string, fk_cod_dis int, "
        "scoring_final double, pct_alquiler double")
FORECAST = "fk_cod_bar bigint, anio int, vehiculos_eco_cero_prediccion double"


def _payback(spark, rows, forecasts):
    card = spark.createDataFrame(rows, CARD)
    fc = spark.createDataFrame(forecasts, FORECAST)
    return {r.fk_cod_bar: r for r in decision.payback_model(card, fc).collect()}


def test_payback_worked_case(spark):
    got = _payback(spark, [(1, "a", "d", 1, 50.0, 0.3)], [(1, 2028, 1000.0)])[1]
    assert got.puntos == 18
    assert got.recargas_dia == Decimal("4.0")
    assert got.inversion_total == Decimal("180000")
    assert got.margen_anual == Decimal("102283")
    assert got.break_even_anios == Decimal("1.76")
    assert got.pct_publica == Decimal("15.0")


def test_payback_score_extremes_and_nulls(spark):
    rows = [(1, "a", "d", 1, 0.0, 0.3), (2, "b", "d", 1, 100.0, 0.3), (3, "c", "d", 1, 50.0, None),
            (4, "e", "d", 1, None, 0.3), (5, "f", "d", 1, 50.0, 0.3)]
    got = _payback(spark, rows, [(i, 2028, 1000.0) for i in range(1, 5)] + [(5, 2027, 10.0)])
    assert got[1].break_even_anios == Decimal("4.10")
    assert got[2].break_even_anios == Decimal("1.12")
    assert got[3].puntos == 1
    assert got[4].margen_anual is None and got[4].break_even_anios is None
    assert 5 not in got


def _fact(spark, rows):
    schema = ("id_fact bigint, fk_cod_bar bigint, fk_id_tiempo int, vehiculos_eco bigint, vehiculos_cero bigint, "
              "pct_alquiler_principal double, renta_media_hogar double, trafico_medio_laborable double, "
              "indice_juventud double, num_puntos_recarga bigint, no2_media_mes_barrio double")
    return spark.createDataFrame(rows, schema)


def test_score_range_and_shift_invariance(spark):
    rows = [(1, 11, 202501, 10, 5, 0.2, 30000.0, 100.0, 90.0, 3, 40.0),
            (2, 12, 202501, 20, 1, 0.4, 35000.0, None, 80.0, None, 20.0),
            (3, 13, 202501, 5, 0, 0.1, 20000.0, 300.0, 95.0, 7, None),
            (4, 14, 202502, None, None, None, None, None, None, None, None)]
    fact = _fact(spark, rows)
    base = {r.id_fact: (r.scoring_final_prioridad, r.scoring_con_no2)
            for r in decision.priority_score(fact).collect()}
    for s, s2 in base.values():
        for v in (s, s2):
            assert v is None or 0.0 <= v <= 100.0
    # A lone zone-month with every criterion NULL but chargers (NULL as 0) scores 0.5 on that one.
    assert base[4][0] == pytest.approx(50.0)
    shifted = fact.withColumn("renta_media_hogar", F.col("renta_media_hogar") + 1000.0)
    again = {r.id_fact: (r.scoring_final_prioridad, r.scoring_con_no2)
             for r in decision.priority_score(shifted).collect()}
    for k in base:
        assert again[k] == pytest.approx(base[k])


def test_top_k_null_last_and_ties(spark):
    card = spark.createDataFrame(
        [(3, "c", "d", 1, 50.0, 0.1), (1, "a", "d", 1, 50.0, 0.1), (2, "b", "d", 1, None, 0.1),
         (4, "e", "d", 1, 70.004, 0.1)], CARD)
    got = [(r.rank_no, r.fk_cod_bar, r.scoring) for r in decision.top_zones(card, 3).orderBy("rank_no").collect()]
    assert got == [(1, 4, Decimal("70.00")), (2, 1, Decimal("50.00")), (3, 3, Decimal("50.00"))]


def test_payback_by_year_matches_single_year(spark):
    card = spark.createDataFrame([(1, "a", "d", 1, 50.0, 0.3), (2, "b", "d", 1, 20.0, 0.5)], CARD)
    fc = spark.createDataFrame([(1, 2027, 500.0), (1, 2028, 1000.0), (2, 2028, 40.0)], FORECAST)
    both = decision.payback_by_year(card, fc, (2027, 2028))
    single = decision.payback_model(card, fc, 2028)
    got = both.where(F.col("anio") == 2028).drop("anio")
    assert got.exceptAll(single).count() == 0 and single.exceptAll(got).count() == 0
    assert both.where(F.col("anio") == 2027).count() == 1


def test_weight_sensitivity_ranks(spark):
    rows = [(i, 10 + i, 202501, 10 * i, i, 0.1 * i, 1000.0 * (5 - i), 50.0, 90.0 + i, i % 3, None)
            for i in range(1, 5)]
    fact = _fact(spark, rows).withColumn("anio", F.lit(2025))
    out = decision.weight_sensitivity(fact, k=2)
    scenarios = {r.scenario for r in out.select("scenario").distinct().collect()}
    assert len(scenarios) == 12 and "demand_x0" in scenarios
    for sc in scenarios:
        ranks = sorted(r.rank_no for r in out.where(F.col("scenario") == sc).collect())
        assert ranks == [1, 2, 3, 4]
    base = sorted(r.base_rank_no for r in out.where(F.col("scenario") == "income_x2").collect())
    assert base == [1, 2, 3, 4]


def test_investment_of_a_large_fleet_does_not_overflow(spark):
    from voltmap.plans.decision import PAYBACK_DEFAULTS, payback_model

    card = spark.createDataFrame([(11, "Sol", "Centro", 0.5, 50.0)], "fk_cod_bar long, nombre_barrio string, "
                                 "nombre_distrito string, pct_alquiler double, scoring_final double")
    fleet = spark.createDataFrame([(11, 2028, 2e8)], "fk_cod_bar long, anio int, vehiculos_eco_cero_prediccion double")
    row = payback_model(card, fleet).first()
    assert row.inversion_total == row.puntos * PAYBACK_DEFAULTS["install"] > 2 ** 31
