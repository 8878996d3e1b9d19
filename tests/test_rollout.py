"""The charger rollout, its tracts and income groups, and the score behind it, against plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from voltmap.plans import dashboard, decision, rollout

PAYBACK = ("fk_cod_bar long, nombre_barrio string, nombre_distrito string, scoring decimal(10,3), puntos int, "
           "inversion_total decimal(14,0)")


def payback_rows(spark, zones: int):
    rng = random.Random(zones)
    rows = [(i, f"z{i}", "d", rng.choice([None, Decimal(rng.randrange(9)), Decimal("50.125")]), rng.randrange(1, 9))
            for i in range(zones)]
    return rows, spark.createDataFrame([(*r, Decimal(r[4] * 10_000)) for r in rows], PAYBACK).repartition(7)


@pytest.mark.parametrize("zones, budget", [(60, None), (60, 123_456.0), (60, 9_999.0), (5, 10.0 ** 9), (1, None)])
def test_rollout_spends_the_budget_in_order(spark, zones, budget):
    rows, payback = payback_rows(spark, zones)
    left = sum(r[4] for r in rows) * 10_000 / 2 if budget is None else budget
    spent, expected = 0, []
    for place, (zone, _, _, score, wanted) in enumerate(
            sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[0])), start=1):
        bought = 0
        while bought < wanted and left >= 10_000:
            bought, left, spent = bought + 1, left - 10_000, spent + 10_000
        state = "completo" if bought == wanted else "parcial" if bought else "sin_fondos"
        expected.append((place, zone, score, wanted, bought, bought * 10_000, spent, state))
    plan = rollout.plan_rollout(payback, budget).orderBy("orden").drop("nombre_barrio", "nombre_distrito")
    assert [tuple(r) for r in plan.collect()] == expected


def test_rollout_of_nothing(spark):
    _, payback = payback_rows(spark, 3)
    assert rollout.plan_rollout(payback.where("puntos < 0")).count() == 0


def test_tracts_get_whole_chargers(spark):
    rng = random.Random(4)
    plan = [(zone, rng.randrange(12)) for zone in range(30)]
    tracts = [(zone, f"{zone:02d}_{i:03d}", rng.choice([None, -3.0, 0.0, 10.0, 10.0, rng.random() * 99]) if zone % 5 else 0.0)
              for zone in range(25) for i in range(rng.randrange(1, 9))]
    placed = rollout.place_in_tracts(
        spark.createDataFrame(plan, "fk_cod_bar long, puntos_financiados int"),
        spark.createDataFrame(tracts, "fk_cod_bar long, nexo string, densidad_habitantes_ha double")).collect()
    for zone, chargers in plan:
        mine = sorted((r for r in placed if r["fk_cod_bar"] == zone), key=lambda r: r["nexo"] or "")
        assert sum(r["puntos"] for r in mine) == chargers
        weights = [max(d or 0, 0) for z, _, d in tracts if z == zone]
        if not weights:
            assert [(r["nexo"], r["cuota"]) for r in mine] == [(None, None)]
            continue
        weights = weights if sum(weights) else [1] * len(weights)
        shares = [chargers * w / sum(weights) for w in weights]
        extra = sorted(range(len(shares)), key=lambda i: (-round(shares[i] % 1, 9), i))
        whole = [int(s + 1e-9) for s in shares]
        for i in extra[:chargers - sum(whole)]:
            whole[i] += 1
        assert [r["puntos"] for r in mine] == whole and [r["cuota"] for r in mine] == pytest.approx(shares)


def test_income_groups(spark):
    cards = [(zone, None if zone == 7 else 1000.0 * (zone // 2), 10.0 if zone else None) for zone in range(12)]
    found = rollout.access_by_income(
        spark.createDataFrame(cards, "fk_cod_bar long, renta_media double, demanda_ev double"),
        spark.createDataFrame([(1, 4), (1, None), (None, 9), (11, 5)], "cod_bar int, numero_equipos int"),
        spark.createDataFrame([(zone, 1) for zone in range(12)], "fk_cod_bar long, puntos_financiados int"))
    rows = [tuple(r) for r in found.orderBy("grupo").collect()]
    assert rows[0] == (None, 1, None, None, 10.0, 0, 1, 0.0, 100.0)
    # Eleven zones in fifths: places 1-2, 3-4, 5-6, 7-8 and 9-11.
    assert [r[:2] for r in rows[1:]] == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 3)]
    assert rows[1] == (1, 2, 0.0, 0.0, 10.0, 4, 2, 400.0, 600.0)
    assert rows[5][2:7] == (4000.0, 5000.0, 30.0, 5, 3)


FACT = ("id_fact long, fk_cod_bar long, fk_cod_dis int, fk_id_tiempo int, anio int, mes int, nombre_barrio string, "
        "nombre_distrito string, total_vehiculos long, vehiculos_electricos long, vehiculos_eco long, vehiculos_cero long, "
        "viv_total long, total_equipos_recarga long, num_puntos_recarga long, potencia_total_kw double, "
        "pct_alquiler_principal double, renta_media_hogar double, trafico_medio_laborable double, indice_juventud double, "
        "no2_media_mes_barrio double, no2_media_mes_barrio_weighted double, dias_validos_no2 long, "
        "scoring_final_prioridad double")


@pytest.fixture(scope="module")
def fact(spark):
    """Generated zone months with many gaps; zone 9 has no data at all."""
    rng = random.Random(8)
    rows = []
    for zone in range(1, 10):
        for month in (1, 2, 3):
            maybe = lambda v: None if zone == 9 or rng.random() < 0.3 else v
            days = maybe(rng.randrange(1, 31))
            no2 = None if days is None else rng.random() * 50
            rows.append((len(rows), zone, zone // 4, 202500 + month, 2025, month, f"z{zone}", "d",
                         *[maybe(rng.randrange(100)) for _ in range(7)],
                         *[maybe(rng.random() * 10) for _ in range(5)], no2, no2, days, maybe(rng.random() * 100)))
    return spark.createDataFrame(rows, FACT)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_dashboard_levels(fact):
    rows = [r.asDict() for r in fact.collect()]
    found = dashboard.dashboard(fact).collect()
    assert len(found) == (9 + 3 + 1) * (3 + 1)

    def total(part, column):
        values = [r[column] for r in part if r[column] is not None]
        return sum(values) if values else None

    for r in found:
        assert (r["fk_cod_dis"] is None, r["fk_cod_bar"] is None) == {
            "barrio": (False, False), "distrito": (False, True), "ciudad": (True, True)}[r["nivel"]]
        place = [x for x in rows if r["fk_cod_dis"] in (None, x["fk_cod_dis"]) and r["fk_cod_bar"] in (None, x["fk_cod_bar"])]
        part = [x for x in place if r["mes"] in (None, x["mes"])]
        for c in dashboard.STOCKS:
            months = [total([x for x in part if x["mes"] == m], c) for m in (1, 2, 3)]
            assert r[c] == pytest.approx(mean(months)), (r, c)
        assert r["pct_electricos"] == (r["vehiculos_electricos"] / r["total_vehiculos"]
                                       if r["total_vehiculos"] and r["vehiculos_electricos"] is not None else None)
        days = [x for x in part if x["dias_validos_no2"]]
        no2 = sum(x["no2_media_mes_barrio_weighted"] * x["dias_validos_no2"] for x in days)
        assert r["no2_medio"] == (pytest.approx(no2 / sum(x["dias_validos_no2"] for x in days)) if days else None)
        assert r["scoring_medio"] == pytest.approx(mean([x["scoring_final_prioridad"] for x in part]))


def test_score_parts_add_up(fact):
    scored = decision.scored_fact(fact, decision.priority_score(fact))
    score = {r["fk_cod_bar"]: r["scoring_final"] for r in decision.zone_scorecard(scored).collect()}
    parts = decision.score_parts(fact).collect()
    assert len(parts) == 6 * len(score)
    for zone, total in score.items():
        assert sum(r["puntos"] for r in parts if r["fk_cod_bar"] == zone) == pytest.approx(total)
    for name in decision.CRITERION_NAMES.values():
        mine = [r for r in parts if r["criterio"] == name]
        assert [r["puntos_ciudad"] for r in mine] == [pytest.approx(mean([r["puntos"] for r in mine]))] * len(score)
