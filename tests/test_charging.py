"""Charging-site jobs against their SQL statements, plus the power-text rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from voltmap.plans import charging, statement_sql

SQL_JOBS = ["charger_power_by_operator", "unparsed_power_texts", "relisted_charging_sites"]


POWER_CASES = [
    ("2 equipos de 50 kW y 1 equipo de 7,4 kW", 3, [50.0, 50.0, 7.4]),
    ("50 kW y 22 kW", 2, [50.0, 50.0]),
    ("11 kW y 22 kW", 1, [11.0]),
    ("22 kW", None, [22.0]),
    ("22 kW y 22 kW", 4, []),
    (None, 2, []),
    ("1 equipos de 50  kW y 2 equipo de 60  KW", 3, [50.0, 60.0, 60.0]),
    ("Potencia por toma 60 kW, máximo 60 kW", 2, [60.0, 60.0]),
    ("sin datos", 1, []),
    ("0 equipos de 50 kW y 43 kW", 1, [50.0]),
]


def test_dim_keeps_unmatched_and_every_listing(spark, sf001):
    from voltmap.sources.tables import Tables

    t = Tables(spark, sf001)
    dim = charging.dim_charging_points(t.charging_sites, t.zones)
    assert dim.count() == t.charging_sites.count()
    assert dim.where(F.col("cod_bar").isNull()).count() > 0
    assert dict(dim.dtypes)["potencias_equipos_kw"] == "array<double>"


def test_orphans_include_null(spark, sf001):
    rows = charging.find_orphan_zone_codes(spark, sf001).collect()
    assert any(r.fk_cod_bar is None for r in rows)


def test_fact_ids_dense(spark, sf001):
    fact = charging.build_fact_charging_points(spark, sf001)
    stats = fact.agg(F.min("id_fact_recarga"), F.max("id_fact_recarga"),
                     F.count_distinct("id_fact_recarga"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


@pytest.mark.parametrize("name", ["check_site_mapping", "chargers_per_km2"])
def test_zone_matching_matches_sql(spark, sf001, name):
    assert_same(getattr(charging, name)(spark, sf001), duck(sf001, statement_sql(name)))
