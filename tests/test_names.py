"""Name profiles against a plain-Python statement of each rule, over real and odd names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltmap.functions.text import PROFILES, conform_column_name, normalize_name
from voltmap.plans import geography
from voltmap.sources.tables import Tables


# Made-up spellings with the noise that exports carry, and their keys written by hand:
# upper_compat, upper, tight_hyphen, spaced_hyphen, no_punct, ascii_lower.
KEYS = {
    "Peña Alta, Río-Sur": ("PENA ALTA, RIO-SUR", "PENA ALTA, RIO-SUR", "PENA ALTA, RIO-SUR",
                           "PENA ALTA - RIO - SUR", "PENA ALTA RIOSUR", "pena alta, rio-sur"),
    "  ÁLAMOS -  Norte\t": ("ALAMOS - NORTE", "ALAMOS - NORTE", "ALAMOS-NORTE",
                           "ALAMOS - NORTE", "ALAMOS NORTE", "alamos -  norte"),
    "Ermita\u00a0 del Ángel": ("ERMITA DEL ANGEL", "ERMITA DEL ANGEL", "ERMITA DEL ANGEL",
                              "ERMITA DEL ANGEL", "ERMITA DEL ANGEL", "ermita  del angel"),
    "ébano": ("EBANO", "EBANO", "EBANO", "EBANO", "EBANO", "ebano"),
    "oﬁcina": ("OFICINA", "OFICINA", "OFICINA", "OFICINA", "OFICINA", "oficina"),
    None: (None,) * 6,
}


def test_profiles_give_hand_written_keys(spark):
    names = ["upper_compat", "upper", "tight_hyphen", "spaced_hyphen", "no_punct", "ascii_lower"]
    assert set(names) == set(PROFILES)
    df = spark.createDataFrame([(n,) for n in KEYS], "n string")
    got = df.select("n", *[normalize_name("n", p).alias(p) for p in names]).collect()
    assert {row["n"]: tuple(row[p] for p in names) for row in got} == KEYS


def test_profiles_are_idempotent(spark, sf001):
    keys = geography.zone_name_keys(spark, sf001)
    for p in PROFILES:
        for side in ("barrio", "distrito"):
            c = f"{p}_{side}"
            again = keys.where(~F.trim(normalize_name(c, p)).eqNullSafe(F.col(c))).count()
            assert again == 0, c


def test_fixture_examples(spark):
    df = spark.createDataFrame([("Peña Alta, Río-Sur",)], "n string")
    r = df.select(normalize_name("n", "spaced_hyphen").alias("a"), normalize_name("n", "no_punct").alias("b")).first()
    assert (r.a, r.b) == ("PENA ALTA - RIO - SUR", "PENA ALTA RIOSUR")


@pytest.mark.parametrize("raw,want", [("% Población", "pct_poblacion"), ("65 y más", "col_65_y_mas"),
                                      ("Densidad (Habitantes / Ha.)", "densidad_habitantes_ha")])
def test_conform_column_name(raw, want):
    assert conform_column_name(raw) == want


def test_dim_geography_shares_sum_to_one(spark, sf001):
    dim = geography.build_dim_geography(spark, sf001)
    total = dim.agg(F.sum("pct_area_madrid")).first()[0]
    assert total == pytest.approx(1.0)
    row = dim.where(F.col("cod_bar") == 11).first()
    assert row.id_geografia == "BARRIO_011" and row.key_distrito_barrio == "01_011"


@pytest.mark.parametrize("name", ["build_dim_geography", "zone_name_match_report"])
def test_geography_matches_sql(spark, sf001, name):
    from oracle import assert_same, duck
    from voltmap.plans import statement_sql

    assert_same(getattr(geography, name)(spark, sf001), duck(sf001, statement_sql(name)))


def test_snapshot_headers_conform():
    from voltmap.operators.columns import snapshot_header

    assert snapshot_header("EJERICIO") == "ejercicio"
    assert snapshot_header("﻿AÑO_MATRICULACION ") == "anio_matriculacion"
    assert snapshot_header("Clasificación_Ambiental") == "clasificacion_ambiental"


def test_ensure_columns_adds_only_missing(spark):
    from voltmap.operators.columns import ensure_columns

    df = spark.createDataFrame([("a",)], "lat string")
    out = ensure_columns(df, {"lat": (None, "string"), "lon": (None, "string"), "n": (0, "int")})
    assert out.columns == ["lat", "lon", "n"]
    r = out.first()
    assert (r.lat, r.lon, r.n) == ("a", None, 0)
