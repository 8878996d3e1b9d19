"""Jobs that follow readings, stations, vehicles and sites through time or place, on made-up rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltmap.operators.groups import smallest_reachable
from voltmap.plans import adoption, air, audits, charging, neighbours, vehicles

READING = ("estacion long, magnitud int, punto_muestreo string, ano int, mes int, loaded_at timestamp, "
           + ", ".join(f"d{d:02d} double, v{d:02d} string" for d in range(1, 32)))


def reading(station, year, month, loaded, values):
    """A delivery with ``values`` on its first days, all of them valid, and nothing on the others."""
    days = [(float(v), "V") for v in values] + [(None, None)] * (31 - len(values))
    return (station, 8, f"s{station}_8_1", year, month, loaded, *[x for day in days for x in day])


def at(*when):
    return datetime(*when, tzinfo=timezone.utc)


STATIONS = "id_estacion_site string, estacion long, cod_bar int, cod_dis int, nombre_barrio string, nombre_distrito string"


def test_no2_falls_back_to_district_and_city(spark):
    silver = spark.createDataFrame(
        [(11, 1, 202501, 10.0, 30), (12, 1, 202501, 20.0, 10), (None, None, 202501, 50.0, 10), (99, 2, 202502, 7.0, 1)],
        "cod_bar int, cod_dis int, id_tiempo int, no2_media_mes_barrio_weighted double, dias_validos_total long")
    zones = spark.createDataFrame([(11, 1), (13, 1), (21, 2)], "cod_bar int, cod_dis int")
    found = air.filled_no2(silver, zones).orderBy("id_tiempo", "cod_bar").collect()
    assert [tuple(r) for r in found] == [
        (11, 1, 202501, 10.0, 30, "barrio"), (13, 1, 202501, 12.5, 40, "distrito"), (21, 2, 202501, 20.0, 50, "ciudad"),
        (11, 1, 202502, 7.0, 1, "ciudad"), (13, 1, 202502, 7.0, 1, "ciudad"), (21, 2, 202502, 7.0, 1, "distrito")]


def test_no2_revisions(spark):
    early, late = at(2025, 12, 20), at(2026, 2, 1)
    rows = [reading(1, 2025, 10, early, [10, 20]), reading(1, 2025, 10, late, [10, 40]),  # corrected
            reading(1, 2025, 11, early, [5]), reading(1, 2025, 11, late, [5]),  # delivered again, unchanged
            reading(2, 2025, 11, late, [7]),  # arrived late
            reading(2, 2025, 10, early, [7]), reading(2, 2025, 10, late, []),  # withdrawn
            reading(2, 2026, 1, late, [9])]  # the month had not ended
    readings = spark.createDataFrame(rows + rows[:1], READING)
    stations = spark.createDataFrame([("s1", 1, 11, 1, "a", None), ("s2", 2, None, 2, "b", "d")], STATIONS)
    found = air.revised_no2(readings, stations, at(2026, 1, 15)).orderBy("cod_dis", "id_tiempo").collect()
    assert [tuple(r) for r in found] == [
        (11, 1, "a", None, 202510, "corregido", 15.0, 25.0, 2, 2),
        (None, 2, "b", "d", 202510, "retirado", 7.0, None, 1, None),
        (None, 2, "b", "d", 202511, "nuevo", None, 7.0, None, 1)]
    assert air.revised_no2(readings, stations, at(2027, 1, 1)).isEmpty()


def test_versions_reproduce_every_earlier_state(spark):
    rng = random.Random(2)
    rows = [reading(station, 2024, month, at(2024, 6, day), [rng.choice([1, 1, 2]) for _ in range(rng.randrange(31))])
            for station in (1, 2) for month in (2, 4) for day in (1, 2, 3, 4, 5)]
    readings = spark.createDataFrame(rows + rows[:3], READING)
    versions = air.reading_versions(readings).cache()
    assert versions.where("version > 2").count() > 5
    key = ["estacion", "magnitud", "punto_muestreo", "fecha", "valor", "validez"]
    for day in (1, 3, 5):
        then = F.lit(at(2024, 6, day))
        held = versions.where((F.col("vigente_desde") <= then) & (F.col("vigente_hasta").isNull() | (F.col("vigente_hasta") > then)))
        known = air.daily_readings(readings.where(F.col("loaded_at") <= then)).select(*key)
        assert held.count() == known.count() and held.select(*key).exceptAll(known).isEmpty()


def great_circle(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_neighbours(spark):
    rng = random.Random(6)
    near = [(40 + rng.random() / 5, -3.7 + rng.random() / 5) for _ in range(80)]
    places = near + [near[3], near[3], near[9], (-41.0, 174.0), (89.9, 10.0), (89.9, -170.0), (0.0, 179.99), (0.0, -179.99)]
    rows = list(enumerate(rng.sample(places, len(places))))
    df = spark.createDataFrame([(i, *p) for i, p in rows], "estacion long, lat double, lon double")
    found = {r["estacion"]: r for r in neighbours.nearest_neighbours(df).collect()}
    assert len(found) == len(rows)
    for i, place in rows:
        distance, other = min((great_circle(place, p), j) for j, p in rows if j != i)
        assert found[i]["vecina"] == other and found[i]["distancia_km"] == pytest.approx(distance, abs=1e-6)
    lone = neighbours.nearest_neighbours(df.limit(1)).collect()
    assert [(r["vecina"], r["distancia_km"]) for r in lone] == [(None, None)]


def test_neighbours_compared_on_common_days(spark):
    stations = spark.createDataFrame([(1, 40.0, -3.0), (1, 41.0, -3.0), (2, 40.1, -3.0), (3, 40.3, -3.0), (4, None, -3.0)],
                                     "estacion long, lat double, lon double")
    days = [(1, d, float(d * d)) for d in range(1, 8)] + [(2, d, 3.0 * d) for d in range(3, 10)] + [(3, 5, 1.0), (2, 3, 11.0)]
    readings = spark.createDataFrame([(s, at(2025, 1, d).date(), v, True) for s, d, v in days]
                                     + [(3, at(2025, 1, 6).date(), 9.0, False)], "estacion long, fecha date, valor double, valido boolean")
    rows = {r["estacion"]: r for r in neighbours.compare_neighbours(stations, readings).collect()}
    x, y = np.array([9.0, 16, 25, 36, 49]), np.array([10.0, 12, 15, 18, 21])
    assert (rows[1]["vecina"], rows[1]["dias_comunes"]) == (2, 5)
    assert (rows[1]["media_propia"], rows[1]["media_vecina"]) == (x.mean(), y.mean())
    assert rows[1]["correlacion"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert (rows[3]["vecina"], rows[3]["dias_comunes"], rows[3]["correlacion"]) == (2, 1, None) and set(rows) == {1, 2, 3}


REGISTRY = ("cod_distrito string, cod_barrio string, barrio string, distrito string, ejercicio int, tipo_vehiculo string, "
            "clasificacion_ambiental string, tipo_carburante string, anio_matriculacion string, contador long")


@pytest.fixture(scope="module")
def registry(spark):
    def row(year, registered, n, zone="11", kind=("Turismo", "c", "Diésel"), name="a"):
        return ("01", zone, name, "d", year, *kind, registered, n)

    return spark.createDataFrame([
        row(2022, "2010", 10), row(2022, " 2010", 5, " 012"), row(2022, "2010", None), row(2024, "2010", 3),
        row(2023, "2011", 4), row(2023, "2011", 4), row(2023, "0999", 9), row(2022, "2016d", 9), row(2022, "2010", 7, "0"),
        row(2022, "2010", 7, name="--"), row(2022, "Infinity", 2, kind=("TURISMO ", "Cero emisiones", "Phev gasolina")),
        row(2022, None, 1, kind=(None, " ", "Híbrido eléctrico"))], REGISTRY)


def test_cohorts_followed_through_snapshots(registry):
    found = vehicles.cohort_renewal(registry).orderBy("anio_matriculacion", "ejercicio").collect()
    assert [tuple(r)[1:] for r in found] == [
        (2010, 2022, 15, None, None), (2010, 2023, 0, 15, 0.0), (2010, 2024, 3, 0, None),
        (2011, 2023, 8, 0, None), (2011, 2024, 0, 8, 0.0)]


def test_unknown_years_have_no_age(registry):
    ages = {r["cod_barrio"]: r["antiguedad_media"] for r in vehicles.dim_vehicles(registry, 2022).collect()}
    assert ages == {11: 16.0, 12: 16.0}  # only rows of 2010 count, not "2016d" or "Infinity"


def test_fleet_kinds(registry):
    found = vehicles.fleet_kinds(registry)
    kinds = {(r["tipo"], r["etiqueta"], r["energia"], r["anio_matriculacion"]): r["vehiculos"]
             for r in found.where("ejercicio = 2022 AND cod_barrio = 11").collect()}
    assert kinds == {("TURISMO", "C", "DIESEL", 2010): 10, ("TURISMO", "C", "DIESEL", None): 9,
                     ("TURISMO", "CERO", "ENCHUFABLE", None): 2, (None, None, "ELECTRICO", None): 1}


SITES = ("id long, id_punto string, operador string, distrito string, barrio string, cod_dis int, cod_bar int, ubicacion string, "
         "emplazamiento string, numero_equipos int, potencia_total_kw double, potencia_max_kw double, horario string")


def test_current_sites_fill_gaps(spark):
    dim = spark.createDataFrame([
        (1, "A", "op1", "d", "b", 1, 11, "street", "x", 4, 50.0, 50.0, "24h"),
        (2, "A", " ", "d", "b", None, None, "road", None, 0, None, None, ""),
        (3, "a", None, "d", "b", 2, 21, None, None, None, None, None, None)], SITES)
    found = [tuple(r) for r in charging.current_sites(dim).orderBy("last_id").collect()]
    assert found == [("A", 2, 2, "op1", 1, 11, "road", "x", 0, 50.0, 50.0, "24h"),
                     ("a", 3, 1, None, 2, 21, None, None, None, None, None, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row, last = [i], row
        for j, y in enumerate(b, start=1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_zone_names(spark):
    zones = [("011", "Peña Alta ", "Río"), ("12", "PENA BAJA", "Rio"), ("21", "Sol", "Mar"), ("22", "Sal", "Mar")]
    sites = [("Peña  alto", "rio"), ("PENA ALTO", "Río"), ("Sul", None), ("Sul", "mar"), ("𝐒ol x", "")]
    rows = [(i, "p", None, d, b, None, None, *[None] * 6) for i, (b, d) in enumerate(sites)]
    rows += [(8, "p", None, "d", None, None, None, *[None] * 6), (9, "p", None, "d", "Sol", 2, 21, *[None] * 6)]
    found = charging.zone_aliases(spark.createDataFrame(rows, SITES),
                                  spark.createDataFrame(zones, "cod_bar string, nombre string, nomdis string")).collect()
    plain = [(11, "PENA ALTA", "RIO"), (12, "PENA BAJA", "RIO"), (21, "SOL", "MAR"), (22, "SAL", "MAR")]
    assert {(r["barrio_norm"], r["distrito_norm"]): r["n_sites"] for r in found} == {
        ("PENA ALTO", "RIO"): 2, ("SUL", None): 1, ("SUL", "MAR"): 1, ("SOL X", ""): 1}
    for r in found:
        ranked = sorted((edits(r["barrio_norm"], n) + (edits(r["distrito_norm"], d) if r["distrito_norm"] is not None else 0), c, n)
                        for c, n, d in plain)
        assert (r["distancia"], r["cod_bar_sugerido"], r["nombre_sugerido"]) == ranked[0]
        assert r["n_empates"] == sum(x[0] == ranked[0][0] for x in ranked)


def test_groups_of_links(spark):
    rng = random.Random(1)
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)] + [("hub", f"x{i}") for i in range(50)] + [("self", "self")]
    links += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(60)]
    group = {v: {v} for link in links for v in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "p string, q string")).collect()))
    assert found == {v: min(g) for v, g in group.items() if len(g) > 1}


def test_installations(spark):
    rows = [(1, "C", "Op", 11, "Calle  Uno"), (2, "B", "op ", 11, "CALLE UNO"), (3, "B", "other", 11, "x"), (4, "A", "Other", 11, "X"),
            (5, "D", None, 11, "x"), (6, "E", "other", 12, "x"), (7, "E", "", 11, "x"), (8, "F", "", 11, "x")]
    dim = spark.createDataFrame([(i, p, op, None, None, 1, zone, place, *[None] * 5) for i, p, op, zone, place in rows], SITES)
    found = {r["id_punto"]: tuple(r)[1:] for r in charging.installations(dim).collect()}
    assert found == {"A": ("A", 1, 3), "B": ("A", 2, 3), "C": ("A", 1, 3), "D": ("D", 1, 1), "E": ("E", 2, 1), "F": ("F", 1, 1)}


def adoption_rows(spark, traits, share):
    demographics = spark.createDataFrame([(i, *map(float, t)) for i, t in enumerate(traits)], "fk_cod_bar long, " + ", ".join(
        f"{t} double" for t in adoption.TRAITS))
    history = spark.createDataFrame([(i, 2025, int(1000 * s), 1000) for i, s in enumerate(share)] + [(0, 2024, 9, 9)],
                                    "fk_cod_bar long, anio int, vehiculos_eco_cero long, total_vehiculos long")
    return {r["rasgo"]: r for r in adoption.adoption_drivers(demographics, history).collect()}


def test_adoption_drivers_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((40, 5)) * [1, 1000, 0.01, 5, 2] + 7
    y = np.floor(1000 * (0.4 + 0.02 * (x - 7) @ [1, 0.001, 50, 0, -1]).clip(0, 1)) / 1000
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    weights, left = np.linalg.lstsq(z, (y - y.mean()) / y.std())[:2]
    rows = adoption_rows(spark, x, y)
    for i, trait in enumerate(adoption.TRAITS):
        assert rows[trait]["coeficiente"] == pytest.approx(weights[i]) and rows[trait]["n_zonas"] == 40
        assert rows[trait]["correlacion"] == pytest.approx(np.corrcoef(x[:, i], y)[0, 1])
        assert rows[trait]["r2"] == pytest.approx(1 - left[0] / 40)
    x[:, 1] = 2 * x[:, 0]  # no unique fit
    x[:, 4] = 5
    rows = adoption_rows(spark, x, y)
    assert {r["coeficiente"] for r in rows.values()} == {None} == {r["r2"] for r in rows.values()}
    assert rows[adoption.TRAITS[4]]["correlacion"] is None and rows[adoption.TRAITS[1]]["correlacion"] is not None
    assert {tuple(r)[1:] for r in adoption_rows(spark, x[:1], y[:1]).values()} == {(1, None, None, None)}


def test_layer_totals(spark):
    one = lambda n: spark.createDataFrame([(n,)], "n long")
    found = audits.layer_totals({"a": [one(10), one(8), one(9)], "b": [one(None), one(3), one(3)]})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", "bronze", 10, None, None), ("a", "silver", 8, 2, 0.2), ("a", "gold", 9, -1, -0.125),
        ("b", "bronze", 0, None, None), ("b", "silver", 3, -3, None), ("b", "gold", 3, 0, 0.0)], key=str)


def test_column_profiles(spark):
    df = spark.createDataFrame([("1,5", "x", 3, ["a"]), (" -2 ", "7", None, None), (" ", None, 3, ["a", None]), (None, "", 5, ["a"])],
                               "t string, u string, n int, l array<string>")
    found = {r["columna"]: tuple(r)[2:] for r in audits.profile_columns({"df": df}, at_once=3).collect()}
    assert found == {"t": (4, 1, 1, 3, 2, -2.0, 1.5, True), "u": (4, 1, 1, 3, 1, 7.0, 7.0, False),
                     "n": (4, 1, 0, 2, 3, 3.0, 5.0, None), "l": (4, 1, 0, 2, 0, None, None, None)}
