"""Nearest stations on the globe, and how their readings compare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")


def nearest_neighbours(places: DataFrame) -> DataFrame:
    """The nearest other place of each place (estacion, lat, lon): estacion, vecina, distancia_km.

    Distances are great circles on a sphere; ties go to the lowest ``vecina``.  Places are put into
    cubes as wide as the usual distance between them.  A neighbour within that distance lies in
    the same or an adjoining cube; places without one look again in cubes four times as wide.  At
    most as many rounds follow as it takes to reach around the globe.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = stored(places.select("estacion", *[(EARTH_RADIUS_KM * c).alias(axis) for axis, c in zip(
        _AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]), "places")
    # Places at one spot are as near as can be: only its two lowest numbers can be someone's neighbour.
    spots = points.groupBy(*_AXES).agg(F.min("estacion").alias("first"), F.count(F.lit(1)).alias("n"))
    second = points.join(spots, list(_AXES)).where("estacion <> first").groupBy(*_AXES).agg(F.min("estacion").alias("second"))
    shared = points.join(spots.where("n > 1"), list(_AXES)).join(second, list(_AXES)).select(
        "estacion", F.when(F.col("estacion") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("vecina"),
        F.lit(0.0).alias("distancia_km"))
    alone = spots.select(F.col("first").alias("estacion"), *_AXES)
    extent = spots.agg(F.count(F.lit(1)).alias("n"), *[(F.max(a) - F.min(a)).alias(a) for a in _AXES]).first()
    rest = alone.join(spots.where("n = 1").select(F.col("first").alias("estacion")), "estacion", "left_semi")
    found = [shared]
    width = max([0.001, *[(extent[a] or 0.0) / max(extent["n"], 1) ** 0.5 for a in _AXES]])
    while extent["n"] > 1 and not rest.isEmpty():
        cells = [F.floor(F.col(a) / width).alias(f"c{a}") for a in _AXES]
        around = [F.explode(F.array(*[F.col(f"c{a}") + step for step in (-1, 0, 1)])).alias(f"c{a}") for a in _AXES]
        near = reduce(lambda df, i: df.select(*[c for c in df.columns if c != f"c{_AXES[i]}"], around[i]), range(3),
                      alone.select(F.col("estacion").alias("vecina"), *[F.col(a).alias(f"n{a}") for a in _AXES], *cells))
        chord = F.sqrt(sum((F.col(a) - F.col(f"n{a}")) ** 2 for a in _AXES))
        pairs = rest.select("*", *cells).join(near, [f"c{a}" for a in _AXES]).where("estacion <> vecina")
        best = pairs.groupBy("estacion").agg(F.min(F.struct(chord.alias("chord"), "vecina")).alias("best")).where(
            F.col("best.chord") <= width)
        arc = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("best.chord") / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
        found.append(stored(best.select("estacion", "best.vecina", arc.alias("distancia_km")), "neighbours"))
        rest = stored(rest.join(found[-1], "estacion", "left_anti"), "places")
        width *= 4
    return places.select("estacion").join(reduce(DataFrame.unionAll, found), "estacion", "left")


def compare_neighbours(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Means and correlation of each station's valid daily values and its nearest neighbour's.

    Both sides are taken over the dates on which both have a value.  ``readings`` is the long
    table of daily readings of one pollutant.
    """
    located = stations.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("estacion").agg(
        F.min(F.struct("lat", "lon")).alias("at")).select("estacion", "at.*")
    pairs = stored(nearest_neighbours(located), "pairs")
    daily = readings.where("valido").groupBy("estacion", "fecha").agg(F.avg("valor").alias("valor"))
    own = pairs.select("estacion", "vecina").join(daily, "estacion")
    other = daily.toDF("vecina", "fecha", "valor_vecina")
    x, y = "valor", "valor_vecina"
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    compared = own.join(other, ["vecina", "fecha"]).groupBy("estacion").agg(
        F.count(F.lit(1)).alias("dias_comunes"), F.avg(x).alias("media_propia"), F.avg(y).alias("media_vecina"),
        F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlacion"))
    return pairs.join(compared, "estacion", "left").select(
        "estacion", "vecina", "distancia_km", F.coalesce("dias_comunes", F.lit(0)).alias("dias_comunes"),
        "media_propia", "media_vecina", "correlacion")
