"""Geography jobs: the zone dimension, the month calendar and zone-name keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal_comma, parse_int_code, zero_pad
from ..functions.text import PROFILES, match_key, normalize_name, trim_ws
from ..operators.joins import bounded_broadcast
from ..sources.sinks import write_table
from ..sources.tables import Tables

#: Spanish month names, January first, as printed in the calendar dimension.
MONTH_NAMES_ES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                  "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: the all-string bronze shape of a CSV export."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def share_of_total(df: DataFrame, value: str, alias: str) -> DataFrame:
    """Add ``alias`` = value / sum of all non-NULL values (a 0-1 fraction).

    The total is a one-row aggregate, broadcast back; no global window.
    """
    total = df.agg(F.sum(value).alias("_total"))
    return (df.crossJoin(bounded_broadcast(total))
              .withColumn(alias, F.try_divide(F.col(value), F.col("_total"))).drop("_total"))


def dim_geography(zone_areas: DataFrame) -> DataFrame:
    """Zone dimension: codes, names, area in m², km² and ha, share of city area, join keys."""
    raw = as_text(zone_areas)
    base = raw.select(
        parse_int_code("cod_bar").alias("cod_bar"), parse_int_code("coddis").alias("cod_dis"),
        F.col("cod_dis_tx").alias("cod_dis_txt"), "num_bar",
        F.col("nombre").alias("nombre_barrio"), F.col("nomdis").alias("nombre_distrito"),
        parse_decimal_comma("area").alias("area_m2"))
    base = share_of_total(base, "area_m2", "pct_area_madrid")
    norm_b = normalize_name("nombre_barrio", "ascii_lower")
    norm_d = normalize_name("nombre_distrito", "ascii_lower")
    return base.select(
        F.concat(F.lit("BARRIO_"), zero_pad("cod_bar", 3)).alias("id_geografia"),
        "cod_bar", "cod_dis", "cod_dis_txt", "nombre_barrio", "nombre_distrito", "num_bar",
        "area_m2", (F.col("area_m2") / 1_000_000).alias("area_km2"),
        (F.col("area_m2") / 10_000).alias("area_ha"), "pct_area_madrid",
        norm_b.alias("nombre_barrio_norm"), norm_d.alias("nombre_distrito_norm"),
        F.concat(norm_b, F.lit("_"), F.col("cod_dis").cast("string")).alias("key_join_nombre"),
        F.concat(zero_pad("cod_dis", 2), F.lit("_"), zero_pad("cod_bar", 3)).alias("key_distrito_barrio"))


def month_calendar(spark: SparkSession, start: str = "2022-01-01", end: str = "2027-01-01") -> DataFrame:
    """Inclusive month dimension from ``start`` to ``end`` (first days of months).

    Generated from two parameters, so its size is bounded by the span.
    """
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_ES])
    months = spark.range(1).select(F.posexplode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("i", "d"))
    return months.select(
        (F.col("i") + 1).cast("long").alias("id"),
        (F.year("d") * 100 + F.month("d")).cast("int").alias("id_tiempo"),
        F.year("d").alias("anio"), F.month("d").alias("mes"),
        F.element_at(names, F.month("d")).alias("mes_nombre"),
        F.quarter("d").alias("trimestre"),
        F.col("d").alias("fecha_inicio_mes"), F.last_day("d").alias("fecha_fin_mes"))


def name_keys(zones: DataFrame) -> DataFrame:
    """Every zone's join keys under the six name profiles, for zone and district names."""
    cols = [parse_int_code("cod_bar").alias("cod_bar")]
    for src, suffix in (("nombre", "barrio"), ("nomdis", "distrito")):
        for p in PROFILES:
            key = normalize_name(src, p)
            if p == "ascii_lower":  # decomposed characters can be upper case
                key = F.lower(key)
            # Characters a profile drops can leave a space at an end.
            cols.append(trim_ws(key).alias(f"{p}_{suffix}"))
    return zones.select(*cols)


#: Sources that name zones, with their zone-name column.
NAME_SOURCES = [("zone_areas", "nombre"), ("charging_sites", "barrio"),
                ("vehicle_registry", "barrio"), ("air_stations", "nombre_barrio"),
                ("belt_weights", "nombre_barrio")]


def name_match_report(zones: DataFrame, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source: distinct raw spellings, how many match the zone list, unmatched and NULL rows."""
    zone_keys = zones.select(match_key("nombre").alias("_key")).distinct().withColumn("_hit", F.lit(True))
    parts = []
    for source, (df, col) in sources.items():
        spellings = df.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("n"))
        tagged = spellings.withColumn("_key", match_key("name")).join(zone_keys, "_key", "left")
        parts.append(tagged.agg(
            F.count("name").alias("n_spellings"),
            F.count_if(F.col("name").isNotNull() & F.col("_hit").isNotNull()).alias("n_matched"),
            F.coalesce(F.sum(F.when(F.col("name").isNotNull() & F.col("_hit").isNull(), F.col("n"))),
                       F.lit(0)).cast("long").alias("n_rows_unmatched"),
            F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("n"))), F.lit(0)).cast("long")
             .alias("n_rows_null"))
            .select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs (spark, folder)


def build_dim_geography(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Zone dimension, written as ``dim_geografia``."""
    return write_table(dim_geography(Tables(spark, folder).zone_areas), "dim_geografia", warehouse)


def build_dim_time(spark: SparkSession, folder: str | None = None, start: str = "2022-01-01",
                   end: str = "2027-01-01", warehouse: str | None = None) -> DataFrame:
    """Month calendar, written as ``dim_tiempo``."""
    return write_table(month_calendar(spark, start, end), "dim_tiempo", warehouse)


def zone_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Join keys of every zone under each name profile."""
    return name_keys(Tables(spark, folder).zones)


def zone_name_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw zone spellings of each source match the zone list."""
    t = Tables(spark, folder)
    return name_match_report(t.zones, {name: (getattr(t, name), col) for name, col in NAME_SOURCES})
