"""Charging-site jobs: the site dimension and fact, supply summaries and audits."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_int_code
from ..functions.power import array_peak, array_total, power_text_key, with_power_ratings
from ..functions.text import normalize_name
from ..operators.columns import trim_strings
from ..operators.groups import smallest_reachable
from ..operators.ids import dense_id
from ..operators.joins import join_many_to_one, orphans
from ..sources.sinks import stored, write_table
from ..sources.tables import Tables
from .common import SOURCE_CHARGERS

log = logging.getLogger("voltmap")

DIM_COLUMNS = ["id", "id_punto", "operador", "distrito", "barrio", "cod_dis", "num_barrio", "cod_bar",
               "ubicacion", "direccion_completa", "emplazamiento", "numero_equipos",
               "caracteristicas_equipo", "potencias_equipos_kw", "potencia_total_kw", "potencia_max_kw",
               "latitud", "longitud", "horario", "fuente"]


def site_name_key(c):
    """Zone and district names as compared across sources: trimmed, upper, accents folded."""
    return normalize_name(c, "upper_compat")


def dim_charging_points(sites: DataFrame, zones: DataFrame, aliases: dict | None = None,
                        warn_unmatched: bool = False) -> DataFrame:
    """One row per listing: zone resolved by normalised names, per-unit power parsed.

    Unmatched sites are kept with NULL codes.  ``aliases`` rewrites normalised
    zone names before matching.
    """
    s = trim_strings(sites)
    key_b = site_name_key("barrio")
    if aliases:
        amap = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        key_b = F.coalesce(F.try_element_at(amap, key_b), key_b)
    s = s.withColumn("_kb", key_b).withColumn("_kd", site_name_key("distrito"))
    z = zones.select(site_name_key("nombre").alias("_kb"), site_name_key("nomdis").alias("_kd"),
                     parse_int_code("cod_bar").alias("cod_bar"), parse_int_code("coddis").alias("cod_dis"))
    joined = join_many_to_one(s.withColumnRenamed("cod_bar", "num_barrio"), z, ["_kb", "_kd"], "left",
                              what="zone list keys")
    if warn_unmatched:
        report_unmatched(unmatched_pairs(joined))
    address = F.concat(F.col("ubicacion"), F.lit(", "), F.col("distrito"), F.lit(", Madrid, Spain"))
    out = (with_power_ratings(joined, "caracteristicas_equipo", "no_equipos", "potencias_equipos_kw")
           .withColumn("potencia_total_kw", array_total("potencias_equipos_kw"))
           .withColumn("potencia_max_kw", array_peak("potencias_equipos_kw"))
           .withColumn("direccion_completa", address)
           .withColumn("numero_equipos", F.col("no_equipos").cast("int"))
           .withColumn("latitud", F.lit(None).cast("double"))
           .withColumn("longitud", F.lit(None).cast("double"))
           .withColumn("fuente", F.lit(SOURCE_CHARGERS)))
    return out.select(*DIM_COLUMNS)


def unmatched_pairs(joined: DataFrame) -> DataFrame:
    """Distinct (barrio, distrito) spellings of sites that found no zone, with their site count."""
    return (joined.where(F.col("cod_bar").isNull()).groupBy("barrio", "distrito")
            .agg(F.count(F.lit(1)).alias("n_sites")))


def report_unmatched(pairs: DataFrame) -> None:
    """Log a warning for each (barrio, distrito) spelling that matches no zone; never fails.

    Rows reach the driver one partition at a time.
    """
    for row in pairs.toLocalIterator():
        log.warning("charging sites match no zone: barrio %r, distrito %r (%d sites)",
                    row["barrio"], row["distrito"], row["n_sites"])


def power_by_operator(dim: DataFrame) -> DataFrame:
    """Supply per operator spelling: listings, site codes, units, power, unparsed texts."""
    return dim.groupBy("operador").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("id_punto").alias("n_sites"),
        F.sum(F.coalesce("numero_equipos", F.lit(0))).cast("long").alias("n_units"),
        F.sum("potencia_total_kw").alias("potencia_total_kw"),
        F.max("potencia_max_kw").alias("potencia_max_kw"),
        F.count_if(F.size("potencias_equipos_kw") == 0).alias("n_unparsed"))


def unparsed_texts(dim: DataFrame) -> DataFrame:
    """Equipment texts yielding no power value, grouped by their cleaned form."""
    empty = dim.where(F.size("potencias_equipos_kw") == 0)
    return empty.groupBy(power_text_key("caracteristicas_equipo").alias("text_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce("numero_equipos", F.lit(0))).cast("long").alias("n_units"))


def relisted_sites(sites: DataFrame) -> DataFrame:
    """Site codes listed two or more times and how their listings differ."""
    place = F.struct(normalize_name("barrio", "upper").alias("b"),
                     normalize_name("distrito", "upper").alias("d"))
    agg = sites.groupBy("id_punto").agg(
        F.count(F.lit(1)).alias("n_listings"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct("caracteristicas_equipo").alias("n_texts"),
        F.count_distinct("no_equipos").alias("n_units_values"),
        F.count_distinct(place).alias("_places"))
    return agg.where(F.col("n_listings") >= 2).select(
        "id_punto", "n_listings", "first_id", "last_id", "n_texts", "n_units_values",
        (F.col("_places") == 1).alias("same_zone"))


def site_mapping_gaps(dim: DataFrame) -> DataFrame:
    """Unmatched sites grouped by raw (trimmed) spelling, with the normalised names."""
    return (dim.where(F.col("cod_bar").isNull()).groupBy("barrio", "distrito")
            .agg(F.count(F.lit(1)).alias("n_sites"))
            .select("barrio", "distrito", site_name_key("barrio").alias("barrio_norm"),
                    site_name_key("distrito").alias("distrito_norm"), "n_sites"))


def current_sites(dim: DataFrame) -> DataFrame:
    """One record per site code: each column's latest value over the site's listings.

    Gaps in the newest listing are filled from the latest older one.  Zone and district come
    from one listing, as do total and largest power.
    """
    def latest(*columns: str) -> Column:
        filled = [F.trim(c) != "" if dim.schema[c].dataType.typeName() == "string" else F.col(c).isNotNull()
                  for c in columns]
        value = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
        return F.max_by(value, F.when(reduce(Column.__or__, filled), F.col("id")))

    merged = dim.groupBy("id_punto").agg(
        F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n_listings"),
        latest("cod_dis", "cod_bar").alias("_zone"), latest("potencia_total_kw", "potencia_max_kw").alias("_power"),
        *[latest(c).alias(c) for c in ("operador", "ubicacion", "emplazamiento", "numero_equipos", "horario")])
    return merged.select("id_punto", "last_id", "n_listings", "operador", "_zone.*", "ubicacion", "emplazamiento",
                         "numero_equipos", "_power.*", "horario")


def zone_aliases(dim: DataFrame, zones: DataFrame) -> DataFrame:
    """The official zone closest in spelling to each site zone name that matches none.

    Distances are edit distances of the zone and district names.  Only distinct spellings are held
    against the zone list, and only the closest zones of each task are shuffled.
    """
    unknown = dim.where(F.col("cod_bar").isNull() & F.col("barrio").isNotNull()).groupBy(
        site_name_key("distrito").alias("distrito_norm"), site_name_key("barrio").alias("barrio_norm")).agg(
        F.count(F.lit(1)).alias("n_sites"))
    official = zones.select(parse_int_code("cod_bar").alias("cod_bar_sugerido"), site_name_key("nombre").alias("nombre_sugerido"),
                            site_name_key("nomdis").alias("_district"))
    distance = F.levenshtein("barrio_norm", "nombre_sugerido") + F.coalesce(
        F.levenshtein("distrito_norm", "_district"), F.lit(0))
    keys = ["distrito_norm", "barrio_norm", "n_sites"]
    by_distance = unknown.crossJoin(official).groupBy(*keys, distance.alias("distancia")).agg(
        F.min(F.struct("cod_bar_sugerido", "nombre_sugerido")).alias("zone"), F.count(F.lit(1)).cast("int").alias("n_empates"))
    closest = by_distance.groupBy(*keys).agg(F.min(F.struct("distancia", "zone", "n_empates")).alias("best"))
    return closest.select(*keys, "best.zone.*", "best.distancia", "best.n_empates")


def installations(dim: DataFrame) -> DataFrame:
    """Site codes that stand for one installation, named by its smallest site code.

    Listings with the same zone, operator and address belong together, as do those with the
    same code, through chains of any length.
    """
    place = ["cod_bar", *[F.nullif(site_name_key(c), F.lit("")).alias(c) for c in ("operador", "ubicacion")]]
    listed = dim.groupBy("id_punto").agg(F.count(F.lit(1)).alias("n_listings"))
    placed = dim.select("id_punto", *place).dropna().distinct()
    first = placed.groupBy("cod_bar", "operador", "ubicacion").agg(F.min("id_punto").alias("first"))
    links = placed.join(first, ["cod_bar", "operador", "ubicacion"]).where("id_punto <> first").select(
        F.col("id_punto").alias("a"), F.col("first").alias("b"))
    groups = smallest_reachable(links)
    named = listed.join(groups.toDF("id_punto", "_first"), "id_punto", "left").select(
        "id_punto", F.coalesce("_first", "id_punto").alias("id_instalacion"), "n_listings")
    sizes = named.groupBy("id_instalacion").agg(F.count(F.lit(1)).alias("n_codigos"))
    return named.join(sizes, "id_instalacion").select("id_punto", "id_instalacion", "n_listings", "n_codigos")


def fact_charging_points(dim: DataFrame) -> DataFrame:
    """Typed site fact, one row per listing, dense id in listing-id order."""
    fact = dim.select(
        "id", F.col("cod_bar").cast("long").alias("fk_cod_bar"), F.col("cod_dis").alias("fk_cod_dis"),
        "id_punto", "operador", "ubicacion", "direccion_completa", "emplazamiento", "numero_equipos",
        "potencia_total_kw", "potencia_max_kw", "latitud", "longitud")
    return dense_id(fact, ["id"], "id_fact_recarga").drop("id")


def zone_supply(dim: DataFrame) -> DataFrame:
    """Per zone code: listings, units and installed power of matched sites."""
    return dim.where(F.col("cod_bar").isNotNull()).groupBy("cod_bar").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.sum(F.coalesce("numero_equipos", F.lit(0))).cast("long").alias("n_units"),
        F.sum("potencia_total_kw").alias("potencia_total_kw"))


def charger_gap(zones: DataFrame, dim: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """EV stock against existing charging units per zone."""
    z = zones.select(parse_int_code("cod_bar").alias("cod_bar"))
    ev = dim_vehicles.groupBy(F.col("cod_barrio").alias("cod_bar")).agg(
        F.sum("vehiculos_eco_cero").alias("_eco_cero"), F.sum("vehiculos_electricos").alias("_elec"))
    j = z.join(ev, "cod_bar", "left").join(zone_supply(dim), "cod_bar", "left")
    elec = F.coalesce("_elec", F.lit(0)).cast("long")
    units = F.coalesce("n_units", F.lit(0)).cast("long")
    kw = F.coalesce("potencia_total_kw", F.lit(0.0))
    return j.select("cod_bar", F.coalesce("_eco_cero", F.lit(0)).cast("long").alias("vehiculos_eco_cero"),
                    elec.alias("vehiculos_electricos"), units.alias("n_units"),
                    kw.alias("potencia_total_kw"),
                    F.try_divide(elec.cast("double"), units).alias("ev_per_unit"),
                    F.try_divide(kw, elec).alias("kw_per_ev"))


def charger_density(geography: DataFrame, dim: DataFrame) -> DataFrame:
    """Listings and units per km² for every zone of the geography dimension."""
    j = geography.select("cod_bar", "area_km2").join(zone_supply(dim), "cod_bar", "left")
    n = F.coalesce("n_listings", F.lit(0)).cast("long")
    u = F.coalesce("n_units", F.lit(0)).cast("long")
    area = F.when(F.col("area_km2") != 0, F.col("area_km2"))
    return j.select("cod_bar", "area_km2", n.alias("n_listings"), u.alias("n_units"),
                    (n / area).alias("listings_per_km2"), (u / area).alias("units_per_km2"))


# ---------------------------------------------------------------- jobs (spark, folder)


def _dim(spark: SparkSession, folder: str, warn: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return dim_charging_points(t.charging_sites, t.zones, warn_unmatched=warn)


def build_dim_charging_points(spark: SparkSession, folder: str, aliases: dict | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Charging-site dimension, written as ``dim_puntos_recarga`` (power list kept as a list)."""
    t = Tables(spark, folder)
    dim = write_table(dim_charging_points(t.charging_sites, t.zones, aliases), "dim_puntos_recarga", warehouse)
    # Every unmatched spelling is kept in its own table; the log carries a sample.
    pairs = write_table(unmatched_pairs(dim), "dim_puntos_recarga_unmatched", warehouse)
    report_unmatched(pairs)
    return dim


def charger_power_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Charging supply per operator."""
    return power_by_operator(_dim(spark, folder))


def unparsed_power_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment descriptions that yield no power value."""
    return unparsed_texts(_dim(spark, folder))


def relisted_charging_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Site codes listed more than once."""
    return relisted_sites(Tables(spark, folder).charging_sites)


def check_site_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose names found no zone, by raw spelling."""
    return site_mapping_gaps(_dim(spark, folder))


def build_fact_charging_points(spark: SparkSession, folder: str,
                               warehouse: str | None = None) -> DataFrame:
    """Charging-site fact, written as ``fact_puntos_recarga``."""
    return write_table(fact_charging_points(_dim(spark, folder)), "fact_puntos_recarga", warehouse)


def find_orphan_zone_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zone codes of the site fact with no zone in the geography dimension, NULL included."""
    from .geography import dim_geography

    t = Tables(spark, folder)
    codes = _dim(spark, folder).select(F.col("cod_bar").cast("long").alias("fk_cod_bar"))
    return orphans(codes, "fk_cod_bar", dim_geography(t.zone_areas), "cod_bar").withColumnRenamed(
        "n", "n_sites")


def charger_gap_by_zone(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """EV stock against charging units per zone for one registry year."""
    from .vehicles import dim_vehicles

    t = Tables(spark, folder)
    return charger_gap(t.zones, _dim(spark, folder), dim_vehicles(t.vehicle_registry, year))


def chargers_per_km2(spark: SparkSession, folder: str) -> DataFrame:
    """Charging density per km² for every zone."""
    from .geography import dim_geography

    t = Tables(spark, folder)
    return charger_density(dim_geography(t.zone_areas), _dim(spark, folder))


def current_charging_sites(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per charging site, merged from its listings."""
    return current_sites(_dim(spark, folder))


def suggest_zone_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The closest official zone for every site zone name that matches none."""
    return zone_aliases(_dim(spark, folder), Tables(spark, folder).zones)


def resolve_charging_installations(spark: SparkSession, folder: str) -> DataFrame:
    """Site codes with the installation that they belong to."""
    return installations(stored(_dim(spark, folder), "sites"))
