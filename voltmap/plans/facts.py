"""The wide zone-by-month fact: every zone × every month, sources attached by key.

Per-zone inputs are pre-aggregated to one row per key *before* joining, so
no join fans out, and the spine is the zone dimension crossed with a calendar
slice whose size is fixed by the chosen months (a bounded broadcast).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ids import dense_id
from ..operators.joins import bounded_broadcast
from ..operators.quality import enforce_empty

FACT_COLUMNS = [
    "id_fact", "fk_cod_bar", "fk_cod_dis", "fk_id_tiempo", "nombre_barrio", "nombre_distrito", "anio", "mes",
    "no2_media_mes_barrio", "no2_media_mes_barrio_weighted", "dias_validos_no2", "n_estaciones_no2",
    "trafico_medio_laborable", "n_cinturones", "viv_total", "viv_principal", "viv_alquiler", "viv_propiedad",
    "pct_alquiler_principal", "pct_propiedad_principal", "renta_media_hogar", "indice_envejecimiento",
    "indice_juventud", "indice_dependencia", "total_vehiculos", "vehiculos_eco", "vehiculos_cero",
    "vehiculos_electricos", "pct_eco", "pct_cero", "pct_electricos", "num_puntos_recarga",
    "total_equipos_recarga", "potencia_total_kw", "potencia_max_kw", "scoring_final_prioridad"]


def dense_spine(geography: DataFrame, calendar: DataFrame, first: int, last: int) -> DataFrame:
    """Every zone × every calendar month with ``first <= id_tiempo <= last``."""
    months = calendar.where(F.col("id_tiempo").between(first, last)).select("id_tiempo", "anio", "mes")
    zones = geography.select(F.col("cod_bar").cast("long").alias("fk_cod_bar"),
                             F.col("cod_dis").alias("fk_cod_dis"), "nombre_barrio", "nombre_distrito")
    return zones.crossJoin(bounded_broadcast(months)).withColumnRenamed("id_tiempo", "fk_id_tiempo")


def single_row_per_zone_month(inputs: dict[str, DataFrame]) -> None:
    """Fail when a monthly input holds two rows for one zone and month."""
    keys = reduce(DataFrame.unionAll, [df.select(F.lit(name).alias("input"), "cod_bar", "id_tiempo")
                                       for name, df in inputs.items()])
    dup = keys.groupBy("input", "cod_bar", "id_tiempo").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    enforce_empty(dup, "more than one row per zone and month")


def fact_zone_indicators(geography: DataFrame, calendar: DataFrame, no2: DataFrame, traffic: DataFrame,
                         housing: DataFrame, demographics: DataFrame, vehicles: DataFrame,
                         chargers: DataFrame, first: int = 202501, last: int = 202512) -> DataFrame:
    """Wide fact for months ``first``..``last`` with dense ids; no match leaves NULL."""
    wide = wide_rows(geography, calendar, no2, traffic, housing, demographics, vehicles, chargers, first, last)
    return dense_id(wide, ["fk_cod_bar", "fk_id_tiempo"], "id_fact").select(*FACT_COLUMNS)


def wide_rows(geography: DataFrame, calendar: DataFrame, no2: DataFrame, traffic: DataFrame, housing: DataFrame,
              demographics: DataFrame, vehicles: DataFrame, chargers: DataFrame, first: int = 202501,
              last: int = 202512) -> DataFrame:
    """The wide fact before its rows are numbered, which is all that counts over it need."""
    single_row_per_zone_month({"NO2 silver": no2, "traffic silver": traffic})
    spine = dense_spine(geography, calendar, first, last)
    air = no2.select(F.col("cod_bar").cast("long").alias("fk_cod_bar"),
                     F.col("id_tiempo").alias("fk_id_tiempo"), "no2_media_mes_barrio",
                     "no2_media_mes_barrio_weighted", F.col("dias_validos_total").alias("dias_validos_no2"),
                     F.col("n_estaciones").alias("n_estaciones_no2"))
    traf = traffic.select(F.col("cod_bar").cast("long").alias("fk_cod_bar"),
                          F.col("id_tiempo").alias("fk_id_tiempo"), "trafico_medio_laborable", "n_cinturones")
    house = housing.select(F.col("cod_bar").cast("long").alias("fk_cod_bar"), "viv_total", "viv_principal",
                           "viv_alquiler", "viv_propiedad", "pct_alquiler_principal", "pct_propiedad_principal")
    demo = demographics.groupBy(F.col("cod_barrio").cast("long").alias("fk_cod_bar")).agg(
        F.avg("media").alias("renta_media_hogar"),
        F.avg("indice_de_envejecimiento").alias("indice_envejecimiento"),
        F.avg("indice_de_juventud").alias("indice_juventud"),
        F.avg("indice_de_dependencia").alias("indice_dependencia"))
    veh = vehicles.where(F.col("cod_barrio") != 0).groupBy(
        F.col("cod_barrio").cast("long").alias("fk_cod_bar")).agg(
        F.sum("total_vehiculos").cast("long").alias("total_vehiculos"),
        F.sum("vehiculos_eco").cast("long").alias("vehiculos_eco"),
        F.sum("vehiculos_cero").cast("long").alias("vehiculos_cero"),
        F.sum("vehiculos_electricos").cast("long").alias("vehiculos_electricos"),
        F.avg("pct_eco").alias("pct_eco"), F.avg("pct_cero").alias("pct_cero"),
        F.avg("pct_electricos").alias("pct_electricos"))
    chg = chargers.where(F.col("cod_bar").isNotNull()).groupBy(
        F.col("cod_bar").cast("long").alias("fk_cod_bar")).agg(
        F.count(F.lit(1)).alias("num_puntos_recarga"),
        F.sum("numero_equipos").cast("long").alias("total_equipos_recarga"),
        F.sum("potencia_total_kw").alias("potencia_total_kw"),
        F.max("potencia_max_kw").alias("potencia_max_kw"))
    return (spine.join(air, ["fk_cod_bar", "fk_id_tiempo"], "left")
            .join(traf, ["fk_cod_bar", "fk_id_tiempo"], "left")
            .join(house, "fk_cod_bar", "left")
            .join(demo, "fk_cod_bar", "left")
            .join(veh, "fk_cod_bar", "left")
            .join(chg, "fk_cod_bar", "left")
            .withColumn("scoring_final_prioridad", F.lit(None).cast("double")))
