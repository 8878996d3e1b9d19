"""Audits over the published tables: keys, references, coverage and extent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import trim_ws
from ..operators.quality import foreign_key_violations, key_violations, non_null_counts

#: Declared key of each published table.
PRIMARY_KEYS = {
    "dim_geografia": "cod_bar", "dim_tiempo": "id_tiempo", "fact_indicadores_zonales": "id_fact",
    "fact_puntos_recarga": "id_fact_recarga", "fact_demografia": "id_fact_dem",
    "fact_vehiculos_historico": "id_fact_veh_hist", "fact_calidad_aire": "id_fact_aire",
    "fact_trafico": "id_fact_trafico", "fact_scoring": "id_fact", "dim_puntos_recarga": "id_punto",
}

#: Fact-to-dimension references: (fact, column, dimension, dimension column).
FOREIGN_KEYS = [
    ("fact_indicadores_zonales", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_puntos_recarga", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_demografia", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_vehiculos_historico", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_calidad_aire", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_trafico", "fk_cod_bar", "dim_geografia", "cod_bar"),
    ("fact_indicadores_zonales", "fk_id_tiempo", "dim_tiempo", "id_tiempo"),
    ("fact_calidad_aire", "fk_id_tiempo", "dim_tiempo", "id_tiempo"),
    ("fact_trafico", "fk_id_tiempo", "dim_tiempo", "id_tiempo"),
]


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is NULL or held by two or more rows."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        bad = key_violations(tables[name], [key])
        parts.append(bad.select(F.lit(name).alias("table_name"),
                                F.col(key).cast("string").alias("key_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact, column, orphan value): non-NULL references without a parent."""
    parts = []
    for fact, col, dim, dim_col in FOREIGN_KEYS:
        bad = foreign_key_violations(tables[fact], col, tables[dim], dim_col)
        parts.append(bad.select(F.lit(fact).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).cast("long").alias("orphan_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def indicator_coverage(fact: DataFrame) -> DataFrame:
    """Rows of the wide fact and how many carry each indicator."""
    return non_null_counts(fact, {
        "con_electricos": "vehiculos_electricos", "con_eco": "vehiculos_eco", "con_cero": "vehiculos_cero",
        "con_alquiler": "pct_alquiler_principal", "con_renta": "renta_media_hogar",
        "con_trafico": "trafico_medio_laborable", "con_no2": "no2_media_mes_barrio",
        "con_recarga": "num_puntos_recarga", "con_envejecimiento": "indice_envejecimiento",
        "con_juventud": "indice_juventud"})


def coverage_by_month(fact: DataFrame) -> DataFrame:
    """Per month: zones present and zones with NO2, traffic, vehicle and income data."""
    return fact.groupBy("fk_id_tiempo", "anio", "mes").agg(
        F.count_distinct("fk_cod_bar").alias("barrios_con_dato"),
        F.count("no2_media_mes_barrio").alias("barrios_con_no2"),
        F.count("trafico_medio_laborable").alias("barrios_con_trafico"),
        F.count("vehiculos_electricos").alias("barrios_con_vehiculos"),
        F.count("renta_media_hogar").alias("barrios_con_renta"))


#: Layers of a load, from raw tables to the wide fact.
LAYERS = ("bronze", "silver", "gold")


def layer_totals(totals: dict[str, list[DataFrame]]) -> DataFrame:
    """What each layer of a load loses against the one before it.

    ``totals`` holds one row with one number for each layer of every measure; missing numbers count as 0.
    """
    parts = []
    for measure, layers in totals.items():
        row = reduce(DataFrame.crossJoin, [
            df.select(F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias(layer)) for layer, df in zip(LAYERS, layers)])
        before = [F.lit(None).cast("long"), *map(F.col, LAYERS[:-1])]
        lost = [F.struct(F.lit(measure).alias("medida"), F.lit(layer).alias("capa"), F.col(layer).alias("total"),
                         (b - F.col(layer)).alias("perdida"),
                         F.try_divide((b - F.col(layer)).cast("double"), b).alias("pct_perdida"))
                for layer, b in zip(LAYERS, before)]
        parts.append(row.select(F.inline(F.array(*lost))))
    return reduce(DataFrame.unionAll, parts)


#: Plain numbers as text: a sign, digits, and decimals after a point or a comma.
_PLAIN_NUMBER = "^[+-]?[0-9]+([.,][0-9]+)?$"


def _column_profile(field: T.StructField) -> Column:
    """One column's counts as a struct of aggregates."""
    c, kind = F.col(field.name), field.dataType
    nothing = F.lit(0).cast("long")
    empty = numbers = nothing
    value = F.lit(None).cast("double")
    if text := isinstance(kind, T.StringType):
        trimmed = trim_ws(c)
        value = F.when(trimmed.rlike(_PLAIN_NUMBER), F.replace(trimmed, F.lit(","), F.lit(".")).try_cast("double"))
        empty, numbers = F.count_if(trimmed == ""), F.count(value)
    elif isinstance(kind, T.NumericType):
        value, numbers = c.cast("double"), F.count(c)
    # Sketches are exact for few values and within about 1% for many.  They take text, but skip empty text.
    as_text = F.to_json(c) if isinstance(kind, T.ArrayType) else c.cast("string")
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), as_text), 14))
    whole = (numbers > 0) & (numbers + empty == F.count(c)) if text else F.lit(None).cast("boolean")
    return F.struct(F.lit(field.name).alias("columna"), F.count(F.lit(1)).alias("n_filas"), F.count_if(c.isNull()).alias("n_nulos"),
                    empty.alias("n_vacios"), F.coalesce(distinct, nothing).alias("n_distintos"), numbers.alias("n_numeros"),
                    F.min(value).alias("minimo"), F.max(value).alias("maximo"), whole.alias("convertible"))


def profile_columns(tables: dict[str, DataFrame], at_once: int = 8) -> DataFrame:
    """Rows, gaps, distinct values and numbers of every column, and whether a text column is numeric throughout.

    A few columns are profiled at once, so each is read once and the plans stay small.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        for group in (fields[i:i + at_once] for i in range(0, len(fields), at_once)):
            found = df.agg(*[_column_profile(field).alias(f"c{i}") for i, field in enumerate(group)])
            parts.append(found.select(F.lit(name).alias("tabla"), F.inline(F.array(*[f"c{i}" for i in range(len(group))]))))
    return reduce(DataFrame.unionAll, parts)


def table_extent(fact: DataFrame) -> DataFrame:
    """Rows, first and last month and number of zones of the wide fact."""
    return fact.agg(F.count(F.lit(1)).alias("total_filas"), F.min("fk_id_tiempo").alias("primer_mes"),
                    F.max("fk_id_tiempo").alias("ultimo_mes"),
                    F.count_distinct("fk_cod_bar").alias("total_barrios"))
