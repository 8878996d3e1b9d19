"""Readers for the original raw exports: delimited CSV files and report-sheet text grids.

The open-data portals publish semicolon-separated CSV files in UTF-8, often
with a byte-order mark, plus spreadsheets that arrive here as delimited text
grids (title block, header rows, data).  Bronze tables are read with declared
schemas: all-text where the source mixes formats (codes with leading zeros,
decimal commas), typed where the export is clean.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.columns import conform_headers, stack_snapshots
from .grids import read_grid_text


def _text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


#: Declared bronze schemas of the CSV exports.
BRONZE_SCHEMAS = {
    "zones": _text_schema("cod_bar", "coddis", "nombre", "nomdis"),
    "zone_areas": _text_schema("coddis", "nomdis", "cod_bar", "nombre", "cod_dis_tx", "num_bar", "area"),
    "belt_weights": T.StructType([
        T.StructField("cod_bar", T.IntegerType()), T.StructField("cod_dis", T.IntegerType()),
        T.StructField("nombre_barrio", T.StringType()), T.StructField("nombre_distrito", T.StringType()),
        T.StructField("cinturon", T.StringType()), T.StructField("peso_area", T.DoubleType())]),
    "air_daily": T.StructType(
        [T.StructField(n, T.StringType()) for n in ("provincia", "municipio")]
        + [T.StructField("estacion", T.LongType()), T.StructField("magnitud", T.IntegerType()),
           T.StructField("punto_muestreo", T.StringType()), T.StructField("ano", T.IntegerType()),
           T.StructField("mes", T.IntegerType())]
        + [T.StructField(f"d{d:02d}", T.DoubleType()) for d in range(1, 32)]
        + [T.StructField(f"v{d:02d}", T.StringType()) for d in range(1, 32)]
        + [T.StructField("loaded_at", T.TimestampType())]),
    "charging_sites": T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in ("id_punto", "operador", "distrito", "barrio", "cod_bar",
                                                      "ubicacion", "emplazamiento")]
        + [T.StructField("no_equipos", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n in ("caracteristicas_equipo", "horario")]),
    "air_stations": T.StructType(
        [T.StructField("estacion", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in ("situacion", "nombre_estacion", "lat", "lon", "cod_dis", "cod_bar",
                                                      "nombre_barrio", "nombre_distrito", "fecha_extraccion")]),
}

#: Field separator of each CSV export.
SEPARATORS = {"zones": ";", "zone_areas": ";", "belt_weights": ",", "air_daily": ";",
              "charging_sites": ";", "air_stations": ";"}


def child_paths(spark: SparkSession, folder: str) -> list[str]:
    """Files and folders directly under ``folder``, in order of name, on any storage Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(status.getPath()) for status in storage.listStatus(path))


def clean_header(name: str) -> str:
    """Header cell without byte-order-mark debris or surrounding spaces, lower case."""
    return name.replace("\ufeff", "").replace("\u00ef\u00bb\u00bf", "").strip().lower()


def scan_csv(spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` the columns take the declared names and types by position
    (values that do not parse become NULL); without it every column is text
    and header names are cleaned.  A leading byte-order mark is ignored.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", True).csv(path)
    df = reader.option("inferSchema", False).csv(path)
    return df.toDF(*[clean_header(c) for c in df.columns])


#: Registry columns and the types they take once stacked.
REGISTRY_TYPES = {"ejercicio": "int", "contador": "bigint"}


def read_registry_snapshots(spark: SparkSession, paths: list[str], sep: str = ";") -> DataFrame:
    """Yearly registry CSV exports stacked by column name.

    Headers drift between years (case, accents, a misspelt year column), so
    each file's header is conformed before stacking; repeated rows are kept.
    Codes and names stay text; the year and the count are typed.
    """
    frames = [conform_headers(scan_csv(spark, p, sep)) for p in paths]
    stacked = stack_snapshots(*frames)
    return stacked.select(*[F.col(c).try_cast(REGISTRY_TYPES[c]).alias(c) if c in REGISTRY_TYPES else F.col(c)
                            for c in stacked.columns])


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Bronze tables of an export folder.

    Expects ``<name>/`` CSV folders for the CSV exports, one folder per registry
    snapshot under ``vehicle_registry/`` and ``reports/<report name>/`` text
    grids; returns one DataFrame per table, with the snapshots stacked as
    ``vehicle_registry`` and the report grids as ``report_rows``.  Fails when an export
    is missing.
    """
    found = {os.path.basename(path): path for path in child_paths(spark, folder)}
    if missing := {*BRONZE_SCHEMAS, "vehicle_registry", "reports"} - set(found):
        raise FileNotFoundError(f"{folder} lacks the exports {sorted(missing)}")
    out = {name: scan_csv(spark, found[name], SEPARATORS[name], schema) for name, schema in BRONZE_SCHEMAS.items()}
    out["vehicle_registry"] = read_registry_snapshots(spark, child_paths(spark, found["vehicle_registry"]))
    grids = [read_grid_text(spark, path, report_name=os.path.basename(path))
             for path in child_paths(spark, found["reports"])]
    out["report_rows"] = reduce(DataFrame.unionByName, grids)
    return out


def bronze_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per bronze table: its name, rows and columns."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
