"""Column-level operators shared by the jobs: defaults, lineage stamps, header conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import parse_decimal_comma, parse_plain_double
from ..functions.text import conform_column_name, trim_ws

#: Header spellings of registry snapshots that differ from the current one.
REGISTRY_HEADER_ALIASES = {"ejericio": "ejercicio", "ano_matriculacion": "anio_matriculacion"}


def ensure_columns(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each column of ``defaults`` only when ``df`` lacks it.

    A default is ``(value, type)``: ``value`` None gives a typed NULL column.
    """
    out = df
    for name, (value, dtype) in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    return out


def stamp_lineage(df: DataFrame, run_date: str | None = None, **tags: str) -> DataFrame:
    """Add constant lineage columns (source, level, method, ...) and a ``fecha_pipeline`` date."""
    out = df
    for name, value in tags.items():
        out = out.withColumn(name, F.lit(value))
    if run_date is not None:
        out = out.withColumn("fecha_pipeline", F.lit(run_date).cast("date"))
    return out


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn text columns into numbers, each only if all of its values are numbers or empty.

    One pass over the data decides for all columns.  A decimal comma is read like a point.
    """
    numbers = {c: F.coalesce(parse_plain_double(c), parse_decimal_comma(c)) for c in columns}
    junk = df.agg(F.lit(0), *[F.count_if((trim_ws(c) != "") & value.isNull()).alias(c) for c, value in numbers.items()]).first()
    return df.withColumns({c: value for c, value in numbers.items() if junk[c] == 0})


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from every string cell."""
    return df.select(*[trim_ws(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def snapshot_header(name: str, aliases: dict | None = None) -> str:
    """A registry snapshot header as a column name, or the current name where it has changed."""
    key = conform_column_name(name)
    return (REGISTRY_HEADER_ALIASES if aliases is None else aliases).get(key, key)


def conform_headers(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename every column with :func:`snapshot_header` (metadata only; no Spark job)."""
    return df.toDF(*[snapshot_header(c, aliases) for c in df.columns])


def stack_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Stack yearly snapshots by column name; absent columns are NULL, repeats kept."""
    out = snapshots[0]
    for nxt in snapshots[1:]:
        out = out.unionByName(nxt, allowMissingColumns=True)
    return out
