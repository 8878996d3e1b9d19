"""Sinks for published tables: Parquet tables, CSV exports, clustered marts, views, JDBC.

Every write goes to a new folder, so frames that were read from an earlier build stay
readable, and a failed job leaves the last complete build in place.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path, warehouse_dir


def new_build(spark, name: str, warehouse: str | None = None) -> str:
    """A new folder for one build of ``name``; folders of later builds sort after it."""
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return os.path.join(warehouse or warehouse_dir(spark), name, build)


def write_table(df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Store a new build of table ``name`` and return it read back.

    Reading back cuts the lineage: later stages start from the stored files.
    """
    path = new_build(df.sparkSession, name, warehouse)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to new scratch space and read back, for results that several branches use."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_build(spark, name: str, warehouse: str | None = None) -> str:
    """Folder of the last complete build of ``name``: writers mark completion with ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(os.path.join(warehouse or warehouse_dir(spark), name, "*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        raise FileNotFoundError(f"table {name} has no complete build")
    return max(str(status.getPath().getParent()) for status in found)


def read_published(spark, name: str, warehouse: str | None = None) -> DataFrame:
    """The last complete build of table ``name``."""
    return spark.read.parquet(latest_build(spark, name, warehouse))


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as a new CSV folder with a header row."""
    df.write.option("header", True).csv(path)


def export_csv(df: DataFrame, name: str, warehouse: str | None = None) -> str:
    """Export ``df`` as a new build of ``name`` under the warehouse's ``csv`` folder; returns its path."""
    path = new_build(df.sparkSession, os.path.join("csv", name), warehouse)
    write_csv(df, path)
    return path


def write_clustered(df: DataFrame, path: str, period: str, keys: list[str]) -> None:
    """Write ``df`` partitioned by ``period``, rows sorted by ``keys`` within each file.

    Rows of one period are range-partitioned over several files instead of one
    task per period, so a large year still spreads over many writers; within a
    file rows are sorted by ``keys`` for fast lookup by zone.  ``path`` must
    not exist yet.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    (df.repartitionByRange(n, F.col(period), *[F.col(k) for k in keys])
       .sortWithinPartitions(period, *keys)
       .write.partitionBy(period).parquet(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view ``name`` over ``df``."""
    df.createOrReplaceTempView(name)
    return df


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Prepare a frame for a relational target: NaN to NULL, arrays to JSON text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict | None = None) -> int:
    """Replace ``table`` over JDBC in batches and return the rows read back.

    The frame is written with ``truncate`` off, so the target table is
    dropped and recreated, then counted through the same connection settings.
    """
    props = dict(properties or {})
    ready = jdbc_ready(df)
    (ready.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).options(**props).save())
    spark = df.sparkSession
    return (spark.read.format("jdbc").option("url", url)
            .option("dbtable", table).options(**props).load().count())
