"""Access to the raw input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The raw inputs the jobs read.
RAW_TABLES = (
    "zones", "zone_areas", "belt_weights", "report_rows",
    "vehicle_registry", "charging_sites", "air_stations", "air_daily",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``name.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazily opened raw tables of one input folder, read at most once per run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
