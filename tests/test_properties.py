"""Properties: partitioning does not change results; apportioning keeps totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltmap.plans import air, vehicles


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 13])
def test_registry_summary_ignores_partitioning(spark, sf001, parts):
    reg = spark.read.parquet(f"{sf001}/vehicle_registry.parquet")
    base = vehicles.dim_vehicle_history(reg)
    assert _same(base, vehicles.dim_vehicle_history(reg.repartition(parts)))


@pytest.mark.parametrize("parts", [1, 11])
def test_station_months_ignore_partitioning(spark, sf001, parts):
    readings = spark.read.parquet(f"{sf001}/air_daily.parquet")
    base = air.station_months(readings).withColumn("no2_media_mes", F.round("no2_media_mes", 9))
    other = air.station_months(readings.repartition(parts)).withColumn("no2_media_mes", F.round("no2_media_mes", 9))
    assert _same(base, other)
