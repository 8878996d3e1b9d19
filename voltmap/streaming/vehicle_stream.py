"""Zone-by-year vehicle totals kept current while registry rows arrive.

A streaming aggregation: rows are cleaned and filtered exactly as in the batch
history job, then summed per (zone, names, year) in Spark's state store.
The checkpoint folder records both the files already read and the running
sums, so a restart resumes without loss or double counting.  Each trigger
replaces the stored table with the complete, current totals; shares are
derived from the sums at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.vehicles import (ZONE_KEYS, count_col, flagged_sum, is_cero, is_eco, is_electric,
                              kept_rows, share)


def running_totals(rows: DataFrame) -> DataFrame:
    """Streaming-safe sums per zone and year over cleaned registry rows."""
    return kept_rows(rows).groupBy(*ZONE_KEYS).agg(
        F.sum(count_col()).cast("long").alias("total_vehiculos"),
        flagged_sum(is_eco(), "vehiculos_eco"),
        flagged_sum(is_cero(), "vehiculos_cero"),
        flagged_sum(is_eco() | is_cero(), "vehiculos_eco_cero"),
        flagged_sum(is_electric(), "vehiculos_electricos"))


def with_shares(totals: DataFrame) -> DataFrame:
    return totals.select(*ZONE_KEYS, "total_vehiculos", "vehiculos_eco", "vehiculos_cero",
                         "vehiculos_eco_cero", "vehiculos_electricos",
                         share("vehiculos_eco").alias("pct_eco"), share("vehiculos_cero").alias("pct_cero"),
                         share("vehiculos_electricos").alias("pct_electricos"))


class VehicleHistoryStream:
    """Incremental zone-year vehicle history fed by registry files."""

    def __init__(self, spark: SparkSession, source_dir: str, schema: T.StructType, table_path: str,
                 checkpoint_location: str, files_per_batch: int = 1):
        self.spark = spark
        self.source_dir = source_dir
        self.schema = schema
        self.table_path = table_path
        self.checkpoint_location = checkpoint_location
        self.files_per_batch = files_per_batch

    def _write(self, totals: DataFrame, epoch_id: int) -> None:
        with_shares(totals).write.mode("overwrite").parquet(self.table_path)

    def start(self, available_now: bool = True):
        source = (self.spark.readStream.schema(self.schema)
                  .option("maxFilesPerTrigger", self.files_per_batch).parquet(self.source_dir))
        writer = (running_totals(source).writeStream.outputMode("complete")
                  .foreachBatch(self._write).option("checkpointLocation", self.checkpoint_location))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)
