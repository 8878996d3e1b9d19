"""Zone-by-month NO2 kept current while reading deliveries arrive.

Deliveries are files of wide reading rows landing in a folder.  Each
micro-batch (``foreachBatch``) does three things:

1. merges the new rows with the stored *current readings* of the months they touch: the
   latest delivery per reading key is an associative choice, so ``current(stored ∪ new)``
   equals the current readings of everything seen;
2. recomputes the zone-month NO2 means of just those months;
3. records both results as a new version in one short commit row.

Every batch writes to new folders and reads only what earlier batches committed.  A batch
that is stopped midway, or replayed after a restart, therefore finds the state it started
from, and neither loses nor double-counts a delivery.  No arrival is dropped for lateness:
a late or corrected delivery simply touches its month again.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.readings import current_readings
from ..plans.air import NO2, air_quality_monthly

MONTH = ["ano", "mes"]
_COMMIT = "epoch long, months array<string>, current string, zone_month string"


class AirQualityStream:
    """Incremental zone-month NO2 table fed by delivery files.

    ``stations``: active stations (as built by the station job), static.
    ``state_dir``: folder holding ``current`` (latest NO2 readings of the months each batch
    touched), ``zone_month`` (the maintained result, a version a batch) and ``commits``.
    """

    def __init__(self, spark: SparkSession, source_dir: str, schema: T.StructType, stations: DataFrame,
                 state_dir: str, checkpoint_location: str, years=(2025, 2026), files_per_batch: int = 1):
        self.spark = spark
        self.source_dir = source_dir
        self.schema = schema
        self.stations = stations
        self.state_dir = state_dir
        self.checkpoint_location = checkpoint_location
        self.years = tuple(years)
        self.files_per_batch = files_per_batch
        self.commits_path = os.path.join(state_dir, "commits")

    def _commits(self, before: int | None = None) -> list:
        """Committed versions in order, of a replayed batch the later one; one short row a batch."""
        try:
            rows = self.spark.read.schema(_COMMIT).json(self.commits_path).collect()
        except AnalysisException:  # nothing was committed yet
            return []
        by_epoch = {r["epoch"]: r for r in sorted(rows, key=lambda r: r["current"])}
        return [by_epoch[e] for e in sorted(by_epoch) if before is None or e < before]

    def _write(self, df: DataFrame, table: str, epoch_id: int) -> str:
        path = os.path.join(self.state_dir, table, f"{epoch_id:012d}-{time.time_ns():020d}")
        df.write.parquet(path)
        return path

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Merge one micro-batch of delivery rows and refresh the months it touches.

        Only readings that the zone-month table is made of are merged and stored: NO2 in its years.
        """
        month = F.concat_ws("-", *MONTH)
        batch = batch.where((F.col("magnitud") == NO2) & F.col("ano").isin(list(self.years)))
        months = [r[0] for r in batch.select(month).distinct().collect()]
        commits = self._commits(before=epoch_id)
        if commits and not months:
            return
        holder = {m: commit["current"] for commit in commits for m in commit["months"]}
        merged = batch.select(*self.schema.names)
        for path in sorted({holder[m] for m in months if m in holder}):
            wanted = [m for m in months if holder.get(m) == path]
            stored = self.spark.read.schema(self.schema).parquet(path)
            merged = merged.unionByName(stored.where(month.isin(wanted)))
        current = self._write(current_readings(merged), "current", epoch_id)
        fresh = self.spark.read.schema(self.schema).parquet(current)

        zones = air_quality_monthly(fresh, self.stations, years=self.years).drop("fecha_pipeline")
        if commits:
            kept = self.spark.read.parquet(commits[-1]["zone_month"]).where(~month.isin(months))
            zones = kept.unionByName(zones)
        zone_month = self._write(zones, "zone_month", epoch_id)
        commit = self.spark.createDataFrame([(epoch_id, months, current, zone_month)], _COMMIT)
        commit.coalesce(1).write.mode("append").json(self.commits_path)

    def start(self, available_now: bool = True):
        """Start the stream; with ``available_now`` it stops once every file is processed."""
        source = (self.spark.readStream.schema(self.schema)
                  .option("maxFilesPerTrigger", self.files_per_batch).parquet(self.source_dir))
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_location))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def result(self) -> DataFrame:
        """The maintained zone-month table."""
        return self.spark.read.parquet(self._commits()[-1]["zone_month"])
