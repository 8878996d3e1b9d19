"""Spark session settings and the shared folders jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs rely on: timestamps are UTC, and adaptive query
#: execution re-plans joins (broadcast only when the measured side is under
#: spark.sql.autoBroadcastJoinThreshold), coalesces small shuffle partitions and
#: splits skewed ones at run time.  Parsing uses try_* functions, so the jobs
#: behave the same with ANSI mode on or off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "voltmap.warehouse.dir"


def build_session(app_name: str = "voltmap", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; jobs never invent a
    machine-local folder there.  In local mode, when the setting is absent, a
    fresh folder is created once per session so single-machine runs work.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="voltmap-ckpt-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def warehouse_dir(spark: SparkSession) -> str:
    """Folder where published tables are written.

    ``voltmap.warehouse.dir`` wins; otherwise a ``warehouse`` folder inside the
    shared checkpoint folder is used.
    """
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if not value:
        value = os.path.join(checkpoint_dir(spark), "warehouse")
        spark.conf.set(WAREHOUSE_CONF, value)
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "scratch", f"{label}-{uuid.uuid4().hex[:12]}")
