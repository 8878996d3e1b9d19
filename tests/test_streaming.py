"""Streaming jobs on hand-built deliveries: a corrected month replaces the old values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from test_air import _reading_rows
from voltmap.streaming.air_stream import AirQualityStream
from voltmap.streaming.vehicle_stream import VehicleHistoryStream


def _deliver(df, folder, name):
    path = os.path.join(folder, "staging", name)
    df.coalesce(1).write.mode("overwrite").parquet(path)
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, f), os.path.join(folder, "incoming", f"{name}_{f}"))


def test_corrected_delivery_updates_month_across_restart(spark):
    base = tempfile.mkdtemp(prefix="voltmap-stream-")
    os.makedirs(os.path.join(base, "incoming"))
    stations = spark.createDataFrame([("S1", 1, 11, 1, "Zona", "Distrito")],
                                     "id_estacion_site string, estacion bigint, cod_bar int, cod_dis int, "
                                     "nombre_barrio string, nombre_distrito string")
    first = _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[10.0, 20.0],
                                       flags=["V", "V"], loaded_at=dt.datetime(2025, 2, 2))])
    stream = AirQualityStream(spark, os.path.join(base, "incoming"), first.schema, stations,
                              os.path.join(base, "state"), os.path.join(base, "ckpt"))
    _deliver(first, base, "d1")
    stream.start().awaitTermination()
    assert [r.no2_media_mes_barrio for r in stream.result().collect()] == [15.0]
    # A correction of the same month arrives months later, after a restart.
    late = _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=2025, mes=1, values=[30.0, 50.0, 40.0],
                                      flags=["V", "V", "V"], loaded_at=dt.datetime(2025, 6, 1))])
    _deliver(late, base, "d2")
    stream.start().awaitTermination()
    rows = stream.result().collect()
    assert [(r.no2_media_mes_barrio, r.dias_validos_total) for r in rows] == [(40.0, 3)]


def test_batch_stopped_midway_loses_nothing(spark):
    base = tempfile.mkdtemp(prefix="voltmap-replay-")
    stations = spark.createDataFrame([("S1", 1, 11, 1, "Zona", "Distrito")],
                                     "id_estacion_site string, estacion bigint, cod_bar int, cod_dis int, "
                                     "nombre_barrio string, nombre_distrito string")
    month = lambda m, value: _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=2025, mes=m, values=[value],
                                                        flags=["V"], loaded_at=dt.datetime(2025, m + 1, 2))])
    stream = AirQualityStream(spark, base, month(1, 1.0).schema, stations, os.path.join(base, "state"), base)
    stream.process_batch(month(1, 10.0), 0)
    write = stream._write

    def fail_late(df, table, epoch_id):
        if table == "zone_month":
            raise OSError("stopped for the test")
        return write(df, table, epoch_id)

    stream._write = fail_late
    with pytest.raises(OSError):
        stream.process_batch(month(2, 20.0), 1)
    stream._write = write
    for _ in range(2):  # a batch can also be replayed after it was committed
        stream.process_batch(month(2, 20.0), 1)
    assert sorted((r.mes, r.no2_media_mes_barrio) for r in stream.result().collect()) == [(1, 10.0), (2, 20.0)]


def test_only_readings_of_the_table_are_stored(spark):
    base = tempfile.mkdtemp(prefix="voltmap-years-")
    stations = spark.createDataFrame([("S1", 1, 11, 1, "Zona", "Distrito")],
                                     "id_estacion_site string, estacion bigint, cod_bar int, cod_dis int, "
                                     "nombre_barrio string, nombre_distrito string")
    rows = _reading_rows(spark, [dict(estacion=1, punto="S1_8_6", ano=year, mes=1, values=[10.0], flags=["V"],
                                      loaded_at=dt.datetime(year, 2, 2)) for year in (2024, 2025)])
    other = rows.withColumn("magnitud", F.lit(9)).select(*rows.columns)
    stream = AirQualityStream(spark, base, rows.schema, stations, os.path.join(base, "state"), base)
    stream.process_batch(other, 0)
    assert stream.result().count() == 0
    stream.process_batch(rows.unionByName(other), 1)
    assert [(r.ano, r.no2_media_mes_barrio) for r in stream.result().collect()] == [(2025, 10.0)]
    stored = spark.read.parquet(stream._commits()[-1]["current"])
    assert [(r.ano, r.magnitud) for r in stored.collect()] == [(2025, 8)]


def test_vehicle_stream_counts_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="voltmap-vstream-")
    os.makedirs(os.path.join(base, "incoming"))
    schema = ("ejercicio int, cod_distrito string, distrito string, cod_barrio string, barrio string, "
              "tipo_vehiculo string, clasificacion_ambiental string, tipo_carburante string, "
              "anio_matriculacion string, contador bigint, fichero string")
    row = (2025, "1", "Centro", "11", "Sol", "TURISMO", "ECO", "ELÉCTRICO", "2016", 4, "f")
    batch = spark.createDataFrame([row, row], schema)
    stream = VehicleHistoryStream(spark, os.path.join(base, "incoming"), batch.schema,
                                  os.path.join(base, "table"), os.path.join(base, "ckpt"))
    _deliver(batch, base, "d1")
    stream.start().awaitTermination()
    _deliver(spark.createDataFrame([row], schema), base, "d2")
    stream.start().awaitTermination()
    stream.start().awaitTermination()
    r = stream.result().where(F.col("cod_barrio") == 11).first()
    assert (r.total_vehiculos, r.vehiculos_eco, r.vehiculos_electricos) == (12, 12, 12)
