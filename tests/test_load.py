"""Load run: wide fact shape, audits, clustered marts and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voltmap.operators.ids import dense_id
from voltmap.plans import audits, load
from voltmap.plans.load import LoadRun


@pytest.fixture(scope="module")
def run(spark, sf001):
    return LoadRun(spark, sf001, run_date="2025-06-01",
                   warehouse=tempfile.mkdtemp(prefix="voltmap-wh-"))


def test_fact_is_dense_spine(run):
    fact = run.fact()
    zones = run.geography().count()
    assert fact.count() == zones * 12
    stats = fact.agg(F.min("id_fact"), F.max("id_fact"), F.count_distinct("id_fact"),
                     F.count_distinct("fk_cod_bar", "fk_id_tiempo")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3] == zones * 12
    assert fact.where(F.col("scoring_final_prioridad").isNotNull()).count() == 0


def test_fact_vehicle_sums_match_dimension(run):
    fact = run.fact().where(F.col("mes") == 1).agg(F.sum("total_vehiculos")).first()[0]
    dims = (run.vehicles().where(F.col("cod_barrio") != 0)
            .join(run.geography().select(F.col("cod_bar").alias("cod_barrio")), "cod_barrio", "left_semi")
            .agg(F.sum("total_vehiculos")).first()[0])
    assert fact == dims


def test_fact_chargers_match_dimension(run):
    fact = run.fact().where(F.col("mes") == 1).agg(F.sum("num_puntos_recarga")).first()[0]
    dim = (run.chargers().join(run.geography().select("cod_bar"), "cod_bar", "left_semi").count())
    assert fact == dim


def test_scores_within_range(run):
    bad = run.fact_scores().where((F.col("scoring_final_prioridad") < 0) | (F.col("scoring_final_prioridad") > 100)
                                  | (F.col("scoring_con_no2") < 0) | (F.col("scoring_con_no2") > 100))
    assert bad.count() == 0


def test_audits_on_published_tables(run):
    tables = run.published()
    pk = audits.primary_key_report(tables)
    assert {r.table_name for r in pk.select("table_name").distinct().collect()} <= {"dim_puntos_recarga"}
    assert audits.foreign_key_report(tables).count() == 0
    extent = audits.table_extent(tables["fact_indicadores_zonales"]).first()
    assert (extent.primer_mes, extent.ultimo_mes) == (202501, 202512)


def test_foreign_key_audit_finds_planted_orphans(spark, run):
    tables = dict(run.published())
    fact = tables["fact_trafico"]
    planted = fact.limit(2).withColumn("fk_cod_bar", F.lit(999).cast("long")).withColumn(
        "fk_id_tiempo", F.lit(209901))
    tables["fact_trafico"] = fact.unionByName(planted)
    rows = {(r.column_name, r.orphan_value, r.n_rows) for r in audits.foreign_key_report(tables).collect()}
    assert rows == {("fk_cod_bar", 999, 2), ("fk_id_tiempo", 209901, 2)}


def test_clustered_marts_round_trip(spark, sf001):
    path = tempfile.mkdtemp(prefix="voltmap-marts-")
    counts = load.write_clustered_marts(spark, sf001, path)
    got = {(r.table_name, r.anio): r.row_count for r in counts.collect()}
    run = LoadRun(spark, sf001)
    for name, df in (("fact_vehiculos_historico", run.fact_vehicle_history()),
                     ("fact_indicadores_zonales", run.fact())):
        back = spark.read.parquet(os.path.join(path, name)).select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        for r in df.groupBy("anio").count().collect():
            assert got[(name, r.anio)] == r["count"]


def test_full_refresh_is_repeatable(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="voltmap-refresh-")
    first = {r.table_name: r.row_count for r in load.full_refresh_run(spark, sf0001, "2025-06-01", wh).collect()}
    second = {r.table_name: r.row_count for r in load.full_refresh_run(spark, sf0001, "2025-06-01", wh).collect()}
    assert first == second and len(first) == 16
    assert spark.catalog.tableExists("v_modelo_economico") and spark.catalog.tableExists("v_scoring_barrio")


def test_dense_id_with_ties_and_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 37).alias("k"), "id")
    out = dense_id(df, ["k"], "n")
    stats = out.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(stats) == (1, 5000, 5000)
    # Ids follow the order: every k's ids lie above the previous k's.
    bounds = out.groupBy("k").agg(F.min("n").alias("lo"), F.max("n").alias("hi")).orderBy("k").collect()
    assert all(a.hi < b.lo for a, b in zip(bounds, bounds[1:]))
