"""Published tables: builds stay readable, reports publish nothing, scans take filters."""

from __future__ import annotations

import tempfile

from voltmap.plans import air, geography, load
from voltmap.sources.sinks import read_published, write_table


def test_two_builds_stay_readable(spark, sf001, sf0001):
    first, second = (geography.build_dim_geography(spark, folder) for folder in (sf001, sf0001))
    assert first.count() == second.count() == 131


def test_latest_complete_build_is_read(spark):
    warehouse = tempfile.mkdtemp(prefix="voltmap-builds-")
    for n in (3, 5):
        write_table(spark.range(n), "numbers", warehouse)
    assert read_published(spark, "numbers", warehouse).count() == 5


def test_reports_do_not_publish(spark, sf0001):
    before = load.build_fact_zone_indicators(spark, sf0001).inputFiles()
    load.table_extent(spark, sf0001).collect()
    assert sorted(read_published(spark, "fact_indicadores_zonales").inputFiles()) == sorted(before)


def test_full_refresh_exports_csv(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="voltmap-exports-")
    load.full_refresh_run(spark, sf0001, "2025-06-01", warehouse)
    for name in ("tract_crosswalk", "tract_indicators", "silver_indicadores_demograficos_barrio"):
        assert spark.read.option("header", True).csv(f"{warehouse}/csv/{name}/*").count() > 0


def test_filters_reach_the_scan(spark, sf001):
    plan = air.no2_station_month(spark, sf001)._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "EqualTo(magnitud,8)" in plan
    physical = plan[plan.index("== Physical Plan =="):]
    totals = [line for line in physical.splitlines() if "partial_max(struct(loaded_at" in line]
    assert totals and "n_valid" in totals[0]  # what is shuffled are two sums a row, no days
