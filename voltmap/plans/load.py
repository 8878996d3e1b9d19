"""One load run: builds each published table once, in dependency order.

A :class:`LoadRun` memoises every table it writes, so jobs that share inputs
(the wide fact needs eight of them) reuse the stored tables instead of
recomputing their plans.  Every write is a new build of its table, and later
stages read the stored files back, which cuts lineage between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import export_csv, new_build, publish_view, write_clustered, write_table
from ..sources.tables import RAW_TABLES, Tables
from . import (adoption, air, audits, charging, dashboard, decision, facts, geography, reports, rollout,
               vehicles)
from .common import today

#: Published tables in dependency order, as the full refresh reports them.
TABLE_ORDER = [
    "dim_geografia", "dim_tiempo", "dim_puntos_recarga", "dim_vehiculos", "dim_vehiculos_historico",
    "silver_vivienda_barrio_2021", "silver_indicadores_demograficos_barrio", "silver_no2_barrio_mes",
    "silver_trafico_barrio_mes_m40", "fact_indicadores_zonales", "fact_puntos_recarga", "fact_demografia",
    "fact_vehiculos_historico", "fact_calidad_aire", "fact_trafico", "fact_scoring",
]


class LoadRun:
    """Builds and stores the dimensions, silver tables, facts and views of one run."""

    def __init__(self, spark: SparkSession, folder: str, run_date: str | None = None,
                 warehouse: str | None = None, vehicle_year: int = 2025, score_year: int = 2025,
                 fact_months: tuple[int, int] = (202501, 202512), forecast_years=(2026, 2027, 2028),
                 tract_patch: DataFrame | None = None, site_aliases: dict[str, str] | None = None,
                 stored: bool = True):
        self.spark = spark
        self.raw = Tables(spark, folder)
        self.run_date = run_date or today()
        self.warehouse = warehouse
        self.vehicle_year = vehicle_year
        self.score_year = score_year
        self.fact_months = fact_months
        self.forecast_years = forecast_years
        self.tract_patch = tract_patch
        self.site_aliases = site_aliases
        self.stored = stored
        self._built: dict[str, DataFrame] = {}

    def _table(self, name: str, build, always: bool = False) -> DataFrame:
        if name not in self._built:
            self._built[name] = write_table(build(), name, self.warehouse) if self.stored or always else build()
        return self._built[name]

    # dimensions
    def geography(self) -> DataFrame:
        return self._table("dim_geografia", lambda: geography.dim_geography(self.raw.zone_areas))

    def calendar(self) -> DataFrame:
        return self._table("dim_tiempo", lambda: geography.month_calendar(self.spark))

    def chargers(self) -> DataFrame:
        if "dim_puntos_recarga" not in self._built:
            dim = self._table("dim_puntos_recarga", lambda: charging.dim_charging_points(
                self.raw.charging_sites, self.raw.zones, self.site_aliases))
            if not self.stored:
                return dim
            pairs = self._table("dim_puntos_recarga_unmatched", lambda: charging.unmatched_pairs(dim))
            charging.report_unmatched(pairs)
        return self._built["dim_puntos_recarga"]

    def vehicles(self) -> DataFrame:
        return self._table("dim_vehiculos", lambda: vehicles.dim_vehicles(
            self.raw.vehicle_registry, self.vehicle_year))

    def vehicle_history(self) -> DataFrame:
        return self._table("dim_vehiculos_historico",
                           lambda: vehicles.dim_vehicle_history(self.raw.vehicle_registry))

    # silver tables
    def housing(self) -> DataFrame:
        return self._table("silver_vivienda_barrio_2021", lambda: reports.housing_tenure(
            self.raw.report_rows, self.raw.zones, self.run_date))

    def crosswalk(self) -> DataFrame:
        return self._table("tract_crosswalk", lambda: reports.tract_crosswalk(
            self.raw.report_rows, self.tract_patch))

    def tracts(self) -> DataFrame:
        return self._table("tract_indicators", lambda: reports.tract_indicators(
            self.raw.report_rows, self.crosswalk()))

    def demographics(self) -> DataFrame:
        return self._table("silver_indicadores_demograficos_barrio",
                           lambda: reports.zone_demographics(self.tracts(), self.raw.zones))

    def stations(self) -> DataFrame:
        return self._table("active_stations", lambda: air.checked_active_stations(
            self.raw.air_stations, self.raw.air_daily, self.run_date))

    def no2(self) -> DataFrame:
        return self._table("silver_no2_barrio_mes", lambda: air.air_quality_monthly(
            self.raw.air_daily, self.stations(), run_date=self.run_date), always=True)

    def traffic(self) -> DataFrame:
        return self._table("silver_trafico_barrio_mes_m40", lambda: reports.traffic_monthly(
            self.raw.report_rows, self.raw.belt_weights, run_date=self.run_date))

    # facts
    def fact(self) -> DataFrame:
        build = facts.fact_zone_indicators if self.stored else facts.wide_rows
        return self._table("fact_indicadores_zonales", lambda: build(
            self.geography(), self.calendar(), self.no2(), self.traffic(), self.housing(),
            self.demographics(), self.vehicles(), self.chargers(), *self.fact_months))

    def fact_chargers(self) -> DataFrame:
        return self._table("fact_puntos_recarga", lambda: charging.fact_charging_points(self.chargers()))

    def fact_demography(self) -> DataFrame:
        return self._table("fact_demografia", lambda: reports.fact_demographics(
            self.demographics(), self.housing()))

    def fact_vehicle_history(self) -> DataFrame:
        return self._table("fact_vehiculos_historico", lambda: vehicles.fact_vehicle_history(
            self.vehicle_history(), self.geography()))

    def fact_air(self) -> DataFrame:
        return self._table("fact_calidad_aire", lambda: air.fact_air_quality(self.no2()))

    def fact_traffic(self) -> DataFrame:
        return self._table("fact_trafico", lambda: reports.fact_traffic(self.traffic()))

    def scores(self) -> DataFrame:
        return self._table("priority_scores", lambda: decision.priority_score(self.fact()))

    def fact_scores(self) -> DataFrame:
        return self._table("fact_scoring", lambda: decision.fact_scores(self.fact(), self.scores()))

    def forecast(self) -> DataFrame:
        return self._table("fact_prediccion_vehiculos", lambda: vehicles.forecast(
            self.fact_vehicle_history(), self.forecast_years))

    # reports and views
    def scorecard(self) -> DataFrame:
        card = decision.zone_scorecard(decision.scored_fact(self.fact(), self.scores()), self.score_year)
        return publish_view(card, "v_scoring_barrio")

    def payback(self) -> DataFrame:
        model = decision.payback_model(self.scorecard(), self.forecast(), self.forecast_years[-1])
        return publish_view(model, "v_modelo_economico")

    def rollout(self, budget: float | None = None) -> DataFrame:
        return self._table("charger_rollout", lambda: rollout.plan_rollout(self.payback(), budget))

    def published(self) -> dict[str, DataFrame]:
        """Every published table, built if needed."""
        builders = {
            "dim_geografia": self.geography, "dim_tiempo": self.calendar,
            "dim_puntos_recarga": self.chargers, "dim_vehiculos": self.vehicles,
            "dim_vehiculos_historico": self.vehicle_history,
            "silver_vivienda_barrio_2021": self.housing,
            "silver_indicadores_demograficos_barrio": self.demographics,
            "silver_no2_barrio_mes": self.no2, "silver_trafico_barrio_mes_m40": self.traffic,
            "fact_indicadores_zonales": self.fact, "fact_puntos_recarga": self.fact_chargers,
            "fact_demografia": self.fact_demography, "fact_vehiculos_historico": self.fact_vehicle_history,
            "fact_calidad_aire": self.fact_air, "fact_trafico": self.fact_traffic,
            "fact_scoring": self.fact_scores,
        }
        return {name: builders[name]() for name in TABLE_ORDER}


    def export(self) -> None:
        """CSV exports of the tract tables and of the zone demographics."""
        for name, df in (("tract_crosswalk", self.crosswalk()), ("tract_indicators", self.tracts()),
                         ("silver_indicadores_demograficos_barrio", self.demographics())):
            export_csv(df, name, self.warehouse)


def report_run(spark: SparkSession, folder: str) -> LoadRun:
    """A run for a report: its tables go to scratch space and publish nothing."""
    return LoadRun(spark, folder, warehouse=scratch_path(spark, "report"))


def count_run(spark: SparkSession, folder: str) -> LoadRun:
    """A run for one count over the wide fact: only what is read twice is stored, and rows aren't numbered."""
    return LoadRun(spark, folder, warehouse=scratch_path(spark, "count"), stored=False)


# ---------------------------------------------------------------- jobs (spark, folder)


def build_fact_zone_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Wide zone-by-month fact, written as ``fact_indicadores_zonales``."""
    return LoadRun(spark, folder).fact()


def priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """Priority score 0-100 per zone-month, without and with NO2."""
    return report_run(spark, folder).scores()


def build_fact_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-month score fact, written as ``fact_scoring``."""
    return LoadRun(spark, folder).fact_scores()


def zone_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly zone scorecard, published as view ``v_scoring_barrio``."""
    return report_run(spark, folder).scorecard()


def top_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top zones by yearly score."""
    return decision.top_zones(report_run(spark, folder).scorecard(), k)


def top_zones_month(spark: SparkSession, folder: str, month: int = 1, k: int = 10) -> DataFrame:
    """Top zones by score in one month."""
    run = report_run(spark, folder)
    return decision.top_zones_month(run.fact_scores(), run.geography(), month, k)


def payback_model(spark: SparkSession, folder: str) -> DataFrame:
    """Payback per zone, published as view ``v_modelo_economico``."""
    return report_run(spark, folder).payback()


def score_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank shifts of every zone when one score criterion's weight is zeroed or doubled."""
    return decision.weight_sensitivity(report_run(spark, folder).fact())


def payback_by_forecast_year(spark: SparkSession, folder: str) -> DataFrame:
    """Payback per zone for each forecast year."""
    run = report_run(spark, folder)
    return decision.payback_by_year(run.scorecard(), run.forecast(), run.forecast_years)


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Main indicators of every zone, every district and the city, per month and year."""
    run = report_run(spark, folder)
    return dashboard.dashboard(decision.scored_fact(run.fact(), run.scores()))


def explain_priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """What every criterion adds to each zone's yearly priority score."""
    run = report_run(spark, folder)
    return decision.score_parts(run.fact(), run.score_year)


def plan_charger_rollout(spark: SparkSession, folder: str, budget: float | None = None) -> DataFrame:
    """Which zones get how many chargers under a fixed budget, in order of priority."""
    return report_run(spark, folder).rollout(budget)


def place_chargers_in_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's funded chargers spread over its census tracts."""
    run = report_run(spark, folder)
    tracts = reports.with_zone_codes(run.tracts(), run.raw.zones)
    return rollout.place_in_tracts(run.rollout(), tracts.withColumn("fk_cod_bar", F.col("cod_barrio").cast("long")))


def charger_access_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Charger supply of income groups before and after the planned rollout."""
    run = report_run(spark, folder)
    return rollout.access_by_income(run.scorecard(), run.chargers(), run.rollout())


def ev_adoption_drivers(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Zone traits that go along with a high share of low-emission vehicles."""
    run = report_run(spark, folder)
    return adoption.adoption_drivers(run.fact_demography(), run.fact_vehicle_history(), year)


def reconcile_layers(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Control totals of vehicles, chargers, dwellings and NO2 days in each layer of a load."""
    run = report_run(spark, folder)
    fact = run.fact().where(F.col("anio") == year)
    january = fact.where(F.col("mes") == 1)
    in_year = F.col("ano") == year
    totals = {
        "vehiculos": [run.raw.vehicle_registry.where(F.col("ejercicio") == year).agg(F.sum("contador")),
                      run.vehicles().agg(F.sum("total_vehiculos")), january.agg(F.sum("total_vehiculos"))],
        "puntos_recarga": [run.raw.charging_sites.agg(F.count(F.lit(1))), run.chargers().agg(F.count("cod_bar")),
                           january.agg(F.sum("num_puntos_recarga"))],
        "viviendas": [reports.district_dwellings(run.raw.report_rows), run.housing().agg(F.sum("viv_total")),
                      january.agg(F.sum("viv_total"))],
        "dias_no2": [air.station_months(run.raw.air_daily.where(in_year)).agg(F.sum("dias_validos")),
                     run.no2().where(in_year).agg(F.sum("dias_validos_total")), fact.agg(F.sum("dias_validos_no2"))],
    }
    return audits.layer_totals(totals)


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, distinct values and number formats of every column of the raw tables."""
    raw = Tables(spark, folder)
    return audits.profile_columns({name: getattr(raw, name) for name in RAW_TABLES})


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL counts per indicator over the wide fact."""
    return audits.indicator_coverage(count_run(spark, folder).fact())


def coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with data per month of the wide fact."""
    return audits.coverage_by_month(count_run(spark, folder).fact())


def table_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, month span and zones of the wide fact."""
    return audits.table_extent(count_run(spark, folder).fact())


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated key values of every published table."""
    return audits.primary_key_report(report_run(spark, folder).published())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references without a parent dimension row."""
    return audits.foreign_key_report(report_run(spark, folder).published())


def write_clustered_marts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Vehicle history and wide fact written partitioned by year, sorted by zone.

    Returns the rows per (table, year) read back from the written folders.
    """
    run = report_run(spark, folder)
    base = path or new_build(spark, "marts")
    parts = []
    for name, df in (("fact_vehiculos_historico", run.fact_vehicle_history()),
                     ("fact_indicadores_zonales", run.fact())):
        target = os.path.join(base, name)
        write_clustered(df, target, "anio", ["fk_cod_bar"])
        back = spark.read.parquet(target)
        parts.append(back.groupBy("anio").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.col("anio").cast("int"), "row_count"))
    return parts[0].unionByName(parts[1])


def full_refresh_run(spark: SparkSession, folder: str, run_date: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Run every stage, publish both views, and report the rows stored per table."""
    run = LoadRun(spark, folder, run_date=run_date, warehouse=warehouse)
    tables = run.published()
    run.export()
    run.scorecard()
    run.payback()
    counts = [(name, tables[name].count()) for name in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
