"""Air-quality jobs: station catalogue, daily readings, NO2 by zone and month.

Readings are wide rows (a station, pollutant, sampling point and month with
31 day values and 31 validity flags) delivered repeatedly; every job except
the delivery audit starts from the *current* readings (latest delivery per
reading key, exact repeats once).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal_comma, parse_int_code, period_key
from ..functions.text import trim_ws
from ..operators.columns import ensure_columns
from ..operators.ids import dense_id
from ..operators.quality import enforce_empty, require_columns
from ..operators.joins import bounded_broadcast
from ..operators.readings import (DAYS, READING_KEY, current_readings, current_totals, flag_col, site_id,
                                  unpivot_days, value_col)
from ..session import scratch_path
from ..sources.sinks import stored, write_table
from ..sources.tables import Tables
from . import neighbours
from .common import run_date_col, today
from .geography import dim_geography

NO2 = 8
STATION_REQUIRED = ["situacion", "estacion", "cod_dis", "cod_bar", "nombre_barrio", "nombre_distrito"]
OPTIONAL_STATION_COLUMNS = ["nombre_estacion", "lat", "lon", "fecha_extraccion"]


# ---------------------------------------------------------------- readings


def daily_readings(air_daily: DataFrame) -> DataFrame:
    """Long table: one row per current reading row and calendar day of its month."""
    cur = current_readings(air_daily)
    days = unpivot_days(cur, ["estacion", "magnitud", "punto_muestreo", "loaded_at"])
    return days.select("estacion", "magnitud", "punto_muestreo",
                       F.make_date("ano", "mes", "dia").alias("fecha"),
                       "valor", "validez", "valido", "loaded_at")


def station_months(readings: DataFrame, magnitud: int | None = NO2) -> DataFrame:
    """Mean of valid values and valid-day count per (site, station, year, month).

    Days are not checked against the calendar; months without a valid day vanish.
    """
    cur = readings if magnitud is None else readings.where(F.col("magnitud") == magnitud)
    cur = current_totals(cur)
    agg = (cur.groupBy(site_id().alias("id_estacion_site"), "estacion", "ano", "mes")
              .agg(F.sum("sum_valid").alias("_sum"), F.sum("n_valid").cast("long").alias("dias_validos"))
              .where(F.col("dias_validos") > 0))
    return agg.select("id_estacion_site", "estacion", "ano", "mes",
                      period_key("ano", "mes").alias("id_tiempo"),
                      (F.col("_sum") / F.col("dias_validos")).alias("no2_media_mes"),
                      "dias_validos")


def pollutant_city_months(air_daily: DataFrame) -> DataFrame:
    """City-wide mean of every pollutant per month over all valid station-days."""
    cur = current_totals(air_daily).where(F.col("n_valid") > 0)
    agg = cur.groupBy("magnitud", "ano", "mes").agg(
        F.sum("sum_valid").alias("_sum"),
        F.sum("n_valid").cast("long").alias("n_dias"),
        F.count_distinct("estacion").alias("n_estaciones"))
    return agg.select("magnitud", "ano", "mes", (F.col("_sum") / F.col("n_dias")).alias("media"),
                      "n_dias", "n_estaciones")


def reading_coverage(air_daily: DataFrame, span_start: str = "2024-01-01",
                     span_end: str = "2026-06-30") -> DataFrame:
    """Per station, pollutant and year: months delivered and share of calendar days valid."""
    cur = current_totals(air_daily, calendar_days=True)
    agg = cur.groupBy("estacion", "magnitud", "ano").agg(
        F.count_distinct("mes").alias("n_months"),
        F.sum("n_valid").cast("long").alias("valid_days"))
    lo = F.greatest(F.lit(span_start).cast("date"), F.make_date("ano", F.lit(1), F.lit(1)))
    hi = F.least(F.lit(span_end).cast("date"), F.make_date("ano", F.lit(12), F.lit(31)))
    cal = F.greatest(F.datediff(hi, lo) + 1, F.lit(0)).cast("int")
    return agg.select("estacion", "magnitud", "ano", "n_months", "valid_days",
                      cal.alias("calendar_days"),
                      F.try_divide(F.col("valid_days").cast("double"), cal).alias("valid_share"))


def delivery_lateness(air_daily: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per reading month: rows, keys, late rows, largest delay, re-delivered keys, repeats.

    Rows with the same reading key and ``loaded_at`` are repeats.  They are counted in a
    partial aggregation over six columns, then summed by key and by month, so a hot
    key never lands whole in one task.
    """
    # First instant of the following month in microseconds, independent of the session time zone.
    next_year = F.col("ano") + F.when(F.col("mes") == 12, 1).otherwise(0)
    next_month = F.col("mes") % 12 + 1
    month_end = F.unix_micros(F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0),
                                               F.lit(0), F.lit("UTC")))
    day = 86_400_000_000
    delay = F.unix_micros(F.col("loaded_at")) - month_end
    loads = air_daily.groupBy(*READING_KEY, "loaded_at").agg(F.count(F.lit(1)).alias("_rows")).select(
        "*", delay.alias("_delay"))
    keys = loads.groupBy(*READING_KEY).agg(
        F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") - 1).alias("_repeated"),
        F.sum(F.when(F.col("_delay") > late_after_days * day, F.col("_rows")).otherwise(0)).alias("_late"),
        F.max("_delay").alias("_delay"), F.count("loaded_at").alias("_loads"))
    return keys.groupBy("ano", "mes").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.sum("_late").cast("long").alias("n_late"),
        F.floor(F.max("_delay") / F.lit(day)).cast("long").alias("max_delay_days"),
        F.count_if(F.col("_loads") >= 2).alias("n_redelivered"),
        F.sum("_repeated").cast("long").alias("n_repeated"))


def is_active(col: str = "situacion"):
    return F.lower(trim_ws(col)) == F.lit("alta")


def orphan_stations(air_daily: DataFrame, air_stations: DataFrame) -> DataFrame:
    """Stations delivering readings that are not active in the catalogue."""
    active = air_stations.where(is_active()).select("estacion").distinct()
    listed = air_stations.select("estacion").distinct().withColumn("listed", F.lit(True))
    per_station = air_daily.groupBy("estacion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("magnitud").alias("n_magnitudes"),
        F.min(period_key("ano", "mes")).alias("first_month"),
        F.max(period_key("ano", "mes")).alias("last_month"))
    return (per_station.join(active, "estacion", "left_anti")
            .join(listed, "estacion", "left")
            .select("estacion", "n_rows", "n_magnitudes", "first_month", "last_month",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


# ---------------------------------------------------------------- stations


def active_stations(air_stations: DataFrame, air_daily: DataFrame,
                    run_date: str | None = None) -> DataFrame:
    """Active catalogue stations, typed, with the sampling-site id seen in the readings.

    Fails when a required catalogue column is missing, or when an active
    station has no site id, or more than one, in the readings.
    """
    require_columns(air_stations, STATION_REQUIRED, "station catalogue")
    sites = (air_daily.select("estacion", F.nullif(site_id(), F.lit("")).alias("_site"))
             .where(F.col("_site").isNotNull()).distinct()
             .groupBy("estacion").agg(F.count(F.lit(1)).alias("_n_sites"),
                                      F.min("_site").alias("id_estacion_site")))
    catalogue = ensure_columns(air_stations, {c: (None, "string") for c in OPTIONAL_STATION_COLUMNS})
    stations = catalogue.where(is_active()).select(
        "estacion",
        trim_ws("situacion").alias("situacion"),
        F.coalesce("nombre_estacion", F.lit("")).alias("nombre_estacion"),
        parse_decimal_comma("lat").alias("lat"),
        parse_decimal_comma("lon").alias("lon"),
        parse_int_code("cod_dis").alias("cod_dis"),
        parse_int_code("cod_bar").alias("cod_bar"),
        trim_ws("nombre_barrio").alias("nombre_barrio"),
        trim_ws("nombre_distrito").alias("nombre_distrito"),
        F.coalesce("fecha_extraccion", F.lit(run_date or today())).alias("fecha_extraccion"))
    tied = stations.join(sites, "estacion", "left")
    return tied.select("id_estacion_site", "estacion", "situacion", "nombre_estacion", "lat", "lon",
                       "cod_dis", "cod_bar", "nombre_barrio", "nombre_distrito", "fecha_extraccion",
                       "_n_sites")


def checked_active_stations(air_stations: DataFrame, air_daily: DataFrame,
                            run_date: str | None = None) -> DataFrame:
    """:func:`active_stations` after enforcing one site id per active station."""
    spark = air_stations.sparkSession
    path = scratch_path(spark, "stations")
    active_stations(air_stations, air_daily, run_date).write.parquet(path)
    tied = spark.read.parquet(path)  # a short table: checking it doesn't read all readings again
    enforce_empty(tied.where(F.coalesce(F.col("_n_sites"), F.lit(0)) != 1)
                  .select("estacion", "_n_sites"),
                  "active stations without exactly one sampling-site id in the readings")
    return tied.drop("_n_sites")


# ---------------------------------------------------------------- zone months


def air_quality_monthly(air_daily: DataFrame, stations: DataFrame, years=(2025, 2026),
                        magnitud: int = NO2, run_date: str | None = None) -> DataFrame:
    """NO2 per zone and month from station months of active stations.

    ``stations`` is the output of :func:`checked_active_stations`.  The year and
    pollutant filters sit below the current-delivery window (they are key
    columns), so they reach the Parquet scan.
    """
    readings = air_daily.where(F.col("ano").isin(list(years)))
    sm = station_months(readings, magnitud)
    # A station that is listed twice counts once.
    st = stations.select("id_estacion_site", "cod_bar", "cod_dis", "nombre_barrio", "nombre_distrito").distinct()
    joined = sm.join(st, "id_estacion_site")
    zone = joined.groupBy("cod_bar", "cod_dis", "nombre_barrio", "nombre_distrito", "ano", "mes").agg(
        F.avg("no2_media_mes").alias("no2_media_mes_barrio"),
        F.sum("dias_validos").cast("long").alias("dias_validos_total"),
        F.count_distinct("id_estacion_site").alias("n_estaciones"),
        F.try_divide(F.sum(F.col("no2_media_mes") * F.col("dias_validos")),
                     F.sum("dias_validos")).alias("no2_media_mes_barrio_weighted"))
    return zone.select("cod_bar", "cod_dis", "nombre_barrio", "nombre_distrito",
                       period_key("ano", "mes").alias("id_tiempo"),
                       "no2_media_mes_barrio", "dias_validos_total", "n_estaciones",
                       "no2_media_mes_barrio_weighted", "ano", "mes",
                       run_date_col(run_date).alias("fecha_pipeline"))


def no2_percentiles(air_daily: DataFrame, stations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of daily NO2 per zone and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side, so a zone holding a third of all readings costs one sketch, not a
    task holding all its values.  Rank error is at most ``n / accuracy``.
    """
    cur = current_readings(air_daily.where(F.col("magnitud") == NO2))
    # A station that is listed twice counts once; zones are attached before days become rows.
    st = stations.select(F.col("id_estacion_site").alias("_site"), "cod_bar").distinct()
    placed = cur.withColumn("_site", site_id()).join(st, "_site")
    days = unpivot_days(placed, ["cod_bar"], calendar_only=False)
    return days.where(F.col("valido")).groupBy("cod_bar", "ano").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("valor", 0.5, accuracy).alias("p50"),
        F.percentile_approx("valor", 0.95, accuracy).alias("p95"))


def outlier_days(air_daily: DataFrame, magnitud: int = NO2, factor: float = 3.0) -> DataFrame:
    """Valid station-days whose value exceeds ``factor`` × the median of their station month.

    A station month holds at most 31 days per sampling point, so the exact
    median is a bounded per-group aggregate; it is joined back to the days.
    """
    cur = current_readings(air_daily.where(F.col("magnitud") == magnitud))
    days = unpivot_days(cur.withColumn("id_estacion_site", site_id()), ["id_estacion_site", "estacion"])
    valid = days.where(F.col("valido")).select("id_estacion_site", "estacion", "ano", "mes", "dia", "valor")
    keys = ["id_estacion_site", "estacion", "ano", "mes"]
    medians = valid.groupBy(*keys).agg(F.median("valor").alias("median_mes"), F.count(F.lit(1)).alias("n_dias"))
    j = valid.join(medians, keys)
    return j.where(F.col("valor") > F.lit(factor) * F.col("median_mes")).select(
        "id_estacion_site", "estacion", F.make_date("ano", "mes", "dia").alias("fecha"), "valor", "median_mes",
        "n_dias", F.try_divide(F.col("valor"), F.col("median_mes")).alias("ratio"))


def no2_year_change(air_daily: DataFrame, stations: DataFrame, years=(2024, 2025, 2026)) -> DataFrame:
    """NO2 zone-month means against the same month one year earlier, per zone."""
    zm = air_quality_monthly(air_daily, stations, years=years).select(
        "cod_bar", "ano", "mes", "no2_media_mes_barrio")
    zm = zm.groupBy("cod_bar", "ano", "mes").agg(F.avg("no2_media_mes_barrio").alias("no2"))
    prev = zm.select("cod_bar", (F.col("ano") + 1).alias("ano"), "mes", F.col("no2").alias("no2_prev"))
    j = zm.join(prev, ["cod_bar", "ano", "mes"], "left")
    delta = F.col("no2") - F.col("no2_prev")
    return j.select("cod_bar", "ano", "mes", period_key("ano", "mes").alias("id_tiempo"),
                    F.col("no2").alias("no2_media_mes_barrio"), F.col("no2_prev").alias("no2_prev_year"),
                    delta.alias("delta"), F.try_divide(delta, F.col("no2_prev")).alias("pct_change"))


def filled_no2(silver: DataFrame, geography: DataFrame) -> DataFrame:
    """NO2 for every zone and month: from its own stations, else from its district's, else the city's.

    All three levels are weighted means by valid days, summed in one pass over the zone months.
    """
    level = F.grouping_id()
    sums = silver.groupingSets(
        [["id_tiempo", "cod_bar"], ["id_tiempo", "cod_dis"], ["id_tiempo"]], "id_tiempo", "cod_bar", "cod_dis").agg(
        level.alias("_level"), F.sum(F.col("no2_media_mes_barrio_weighted") * F.col("dias_validos_total")).alias("_no2"),
        F.sum("dias_validos_total").alias("_days"))
    value = F.struct((F.col("_no2") / F.col("_days")).alias("no2"), F.col("_days").alias("days"))
    zone = sums.where("_level = 1").select("id_tiempo", "cod_bar", value.alias("_zone"))
    district = sums.where("_level = 2").select("id_tiempo", "cod_dis", value.alias("_district"))
    city = sums.where("_level = 3").select("id_tiempo", value.alias("_city"))  # one row a month
    filled = (geography.select("cod_bar", "cod_dis").crossJoin(bounded_broadcast(city))
              .join(zone, ["id_tiempo", "cod_bar"], "left").join(district, ["id_tiempo", "cod_dis"], "left"))
    used = F.coalesce("_zone", "_district", "_city")
    source = F.when(F.col("_zone").isNotNull(), "barrio").when(F.col("_district").isNotNull(), "distrito").otherwise("ciudad")
    return filled.select("cod_bar", "cod_dis", "id_tiempo", used["no2"].alias("no2_estimado"),
                         used["days"].alias("dias_usados"), source.alias("origen"))


def revised_no2(air_daily: DataFrame, stations: DataFrame, cut_off: datetime) -> DataFrame:
    """Zone months that ended by ``cut_off`` and whose NO2 figures have changed since then.

    The same monthly means are built from the deliveries known at the cut-off and from all of them.
    Both are grouped by zone and month, where missing keys are equal, instead of joined.
    """
    key = ["cod_bar", "cod_dis", "nombre_barrio", "nombre_distrito", "id_tiempo"]
    then = F.timestamp_micros(F.lit(int(cut_off.timestamp()) * 1_000_000))
    ended = cut_off.year * 100 + cut_off.month

    def figures(readings: DataFrame, side: str) -> DataFrame:
        value = F.struct(F.col("no2_media_mes_barrio").alias("no2"), F.col("dias_validos_total").alias("days"))
        other = {"antes": "ahora", "ahora": "antes"}[side]
        return air_quality_monthly(readings, stations).where(F.col("id_tiempo") < ended).select(
            *key, value.alias(side), F.lit(None).cast("struct<no2: double, days: bigint>").alias(other))

    both = figures(air_daily.where(F.col("loaded_at") < then), "antes").unionByName(figures(air_daily, "ahora"))
    pairs = both.groupBy(*key).agg(F.max("antes").alias("antes"), F.max("ahora").alias("ahora"))
    before, now = F.col("antes"), F.col("ahora")
    moved = F.abs(now["no2"] - before["no2"]) > 1e-9 * F.greatest(F.abs(now["no2"]), F.abs(before["no2"]))
    change = (F.when(before.isNull(), "nuevo").when(now.isNull(), "retirado")
              .when((before["days"] != now["days"]) | moved, "corregido"))
    return pairs.withColumn("cambio", change).where("cambio IS NOT NULL").select(
        *key, "cambio", before["no2"].alias("no2_antes"), now["no2"].alias("no2_ahora"),
        before["days"].alias("dias_antes"), now["days"].alias("dias_ahora"))


def reading_versions(air_daily: DataFrame) -> DataFrame:
    """Every value a day's reading has had, with the time it was in force.

    Deliveries are compared as whole months, so only days that a delivery changed become rows.
    """
    days = F.array(*[F.struct(F.lit(d).alias("dia"), F.col(value_col(d)).alias("valor"), trim_ws(flag_col(d)).alias("validez"))
                     for d in DAYS])
    deliveries = air_daily.dropDuplicates([*READING_KEY, "loaded_at"]).select(*READING_KEY, "loaded_at", days.alias("days"))
    before = F.lag("days").over(Window.partitionBy(*READING_KEY).orderBy("loaded_at"))
    changed = F.filter("days", lambda day, i: F.col("before").isNull() | ~day.eqNullSafe(F.get("before", i)))
    starts = deliveries.withColumn("before", before).select(*READING_KEY, "loaded_at", F.inline(changed)).where(
        F.col("dia") <= F.dayofmonth(F.last_day(F.make_date("ano", "mes", F.lit(1)))))
    day = ["estacion", "magnitud", "punto_muestreo", "fecha"]
    order = Window.partitionBy(*day).orderBy("loaded_at")
    return starts.withColumn("fecha", F.make_date("ano", "mes", "dia")).select(
        *day, F.row_number().over(order).alias("version"), "valor", "validez", F.col("loaded_at").alias("vigente_desde"),
        F.lead("loaded_at").over(order).alias("vigente_hasta"))


def fact_air_quality(silver: DataFrame) -> DataFrame:
    """Typed zone-month NO2 fact with a dense id ordered by zone, month and names."""
    fact = silver.select(
        F.col("cod_bar").cast("long").alias("fk_cod_bar"), F.col("cod_dis").alias("fk_cod_dis"),
        F.col("id_tiempo").alias("fk_id_tiempo"), F.col("ano").alias("anio"), "mes",
        "no2_media_mes_barrio", "no2_media_mes_barrio_weighted", "dias_validos_total", "n_estaciones",
        "nombre_barrio", "nombre_distrito")
    with_id = dense_id(fact, ["fk_cod_bar", "fk_id_tiempo", "nombre_barrio", "nombre_distrito"],
                       "id_fact_aire")
    return with_id.drop("nombre_barrio", "nombre_distrito")


# ---------------------------------------------------------------- jobs (spark, folder)


def unpivot_daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Long daily readings table (current deliveries, calendar days only)."""
    return daily_readings(Tables(spark, folder).air_daily)


def no2_station_month(spark: SparkSession, folder: str) -> DataFrame:
    """NO2 monthly mean and valid-day count per sampling site and station."""
    return station_months(Tables(spark, folder).air_daily, NO2)


def pollutant_monthly_city(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide monthly mean of every pollutant with the number of reporting stations."""
    return pollutant_city_months(Tables(spark, folder).air_daily)


def station_reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, pollutant and year: months delivered and valid share of calendar days."""
    return reading_coverage(Tables(spark, folder).air_daily)


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lateness and re-delivery counts per reading month."""
    return delivery_lateness(Tables(spark, folder).air_daily)


def orphan_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stations delivering readings without an active catalogue listing."""
    t = Tables(spark, folder)
    return orphan_stations(t.air_daily, t.air_stations)


def build_active_stations(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Active stations tied to their sampling-site id; fails when a station cannot be tied."""
    t = Tables(spark, folder)
    return checked_active_stations(t.air_stations, t.air_daily, run_date)


def build_air_quality_monthly(spark: SparkSession, folder: str, run_date: str | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """NO2 per zone and month, written as ``silver_no2_barrio_mes``."""
    t = Tables(spark, folder)
    stations = checked_active_stations(t.air_stations, t.air_daily, run_date)
    return write_table(air_quality_monthly(t.air_daily, stations, run_date=run_date),
                       "silver_no2_barrio_mes", warehouse)


def approx_no2_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily NO2 median and 95th percentile per zone and year."""
    t = Tables(spark, folder)
    stations = checked_active_stations(t.air_stations, t.air_daily)
    return no2_percentiles(t.air_daily, stations)


def station_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """NO2 station-days far above their station's monthly median, for review."""
    return outlier_days(Tables(spark, folder).air_daily)


def zone_no2_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of zone NO2 monthly means, same calendar month."""
    t = Tables(spark, folder)
    return no2_year_change(t.air_daily, checked_active_stations(t.air_stations, t.air_daily))


def fill_zone_no2(spark: SparkSession, folder: str) -> DataFrame:
    """An NO2 value for every zone in every month, with the level that it comes from."""
    t = Tables(spark, folder)
    silver = air_quality_monthly(t.air_daily, checked_active_stations(t.air_stations, t.air_daily))
    return filled_no2(stored(silver, "no2"), dim_geography(t.zone_areas))


def no2_revisions(spark: SparkSession, folder: str,
                  cut_off: datetime = datetime(2026, 1, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Zone months whose NO2 figures changed after a cut-off date."""
    t = Tables(spark, folder)
    return revised_no2(t.air_daily, checked_active_stations(t.air_stations, t.air_daily), cut_off)


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each daily reading with the time it was in force."""
    return reading_versions(Tables(spark, folder).air_daily)


def station_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each active station's daily NO2 against its nearest neighbour's."""
    t = Tables(spark, folder)
    return neighbours.compare_neighbours(checked_active_stations(t.air_stations, t.air_daily),
                                         daily_readings(t.air_daily.where(F.col("magnitud") == NO2)))


def build_fact_air_quality(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Zone-month NO2 fact with a dense id, written as ``fact_calidad_aire``."""
    silver = build_air_quality_monthly(spark, folder, warehouse=warehouse)
    return write_table(fact_air_quality(silver), "fact_calidad_aire", warehouse)

