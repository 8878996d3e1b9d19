"""Vehicle-registry jobs: yearly zone summaries, history, profiles, growth and forecast.

The registry holds one row per count cell of yearly snapshots, with codes as
text, names spelt differently by year, placeholder rows for vehicles not tied
to a zone, and exact repeats (which count each time).  All summaries are
``groupBy`` aggregations with map-side partial aggregation, so the zone that
holds a large share of all rows is pre-aggregated inside every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_int_code, parse_plain_double
from ..functions.text import contains_ci, normalize_name, trim_ws
from ..operators.ids import dense_id
from ..sources.sinks import write_table
from ..sources.tables import Tables
from .common import LEVEL_ZONE, SOURCE_VEHICLES

ZONE_KEYS = ["cod_barrio", "cod_distrito", "barrio", "distrito", "ejercicio"]
REGISTRY_COLUMNS = ["ejercicio", "cod_distrito", "distrito", "cod_barrio", "barrio", "tipo_vehiculo",
                    "clasificacion_ambiental", "tipo_carburante", "anio_matriculacion", "contador",
                    "fichero"]
AGE_REFERENCE_YEAR = 2026


# ---------------------------------------------------------------- row rules


def count_col() -> Column:
    """Vehicles on the row; NULL adds 0."""
    return F.coalesce(F.col("contador"), F.lit(0)).cast("long")


def is_eco(c: str = "clasificacion_ambiental") -> Column:
    return contains_ci(c, "ECO")


def is_cero(c: str = "clasificacion_ambiental") -> Column:
    return contains_ci(c, "CERO")


def is_electric(c: str = "tipo_carburante") -> Column:
    return contains_ci(c, "ELECTRICO", "ELÉCTRICO")


def is_hybrid(c: str = "tipo_carburante") -> Column:
    return contains_ci(c, "HIBRIDO", "HÍBRIDO")


def is_plugin(c: str = "tipo_carburante") -> Column:
    return contains_ci(c, "ENCHUFABLE", "PHEV")


def is_car(c: str = "tipo_vehiculo") -> Column:
    return contains_ci(c, "TURISMO")


def registration_year(integer_only: bool = False) -> Column:
    """Registration year as a number, NULL when unknown, unparsable or 0."""
    year = (parse_int_code("anio_matriculacion").cast("double") if integer_only
            else parse_plain_double("anio_matriculacion"))
    return F.when(year != 0, year)


def plain_year() -> Column:
    """Registration year when its text is four digits that don't start with 0, else NULL."""
    text = trim_ws("anio_matriculacion")
    return F.when(text.rlike("^[1-9][0-9]{3}$"), text.try_cast("int"))


def with_codes(registry: DataFrame) -> DataFrame:
    """Add integer codes ``_cod_distrito`` and ``_cod_barrio`` parsed from the text codes."""
    return (registry.withColumn("_cod_distrito", parse_int_code("cod_distrito"))
                    .withColumn("_cod_barrio", parse_int_code("cod_barrio")))


def kept_condition() -> Column:
    """Rows a zone summary keeps: both codes integers and not 0, and barrio not ``--``."""
    return (F.col("_cod_distrito").isNotNull() & F.col("_cod_barrio").isNotNull()
            & (F.col("_cod_distrito") != 0) & (F.col("_cod_barrio") != 0)
            & ~trim_ws("barrio").eqNullSafe(F.lit("--")))


def cleaned(rows: DataFrame) -> DataFrame:
    """Rows of :func:`with_codes` with integer codes and cleaned names.

    Names are trimmed (no-break spaces too) and upper-cased, accents kept;
    NULL names stay NULL and group together.
    """
    return (rows.withColumn("cod_distrito", F.col("_cod_distrito"))
            .withColumn("cod_barrio", F.col("_cod_barrio"))
            .withColumn("distrito", F.upper(trim_ws("distrito")))
            .withColumn("barrio", F.upper(trim_ws("barrio")))
            .drop("_cod_distrito", "_cod_barrio"))


def kept_rows(registry: DataFrame) -> DataFrame:
    """Registry rows tied to a zone, with integer codes and cleaned names."""
    return cleaned(with_codes(registry).where(kept_condition()))


def condensed(registry: DataFrame, *columns: str) -> DataFrame:
    """Vehicles (``contador``) summed by raw columns.

    The registry repeats few spellings, so jobs that only need sums clean each distinct
    combination once instead of every row.
    """
    return registry.groupBy(*columns).agg(F.sum(count_col()).alias("contador"))


def kept_sums(registry: DataFrame, *columns: str) -> DataFrame:
    """:func:`kept_rows` of the registry :func:`condensed` by raw columns.

    A plain filter on the codes would be moved below the sums and parse the codes of every
    registry row.  Rejected combinations therefore lose their sum, and are dropped by that.
    """
    summed = with_codes(condensed(registry, *columns))
    tied = summed.withColumn("contador", F.when(kept_condition(), F.col("contador")))
    return cleaned(tied.where(F.col("contador").isNotNull()))


def rejection_reason() -> Column:
    """First reason a row is dropped from the zone summaries, or NULL when kept."""
    return (F.when(F.col("_cod_distrito").isNull(), F.lit("null_district_code"))
             .when(F.col("_cod_barrio").isNull(), F.lit("null_zone_code"))
             .when((F.col("_cod_distrito") == 0) | (F.col("_cod_barrio") == 0), F.lit("zero_code"))
             .when(trim_ws("barrio") == F.lit("--"), F.lit("placeholder_name")))


def flagged_sum(flag: Column, alias: str) -> Column:
    return F.sum(F.when(flag, count_col()).otherwise(F.lit(0))).cast("long").alias(alias)


def share(num: str, den: str = "total_vehiculos") -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def aged_sums(registry: DataFrame) -> DataFrame:
    """Per zone and registration year text: ``_dated`` vehicles of known age and their summed age ``_age``.

    A row with an unknown year adds to neither.
    """
    sums = kept_sums(registry, *ZONE_KEYS, "anio_matriculacion")
    age = F.lit(AGE_REFERENCE_YEAR) - registration_year()
    return sums.select(*ZONE_KEYS, (age * F.col("contador")).alias("_age"),
                       F.when(age.isNotNull(), F.col("contador")).alias("_dated"))


# ---------------------------------------------------------------- summaries


def dim_vehicles(registry: DataFrame, year: int = 2025) -> DataFrame:
    """One registry year per zone: totals, seven flagged counts, four shares, mean age.

    Kinds of vehicle and registration years are summed apart: their combinations are nearly
    as many as the registry's rows.
    """
    snapshot = registry.where(F.col("ejercicio") == year)
    kinds = kept_sums(snapshot, *ZONE_KEYS, "tipo_vehiculo", "clasificacion_ambiental", "tipo_carburante")
    rows = kinds.unionByName(aged_sums(snapshot), allowMissingColumns=True)
    agg = rows.groupBy(*ZONE_KEYS).agg(
        F.sum(count_col()).cast("long").alias("total_vehiculos"),
        flagged_sum(is_car(), "total_turismos"),
        flagged_sum(is_cero(), "vehiculos_cero"),
        flagged_sum(is_eco(), "vehiculos_eco"),
        flagged_sum(is_eco() | is_cero(), "vehiculos_eco_cero"),
        flagged_sum(is_electric(), "vehiculos_electricos"),
        flagged_sum(is_hybrid(), "vehiculos_hibridos"),
        flagged_sum(is_plugin(), "vehiculos_phev"),
        F.try_divide(F.sum("_age"), F.sum("_dated").cast("double")).alias("antiguedad_media"))
    return agg.select(
        *ZONE_KEYS, "total_vehiculos", "total_turismos", "vehiculos_cero", "vehiculos_eco",
        "vehiculos_eco_cero", "vehiculos_electricos", "vehiculos_hibridos", "vehiculos_phev",
        share("vehiculos_cero").alias("pct_cero"), share("vehiculos_eco").alias("pct_eco"),
        share("vehiculos_eco_cero").alias("pct_eco_cero"),
        share("vehiculos_electricos").alias("pct_electricos"),
        "antiguedad_media",
        F.lit(LEVEL_ZONE).alias("nivel_geografico"), F.lit(SOURCE_VEHICLES).alias("fuente"))


def dim_vehicle_history(registry: DataFrame) -> DataFrame:
    """Every snapshot year per zone: totals, four flagged counts and three shares."""
    summed = kept_sums(registry, *ZONE_KEYS, "clasificacion_ambiental", "tipo_carburante")
    agg = summed.groupBy(*ZONE_KEYS).agg(
        F.sum(count_col()).cast("long").alias("total_vehiculos"),
        flagged_sum(is_eco(), "vehiculos_eco"),
        flagged_sum(is_cero(), "vehiculos_cero"),
        flagged_sum(is_eco() | is_cero(), "vehiculos_eco_cero"),
        flagged_sum(is_electric(), "vehiculos_electricos"))
    return agg.select(*ZONE_KEYS, "total_vehiculos", "vehiculos_eco", "vehiculos_cero",
                      "vehiculos_eco_cero", "vehiculos_electricos",
                      share("vehiculos_eco").alias("pct_eco"), share("vehiculos_cero").alias("pct_cero"),
                      share("vehiculos_electricos").alias("pct_electricos"),
                      F.lit(SOURCE_VEHICLES).alias("fuente"))


def district_ev_share(registry: DataFrame) -> DataFrame:
    """Per district code and year: totals, low-emission and electric counts and shares."""
    agg = kept_rows(registry).groupBy("cod_distrito", "ejercicio").agg(
        F.sum(count_col()).cast("long").alias("total_vehiculos"),
        flagged_sum(is_eco() | is_cero(), "vehiculos_eco_cero"),
        flagged_sum(is_electric(), "vehiculos_electricos"))
    return agg.select("cod_distrito", "ejercicio", "total_vehiculos", "vehiculos_eco_cero",
                      "vehiculos_electricos", share("vehiculos_eco_cero").alias("pct_eco_cero"),
                      share("vehiculos_electricos").alias("pct_electricos"))


def zone_growth(registry: DataFrame) -> DataFrame:
    """Year-over-year change of low-emission vehicles per zone code."""
    per_year = kept_rows(registry).groupBy("cod_barrio", "ejercicio").agg(
        flagged_sum(is_eco() | is_cero(), "vehiculos_eco_cero"))
    prev = per_year.select("cod_barrio", (F.col("ejercicio") + 1).alias("ejercicio"),
                           F.col("vehiculos_eco_cero").alias("prev_eco_cero"))
    joined = per_year.join(prev, ["cod_barrio", "ejercicio"], "left")
    delta = F.col("vehiculos_eco_cero") - F.col("prev_eco_cero")
    return joined.select("cod_barrio", "ejercicio", "vehiculos_eco_cero", "prev_eco_cero",
                         delta.alias("delta"),
                         F.try_divide(delta.cast("double"), F.col("prev_eco_cero")).alias("growth"))


def fleet_age(registry: DataFrame) -> DataFrame:
    """Contador-weighted mean age per zone code and year, with vehicles of unknown age."""
    rows = kept_rows(registry)
    age = F.lit(AGE_REFERENCE_YEAR) - registration_year(integer_only=True)
    usable = age.isNotNull() & F.col("contador").isNotNull()
    return rows.groupBy("cod_barrio", "ejercicio").agg(
        F.try_divide(F.sum(F.when(usable, age * F.col("contador"))),
                     F.sum(F.when(usable, F.col("contador"))).cast("double")).alias("antiguedad_media"),
        F.sum(F.when(age.isNull(), count_col()).otherwise(F.lit(0))).cast("long")
         .alias("vehicles_unknown_age"),
        F.sum(count_col()).cast("long").alias("total_vehiculos"))


def distinct_profiles(registry: DataFrame) -> DataFrame:
    """Distinct (type, label, fuel, registration year) profiles per zone code and year.

    Counted exactly: the distinct aggregate is planned in two levels (group
    plus profile first, then group), so a zone with many rows only ships its
    distinct profiles.  NULL is a value of its own (the profile is a struct).
    """
    parts = ("tipo_vehiculo", "clasificacion_ambiental", "tipo_carburante", "anio_matriculacion")
    profile = F.struct(*[F.upper(trim_ws(c)).alias(c) for c in parts])
    spellings = registry.select(*ZONE_KEYS, *parts).distinct()
    return kept_rows(spellings).groupBy("cod_barrio", "ejercicio").agg(
        F.count_distinct(profile).alias("n_profiles_est"))


def counted_rows(registry: DataFrame, task_rows: int = 2_000_000) -> DataFrame:
    """Every distinct row once, with the number of its copies as ``_copies``.

    Most rows are distinct, and a task keeps its distinct rows in memory.  Parquet packs them so
    tightly that one task can read tens of millions.  The table is therefore read in as many
    slices, by a hash of the whole row, as leave a task about ``task_rows`` rows of each.
    """
    read = registry.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0] or 0
    slices = -(-read // task_rows) or 1
    place = F.pmod(F.xxhash64(*registry.columns), F.lit(slices))
    parts = [registry.where(place == i) for i in range(slices)] if slices > 1 else [registry]
    return reduce(DataFrame.unionAll, [part.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("_copies"))
                                       for part in parts])


def profile_by_year(registry: DataFrame) -> DataFrame:
    """Per snapshot (year, file): rows, vehicles, rejected rows by reason, NULLs, repeats.

    Exact repeats are collapsed first with their multiplicity; the per-file
    counts then weight each distinct row by it, in one pass.
    """
    distinct_rows = counted_rows(registry)
    rows = with_codes(distinct_rows)
    w = F.col("_copies")

    def weighted(cond: Column, alias: str) -> Column:
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("long").alias(alias)

    bad_code = (F.col("_cod_distrito").isNull() | F.col("_cod_barrio").isNull()
                | (F.col("_cod_distrito") == 0) | (F.col("_cod_barrio") == 0))
    unknown_year = registration_year(integer_only=True).isNull()
    return rows.groupBy("ejercicio", "fichero").agg(
        F.sum(w).cast("long").alias("n_rows"),
        F.sum(count_col() * w).cast("long").alias("n_vehicles"),
        weighted(F.col("contador").isNull(), "n_null_contador"),
        weighted(bad_code, "n_bad_code"),
        weighted(F.coalesce(trim_ws("barrio") == F.lit("--"), F.lit(False)), "n_placeholder_name"),
        weighted(F.col("barrio").isNull(), "n_null_barrio"),
        weighted(unknown_year, "n_unknown_reg_year"),
        F.sum(w - 1).cast("long").alias("n_repeat_rows"))


def rejected_rows(registry: DataFrame) -> DataFrame:
    """Rows the zone summaries drop, unchanged, with the first reason that applies."""
    tagged = with_codes(registry).withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNotNull()).select(*REGISTRY_COLUMNS, "reason")


def cohort_renewal(registry: DataFrame) -> DataFrame:
    """How many vehicles of each district and registration year are still there a year later.

    A cohort keeps one row for the first snapshot that it has vanished from, with 0 vehicles.
    Each cohort size is used twice, as this year's and as next year's previous one, so the
    summed sizes are never joined with themselves.
    """
    cohort = ["cod_distrito", "anio_matriculacion"]
    rows = kept_rows(registry).withColumn("anio_matriculacion", plain_year())
    sizes = rows.where(F.col("anio_matriculacion").isNotNull()).groupBy(*cohort, "ejercicio").agg(
        F.sum(count_col()).alias("n"))
    years = sizes.select("ejercicio").distinct()
    nothing = F.lit(None).cast("long")
    both = sizes.select(*cohort, "ejercicio", F.col("n").alias("now"), nothing.alias("before")).unionAll(
        sizes.select(*cohort, F.col("ejercicio") + 1, nothing, "n"))
    pairs = both.groupBy(*cohort, "ejercicio").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    followed = years.select(F.col("ejercicio") + 1).withColumn("_followed", F.lit(True))
    known = pairs.join(years, "ejercicio", "left_semi").join(followed.toDF("ejercicio", "_followed"), "ejercicio", "left")
    now = F.coalesce("now", F.lit(0))
    before = F.when(F.col("_followed"), F.coalesce("before", F.lit(0)))
    return known.select(*cohort, "ejercicio", now.alias("vehiculos"), before.alias("vehiculos_previos"),
                        F.try_divide(now.cast("double"), before).alias("permanencia"))


def fleet_kinds(registry: DataFrame) -> DataFrame:
    """Vehicles per zone, year, type, label, energy and registration year.

    Texts are compared in upper case, without accents and with single spaces.
    """
    summed = condensed(registry, "cod_distrito", "cod_barrio", "barrio", "ejercicio", "tipo_vehiculo",
                       "clasificacion_ambiental", "tipo_carburante", "anio_matriculacion")
    rows = with_codes(summed).where(kept_condition())

    def plain(c: str) -> Column:
        return F.nullif(normalize_name(c, "upper_compat"), F.lit(""))

    rows = rows.select(F.col("_cod_distrito").alias("cod_distrito"), F.col("_cod_barrio").alias("cod_barrio"), "ejercicio",
                       plain("tipo_vehiculo").alias("tipo"), plain("clasificacion_ambiental").alias("_label"),
                       plain("tipo_carburante").alias("_fuel"), plain_year().alias("anio_matriculacion"), "contador")

    label, fuel = F.col("_label"), F.col("_fuel")
    kind = (F.when(label.contains("CERO"), "CERO").when(label.contains("ECO"), "ECO").otherwise(label))
    energy = (F.when(fuel.contains("ENCHUFABLE") | fuel.contains("PHEV"), "ENCHUFABLE")
              .when(fuel.contains("ELECTRICO"), "ELECTRICO").when(fuel.contains("HIBRIDO"), "HIBRIDO").otherwise(fuel))
    return rows.withColumns({"etiqueta": kind, "energia": energy}).groupBy(
        "cod_distrito", "cod_barrio", "ejercicio", "tipo", "etiqueta", "energia", "anio_matriculacion").agg(
        F.sum("contador").alias("vehiculos"))


# ---------------------------------------------------------------- facts and forecast


def fact_vehicle_history(history: DataFrame, geography: DataFrame) -> DataFrame:
    """Zone-year history of known zones only, with distinct ids 1..N."""
    known = history.join(geography.select(F.col("cod_bar").alias("cod_barrio")).distinct(),
                         "cod_barrio", "left_semi")
    fact = known.select(
        F.col("cod_barrio").cast("long").alias("fk_cod_bar"),
        F.col("cod_distrito").cast("long").alias("fk_cod_dis"),
        F.col("ejercicio").alias("anio"), "total_vehiculos", "vehiculos_eco", "vehiculos_cero",
        "vehiculos_eco_cero", "vehiculos_electricos", "pct_eco", "pct_cero", "pct_electricos",
        "barrio", "distrito")
    return dense_id(fact, ["fk_cod_bar", "anio", "fk_cod_dis", "barrio", "distrito"],
                    "id_fact_veh_hist").drop("barrio", "distrito")


def yearly_eco_cero(fact_history: DataFrame) -> DataFrame:
    """y = Σ vehiculos_eco_cero per (fk_cod_bar, anio)."""
    return fact_history.groupBy("fk_cod_bar", "anio").agg(F.sum("vehiculos_eco_cero").alias("y"))


def line_fit(series: DataFrame) -> DataFrame:
    """Per-zone least-squares sums of ``y`` on ``anio``, kept as exact integers.

    The fit is carried as n, Σx, Σy, Σxy, Σx² (decimal, exact) so that a
    prediction is one exact rational number divided once at the end: the
    result does not depend on how rows were partitioned or summed.
    """
    x = F.col("anio").cast("decimal(38,0)")
    y = F.col("y").cast("decimal(38,0)")
    return series.groupBy("fk_cod_bar").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.max_by("y", "anio").alias("y_last"))


def predict(fit: DataFrame, year: Column) -> Column:
    """max(0, a + b × year) of the least-squares line; one year gives that year's value."""
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    t = year.cast("decimal(38,0)")
    den_x = n * sxx - sx * sx
    num = sy * den_x + (n * sxy - sx * sy) * (n * t - sx)
    line = F.try_divide(num.cast("double"), (n * den_x).cast("double"))
    value = F.when(den_x == 0, F.col("y_last").cast("double")).otherwise(line)
    return F.greatest(F.lit(0.0), value)


def forecast(fact_history: DataFrame, years=(2026, 2027, 2028)) -> DataFrame:
    """Forecast low-emission vehicles per zone for each target year (floored at 0)."""
    fit = line_fit(yearly_eco_cero(fact_history))
    targets = fit.withColumn("anio", F.explode(F.array(*[F.lit(int(y)) for y in years])))
    return targets.select("fk_cod_bar", F.col("anio").cast("int").alias("anio"),
                          predict(targets, F.col("anio")).alias("vehiculos_eco_cero_prediccion"))


def backtest(fact_history: DataFrame, holdout: int = 2025) -> DataFrame:
    """Fit on years before ``holdout`` and compare the prediction with the holdout year."""
    series = yearly_eco_cero(fact_history)
    actual = series.where(F.col("anio") == holdout).select("fk_cod_bar", F.col("y").alias("actual"))
    fit = line_fit(series.where(F.col("anio") < holdout))
    joined = fit.join(actual, "fk_cod_bar")
    predicted = predict(joined, F.lit(holdout))
    err = F.abs(predicted - F.col("actual"))
    return joined.select("fk_cod_bar", predicted.alias("predicted"),
                         F.col("actual").cast("long").alias("actual"), err.alias("abs_error"),
                         F.try_divide(err, F.col("actual").cast("double")).alias("rel_error"))


# ---------------------------------------------------------------- jobs (spark, folder)


def build_dim_vehicles(spark: SparkSession, folder: str, year: int = 2025,
                       warehouse: str | None = None) -> DataFrame:
    """One registry year per zone, written as ``dim_vehiculos``."""
    return write_table(dim_vehicles(Tables(spark, folder).vehicle_registry, year),
                       "dim_vehiculos", warehouse)


def build_dim_vehicle_history(spark: SparkSession, folder: str,
                              warehouse: str | None = None) -> DataFrame:
    """All snapshot years per zone, written as ``dim_vehiculos_historico``."""
    return write_table(dim_vehicle_history(Tables(spark, folder).vehicle_registry),
                       "dim_vehiculos_historico", warehouse)


def ev_share_by_district_year(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rolled up to district code and year."""
    return district_ev_share(Tables(spark, folder).vehicle_registry)


def zone_ev_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change in low-emission vehicles per zone code."""
    return zone_growth(Tables(spark, folder).vehicle_registry)


def fleet_age_by_zone_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean vehicle age per zone code and year."""
    return fleet_age(Tables(spark, folder).vehicle_registry)


def approx_distinct_vehicle_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicle profiles per zone code and year."""
    return distinct_profiles(Tables(spark, folder).vehicle_registry)


def registry_profile_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each registry snapshot before cleaning."""
    return profile_by_year(Tables(spark, folder).vehicle_registry)


def registry_rejected_rows(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quarantined registry rows, written as ``registry_rejected_rows``."""
    return write_table(rejected_rows(Tables(spark, folder).vehicle_registry),
                       "registry_rejected_rows", warehouse)


def build_fact_vehicle_history(spark: SparkSession, folder: str,
                               warehouse: str | None = None) -> DataFrame:
    """Zone-year history of known zones, written as ``fact_vehiculos_historico``."""
    from .geography import dim_geography

    t = Tables(spark, folder)
    fact = fact_vehicle_history(dim_vehicle_history(t.vehicle_registry), dim_geography(t.zone_areas))
    return write_table(fact, "fact_vehiculos_historico", warehouse)


def forecast_demand(spark: SparkSession, folder: str, years=(2026, 2027, 2028),
                    warehouse: str | None = None) -> DataFrame:
    """Straight-line forecast per zone, written as ``fact_prediccion_vehiculos``."""
    history = build_fact_vehicle_history(spark, folder, warehouse)
    return write_table(forecast(history, years), "fact_prediccion_vehiculos", warehouse)


def forecast_backtest(spark: SparkSession, folder: str, holdout: int = 2025) -> DataFrame:
    """Forecast fitted on earlier years against the holdout year."""
    from .geography import dim_geography

    t = Tables(spark, folder)
    history = fact_vehicle_history(dim_vehicle_history(t.vehicle_registry), dim_geography(t.zone_areas))
    return backtest(history, holdout)


def name_drift(registry: DataFrame) -> DataFrame:
    """Zone codes whose cleaned zone name differs across rows or snapshots, with each spelling.

    One row per (zone code, year, cleaned name) for codes holding two or more
    distinct names, with the rows and vehicles carrying that spelling.
    """
    rows = kept_rows(registry)
    per_name = rows.groupBy("cod_barrio", "ejercicio", "barrio").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(count_col()).cast("long").alias("n_vehicles"))
    drifting = (per_name.groupBy("cod_barrio").agg(F.count_distinct(F.coalesce("barrio", F.lit(""))).alias("_n"))
                .where(F.col("_n") > 1).select("cod_barrio"))
    return per_name.join(drifting, "cod_barrio", "left_semi")


def registry_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each zone code's name across registry rows and snapshots."""
    return name_drift(Tables(spark, folder).vehicle_registry)


def fleet_renewal_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration-year cohort followed through the yearly snapshots, by district."""
    return cohort_renewal(Tables(spark, folder).vehicle_registry)


def fleet_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts per zone, year and kind of vehicle."""
    return fleet_kinds(Tables(spark, folder).vehicle_registry)
