"""Decision layer: priority score, yearly scorecard, top zones and the payback model.

Score: within each month every criterion is min-max scaled over the zones
(0.5 when all equal, NULL stays NULL), cost criteria are inverted, and the
score is 100 × the weighted mean of the non-NULL scaled criteria.  Period
minima and maxima are a grouped aggregate joined back by month, not a window
holding a month's zones in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Higher-is-better criteria of the score, by name, as expressions over the wide fact.
BENEFIT_CRITERIA = {
    "demand": lambda: F.col("vehiculos_eco") + F.col("vehiculos_cero"),
    "rental": lambda: F.col("pct_alquiler_principal"),
    "income": lambda: F.col("renta_media_hogar"),
    "traffic": lambda: F.col("trafico_medio_laborable"),
    "youth": lambda: F.col("indice_juventud"),
}
#: Higher-is-worse criteria: existing chargers, none counted as 0.
COST_CRITERIA = {"chargers": lambda: F.coalesce(F.col("num_puntos_recarga"), F.lit(0))}
NO2_CRITERION = {"no2": lambda: F.col("no2_media_mes_barrio")}

#: Payback parameters: kW per charger, kW per vehicle, public-coverage factor,
#: installation and yearly upkeep per charger (EUR), kWh per session, price and
#: cost per kWh (EUR).
PAYBACK_DEFAULTS = {"kw_charger": 11.0, "kw_vehicle": 1.3, "coverage": 0.5, "install": 10000,
                    "upkeep": 800, "kwh_session": 14.8, "price": 0.45, "cost": 0.15}


def _scaled(x: Column, lo: Column, hi: Column, cost: bool) -> Column:
    s = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
        (x - lo) / (hi - lo))
    return (F.lit(1.0) - s) if cost else s


def _criteria(benefit: dict, cost: dict) -> dict:
    return {**{k: (v, False) for k, v in benefit.items()}, **{k: (v, True) for k, v in cost.items()}}


def scaled_criteria(fact: DataFrame, crit: dict, period: str = "fk_id_tiempo") -> DataFrame:
    """``id_fact``, ``period`` and one min-max scaled column ``_s_<name>`` per criterion."""
    values = fact.select("id_fact", period, *[v().cast("double").alias(f"_x_{k}") for k, (v, _) in crit.items()])
    bounds = values.groupBy(period).agg(*[f(f"_x_{k}").alias(f"_{n}_{k}") for k in crit
                                          for f, n in ((F.min, "lo"), (F.max, "hi"))])
    j = values.join(bounds, period)
    return j.select("id_fact", period, *[
        _scaled(F.col(f"_x_{k}"), F.col(f"_lo_{k}"), F.col(f"_hi_{k}"), is_cost).alias(f"_s_{k}")
        for k, (_, is_cost) in crit.items()])


def weighted_score(crit: dict, weights: dict | None) -> Column:
    """100 × weighted mean of the non-NULL scaled criteria; NULL when all are NULL."""
    weights = {k: float((weights or {}).get(k, 1.0)) for k in crit}
    num, den = F.lit(0.0), F.lit(0.0)
    for k in crit:
        s = F.col(f"_s_{k}")
        num = num + F.coalesce(s * weights[k], F.lit(0.0))
        den = den + F.when(s.isNotNull(), F.lit(weights[k])).otherwise(F.lit(0.0))
    return F.lit(100.0) * F.try_divide(num, F.when(den > 0, den))


def _score(fact: DataFrame, benefit: dict, cost: dict, weights: dict | None, period: str,
           alias: str) -> DataFrame:
    crit = _criteria(benefit, cost)
    return scaled_criteria(fact, crit, period).select("id_fact", weighted_score(crit, weights).alias(alias))


def priority_score(fact: DataFrame, weights: dict | None = None, period: str = "fk_id_tiempo") -> DataFrame:
    """Score 0-100 per fact row, without and with NO2 as a further criterion.

    All criteria are scaled in one pass (one grouped min/max per period, joined
    back); both scores are columns of the same projection.
    """
    with_no2 = _criteria({**BENEFIT_CRITERIA, **NO2_CRITERION}, COST_CRITERIA)
    without = _criteria(BENEFIT_CRITERIA, COST_CRITERIA)
    scaled = scaled_criteria(fact, with_no2, period)
    keys = fact.select("id_fact", "fk_cod_bar")
    return keys.join(scaled, "id_fact").select(
        "id_fact", "fk_cod_bar", period,
        weighted_score(without, weights).alias("scoring_final_prioridad"),
        weighted_score(with_no2, weights).alias("scoring_con_no2"))


def fact_scores(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Score fact: keys of the wide fact with both scores."""
    return fact.select("id_fact", "fk_cod_bar", "fk_cod_dis", "fk_id_tiempo", "anio", "mes").join(
        scores.select("id_fact", "scoring_final_prioridad", "scoring_con_no2"), "id_fact")


def scored_fact(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """The wide fact with ``scoring_final_prioridad`` filled from the scores."""
    return fact.drop("scoring_final_prioridad").join(
        scores.select("id_fact", "scoring_final_prioridad"), "id_fact", "left")


def zone_scorecard(fact: DataFrame, year: int = 2025) -> DataFrame:
    """Yearly means per zone; only the charger count defaults (to 0)."""
    rows = fact.where(F.col("anio") == year)
    return rows.groupBy("fk_cod_bar", "nombre_barrio", "nombre_distrito", "fk_cod_dis").agg(
        F.avg("scoring_final_prioridad").alias("scoring_final"),
        F.avg(F.col("vehiculos_eco") + F.col("vehiculos_cero")).alias("demanda_ev"),
        F.avg("pct_alquiler_principal").alias("pct_alquiler"),
        F.avg("renta_media_hogar").alias("renta_media"),
        F.avg("trafico_medio_laborable").alias("trafico_medio"),
        F.avg("indice_juventud").alias("indice_juventud"),
        F.coalesce(F.avg("num_puntos_recarga"), F.lit(0.0)).alias("num_puntos_recarga"),
        F.avg("no2_media_mes_barrio").alias("no2_medio"),
        F.avg("vehiculos_electricos").alias("vehiculos_electricos"),
        F.avg("total_vehiculos").alias("total_vehiculos"))


def _round_dec(c: Column, scale: int, precision: int) -> Column:
    """Round half away from zero, then type as ``decimal(precision, scale)``."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def top_k(df: DataFrame, score: str, k: int, tie: str = "fk_cod_bar") -> DataFrame:
    """First ``k`` rows by ``score`` descending (NULL last), ties by ``tie``, with ``rank_no``.

    ``orderBy().limit(k)`` plans as a take-ordered (per-task top-k, then a
    merge of k rows per task); the rank window then runs over those k rows only.
    """
    best = df.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc())
    return best.withColumn("rank_no", F.row_number().over(w).cast("int"))


def top_zones(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Ten zones with the highest yearly score, shown to two decimals."""
    best = top_k(scorecard, "scoring_final", k)
    return best.select("rank_no", "fk_cod_bar", "nombre_barrio", "nombre_distrito",
                       _round_dec(F.col("scoring_final"), 2, 10).alias("scoring"))


def top_zones_month(scores: DataFrame, geography: DataFrame, month: int = 1, k: int = 10) -> DataFrame:
    """Ten zones with the highest score in ``month``, with both scores and names."""
    names = geography.select(F.col("cod_bar").cast("long").alias("fk_cod_bar"), "nombre_barrio",
                             "nombre_distrito")
    rows = scores.where(F.col("mes") == month).join(names, "fk_cod_bar")
    best = top_k(rows, "scoring_final_prioridad", k)
    return best.select("rank_no", "fk_cod_bar", "nombre_barrio", "nombre_distrito",
                       _round_dec(F.col("scoring_final_prioridad"), 2, 10).alias("scoring"),
                       _round_dec(F.col("scoring_con_no2"), 2, 10).alias("scoring_no2"))


def payback_model(scorecard: DataFrame, forecast: DataFrame, year: int = 2028,
                  params: dict | None = None) -> DataFrame:
    """Chargers needed, investment, yearly margin and break-even years per zone.

    Every output is computed from unrounded inputs and rounded once at the end.
    """
    p = {**PAYBACK_DEFAULTS, **(params or {})}
    kwh_margin = float(Decimal(str(p["price"])) - Decimal(str(p["cost"])))
    fc = forecast.where(F.col("anio") == year).select(
        "fk_cod_bar", F.col("vehiculos_eco_cero_prediccion").alias("_ve"))
    j = scorecard.join(fc, "fk_cod_bar")
    ve, share, score = F.col("_ve"), F.col("pct_alquiler"), F.col("scoring_final")
    need = F.ceil(ve * share * F.lit(p["coverage"]) * F.lit(p["kw_vehicle"]) / F.lit(p["kw_charger"]))
    puntos = F.coalesce(F.greatest(F.lit(1), need), F.lit(1)).cast("int")
    sessions = F.lit(2.0) + F.lit(4.0) * score / F.lit(100.0)
    invest = puntos.cast("long") * F.lit(p["install"])
    margin = puntos * (sessions * F.lit(p["kwh_session"]) * F.lit(365.0) * F.lit(kwh_margin) - F.lit(p["upkeep"]))
    be = F.try_divide(invest.cast("double"), F.when(margin != 0, margin))
    return j.select(
        "fk_cod_bar", "nombre_barrio", "nombre_distrito",
        _round_dec(score, 3, 10).alias("scoring"), _round_dec(ve, 0, 14).alias("ve_2028"),
        _round_dec(F.lit(100.0) * share * F.lit(p["coverage"]), 1, 6).alias("pct_publica"),
        puntos.alias("puntos"), _round_dec(sessions, 1, 6).alias("recargas_dia"),
        invest.cast("decimal(14,0)").alias("inversion_total"),
        _round_dec(margin, 0, 16).alias("margen_anual"), _round_dec(be, 2, 10).alias("break_even_anios"))


#: Names of the criteria in reports.
CRITERION_NAMES = {"demand": "demanda_ev", "rental": "pct_alquiler_principal", "income": "renta_media_hogar",
                   "traffic": "trafico_medio_laborable", "youth": "indice_juventud", "chargers": "num_puntos_recarga"}


def score_parts(fact: DataFrame, year: int = 2025, weights: dict | None = None,
                period: str = "fk_id_tiempo") -> DataFrame:
    """What each criterion adds to a zone's yearly score, beside its mean over all zones."""
    crit = _criteria(BENEFIT_CRITERIA, COST_CRITERIA)
    weights = {k: float((weights or {}).get(k, 1.0)) for k in crit}
    rows = fact.where(F.col("anio") == year)
    scaled = rows.select("id_fact", "fk_cod_bar").join(scaled_criteria(rows, crit, period), "id_fact")
    used = sum(F.when(F.col(f"_s_{k}").isNotNull(), w).otherwise(0.0) for k, w in weights.items())
    parts = F.array(*[F.struct(
        F.lit(CRITERION_NAMES[k]).alias("criterio"), F.col(f"_s_{k}").isNotNull().alias("_known"),
        F.try_divide(100.0 * w * F.coalesce(f"_s_{k}", F.lit(0.0)), used).alias("_points")) for k, w in weights.items()])
    zones = scaled.select("fk_cod_bar", F.inline(parts)).groupBy("fk_cod_bar", "criterio").agg(
        F.count_if("_known").alias("meses_con_dato"), F.avg("_points").alias("puntos"))
    city = zones.groupBy("criterio").agg(F.avg("puntos").alias("puntos_ciudad"))
    return zones.join(city, "criterio").select("fk_cod_bar", "criterio", "meses_con_dato", "puntos", "puntos_ciudad")


def weight_sensitivity(fact: DataFrame, year: int = 2025, factors=(0.0, 2.0), k: int = 10,
                       period: str = "fk_id_tiempo") -> DataFrame:
    """How each zone's yearly rank moves when one criterion's weight is scaled.

    The scaled criteria are computed once; every scenario (one criterion's
    weight times a factor, the others 1) is a further column of the same
    projection, averaged per zone over the year.  Ranks are taken within each
    scenario over the zones (one row per zone of the geography).
    """
    crit = _criteria(BENEFIT_CRITERIA, COST_CRITERIA)
    scenarios = [("base", None, 1.0, {})] + [
        (f"{c}_x{f:g}", c, float(f), {c: float(f)}) for c in crit for f in factors]
    scaled = scaled_criteria(fact.where(F.col("anio") == year), crit, period)
    scored = scaled.select("id_fact", *[weighted_score(crit, w).alias(f"_sc_{i}")
                                        for i, (_, _, _, w) in enumerate(scenarios)])
    zones = fact.select("id_fact", "fk_cod_bar").join(scored, "id_fact")
    means = zones.groupBy("fk_cod_bar").agg(*[F.avg(f"_sc_{i}").alias(f"_sc_{i}")
                                              for i in range(len(scenarios))])
    rows = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(c).cast("string").alias("criterion"),
                              F.lit(f).alias("weight_factor"), F.col(f"_sc_{i}").alias("scoring"))
                     for i, (name, c, f, _) in enumerate(scenarios)])
    long = means.select("fk_cod_bar", F.inline(rows))
    order = Window.partitionBy("scenario").orderBy(F.col("scoring").desc_nulls_last(), F.col("fk_cod_bar"))
    ranked = long.withColumn("rank_no", F.row_number().over(order).cast("int"))
    base = ranked.where(F.col("scenario") == "base").select("fk_cod_bar", F.col("rank_no").alias("base_rank_no"))
    out = ranked.where(F.col("scenario") != "base").join(base, "fk_cod_bar")
    return out.select("scenario", "criterion", "weight_factor", "fk_cod_bar", "scoring", "rank_no",
                      "base_rank_no", (F.col("base_rank_no") - F.col("rank_no")).alias("rank_gain"),
                      (F.col("rank_no") <= k).alias("in_top"), (F.col("base_rank_no") <= k).alias("was_top"))


def payback_by_year(scorecard: DataFrame, forecast: DataFrame, years=(2026, 2027, 2028),
                    params: dict | None = None) -> DataFrame:
    """The payback model for every forecast year, side by side (``anio`` added)."""
    parts = [payback_model(scorecard, forecast, y, params).withColumn("anio", F.lit(int(y)))
             for y in years]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("ve_2028", "ve_forecast").select(
        "anio", *["ve_forecast" if c == "ve_2028" else c for c in parts[0].columns if c != "anio"])
