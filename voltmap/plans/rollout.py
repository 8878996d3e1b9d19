"""Charger rollout: spend a budget on the zones that need chargers most, and judge the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.running import running_total
from .decision import PAYBACK_DEFAULTS


def plan_rollout(payback: DataFrame, budget: float | None = None,
                 price: int = PAYBACK_DEFAULTS["install"]) -> DataFrame:
    """Chargers that each zone gets when zones buy theirs in order of score until the budget is spent.

    ``payback`` is the payback model.  The default budget is half of what all its chargers cost.
    Every charger costs the same, so a zone gets what the zones before it leave of the number of
    chargers that the budget buys.
    """
    money = F.lit(budget).cast("decimal(38,2)") if budget is not None else F.sum("inversion_total") / 2
    affordable = payback.agg(F.greatest(F.floor(money / price), F.lit(0)).cast("long").alias("_affordable"))
    order = [F.col("scoring").desc_nulls_last(), F.col("fk_cod_bar").asc()]
    rows = payback.select("fk_cod_bar", "nombre_barrio", "nombre_distrito", "scoring", "puntos")
    ranked = running_total(rows, order, "puntos", "_wanted", "orden").crossJoin(bounded_broadcast(affordable))
    funded = F.greatest(F.least(F.col("puntos"), F.col("_affordable") - F.col("_wanted") + F.col("puntos")), F.lit(0))
    state = (F.when(funded == F.col("puntos"), "completo").when(funded == 0, "sin_fondos").otherwise("parcial"))
    return ranked.select(
        F.col("orden").cast("int").alias("orden"), "fk_cod_bar", "nombre_barrio", "nombre_distrito", "scoring", "puntos",
        funded.cast("int").alias("puntos_financiados"), (funded * price).cast("decimal(16,0)").alias("inversion_financiada"),
        (F.least("_wanted", "_affordable") * price).cast("decimal(18,0)").alias("inversion_acumulada"),
        state.alias("estado"))


def place_in_tracts(plan: DataFrame, tracts: DataFrame) -> DataFrame:
    """Each zone's funded chargers spread over its census tracts by population density.

    ``tracts`` has nexo, fk_cod_bar and densidad_habitantes_ha.  Every tract gets the whole
    part of its share; the chargers left over go to the largest fractions.  A zone holds a few dozen
    tracts, so its window is small.
    """
    zone = Window.partitionBy("fk_cod_bar")
    density = F.greatest(F.coalesce("densidad_habitantes_ha", F.lit(0.0)), F.lit(0.0))
    weighted = tracts.select("fk_cod_bar", "nexo", density.alias("_density"))
    even = F.sum("_density").over(zone) == 0
    weighted = weighted.withColumn("_weight", F.when(even, F.lit(1.0)).otherwise(F.col("_density")))
    weighted = weighted.withColumn("_all", F.sum("_weight").over(zone))
    chargers = F.col("puntos_financiados")
    shares = plan.select("fk_cod_bar", "puntos_financiados").join(weighted, "fk_cod_bar", "left").withColumn(
        "cuota", chargers * F.col("_weight") / F.col("_all"))
    # A share that is whole but for rounding must not lose a charger to its neighbours.
    whole = F.floor(F.col("cuota") + 1e-9)
    shares = shares.withColumns({"_whole": whole, "_left": F.greatest(F.col("cuota") - whole, F.lit(0.0))})
    by_fraction = zone.orderBy(F.round("_left", 9).desc(), "nexo")
    extra = F.row_number().over(by_fraction) <= chargers - F.sum("_whole").over(zone)
    placed = F.when(F.col("nexo").isNull(), chargers).otherwise(F.col("_whole") + extra.cast("int"))
    return shares.select("fk_cod_bar", "nexo", "cuota", placed.cast("int").alias("puntos"))


def access_by_income(scorecard: DataFrame, chargers: DataFrame, plan: DataFrame, groups: int = 5) -> DataFrame:
    """Charging units per thousand low-emission vehicles, before and after the rollout, by income group.

    Zones are ordered by income and cut into equal groups, 1 being the poorest; zones of unknown
    income form a group without a number.
    """
    units = chargers.groupBy(F.col("cod_bar").cast("long").alias("fk_cod_bar")).agg(F.sum("numero_equipos").alias("_units"))
    planned = plan.select("fk_cod_bar", F.col("puntos_financiados").alias("_planned"))
    zones = scorecard.select("fk_cod_bar", "renta_media", "demanda_ev").join(units, "fk_cod_bar", "left").join(
        planned, "fk_cod_bar", "left").withColumn("_one", F.lit(1))
    known = running_total(zones.where("renta_media IS NOT NULL"), [F.col("renta_media"), F.col("fk_cod_bar")],
                          "_one", "_total", "_place").drop("_total")
    size = known.agg(F.count(F.lit(1)).alias("_known"))
    grouped = known.crossJoin(bounded_broadcast(size)).withColumn(
        "grupo", F.expr(f"({groups} * _place + _known - 1) div _known").cast("int"))
    columns = ["grupo", "renta_media", "demanda_ev", "_units", "_planned"]
    unknown = zones.where("renta_media IS NULL").withColumn("grupo", F.lit(None).cast("int"))
    sums = grouped.select(*columns).unionAll(unknown.select(*columns)).groupBy("grupo").agg(
        F.count(F.lit(1)).alias("n_zonas"), F.min("renta_media").alias("renta_min"), F.max("renta_media").alias("renta_max"),
        F.coalesce(F.sum("demanda_ev"), F.lit(0.0)).alias("vehiculos"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("equipos"), F.coalesce(F.sum("_planned"), F.lit(0)).alias("equipos_plan"))
    return sums.select(
        "*", F.try_divide(1000.0 * F.col("equipos"), F.col("vehiculos")).alias("por_mil_antes"),
        F.try_divide(1000.0 * (F.col("equipos") + F.col("equipos_plan")), F.col("vehiculos")).alias("por_mil_despues"))
