"""Indicators for dashboards: every zone, every district and the city, by month and by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts of what is there at a time: they add up over zones, but not over months.
STOCKS = ["total_vehiculos", "vehiculos_electricos", "viv_total", "total_equipos_recarga", "potencia_total_kw"]


def dashboard(fact: DataFrame) -> DataFrame:
    """Main indicators per place and period from the scored wide fact.

    Months are summed once for all three kinds of place.  Years are then built from those few rows:
    a year's stock is the mean of its months, while NO2 and scores are means over all days and
    zone months.
    """
    days = F.when(F.col("no2_media_mes_barrio_weighted").isNotNull(), F.col("dias_validos_no2"))
    place = ["nivel", "fk_cod_dis", "fk_cod_bar"]
    period = ["anio", "mes"]
    months = fact.groupingSets(
        [[*period, "fk_cod_dis", "fk_cod_bar"], [*period, "fk_cod_dis"], period], *period, "fk_cod_dis", "fk_cod_bar").agg(
        F.grouping_id().alias("_level"), *[F.sum(c).cast("double").alias(c) for c in STOCKS],
        F.sum(F.col("no2_media_mes_barrio_weighted") * days).alias("_no2"), F.sum(days).alias("_days"),
        F.sum("scoring_final_prioridad").alias("_score"), F.count("scoring_final_prioridad").alias("_scored"))
    level = F.when(F.col("_level") == 0, "barrio").when(F.col("_level") == 1, "distrito").otherwise("ciudad")
    both = months.withColumn("nivel", level).groupingSets([[*place, *period], [*place, "anio"]], *place, *period).agg(
        *[F.avg(c).alias(c) for c in STOCKS], *[F.sum(c).alias(c) for c in ("_no2", "_days", "_score", "_scored")])
    return both.select(
        *place, *period, *STOCKS, F.try_divide("vehiculos_electricos", "total_vehiculos").alias("pct_electricos"),
        F.try_divide("_no2", "_days").alias("no2_medio"), F.try_divide("_score", "_scored").alias("scoring_medio"))
