"""Which traits of a zone go along with a high share of low-emission vehicles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Traits of the demography fact that the fit explains the share by.
TRAITS = ["renta_media_hogar", "indice_juventud", "indice_envejecimiento", "indice_dependencia", "pct_alquiler_principal"]


def adoption_drivers(demographics: DataFrame, history: DataFrame, year: int = 2025) -> DataFrame:
    """Correlation and least-squares coefficient of each trait with the low-emission share.

    Share and traits are scaled to mean 0 and standard deviation 1, so units don't matter.
    Spark adds up the correlations, and only they, a matrix of six by six, are solved on the driver.
    A constant trait or share has no correlation, and without a unique fit there are no
    coefficients.
    """
    share = history.where(F.col("anio") == year).groupBy("fk_cod_bar").agg(
        F.try_divide(F.sum("vehiculos_eco_cero").cast("double"), F.sum("total_vehiculos")).alias("y"))
    columns = [*TRAITS, "y"]
    cases = demographics.join(share, "fk_cod_bar").select(*columns).dropna()
    spread = cases.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.stddev_pop(c).alias(f"std_{c}") for c in columns],
                       *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in columns], F.count(F.lit(1)).alias("n")).first()
    varies = np.array([bool(spread[f"varies_{c}"]) for c in columns])
    scaled = {c: (F.col(c) - spread[f"mean_{c}"]) / spread[f"std_{c}"] for c, v in zip(columns, varies) if v}
    pairs = [(a, b) for i, a in enumerate(scaled) for b in list(scaled)[i + 1:]]
    together = cases.agg(F.lit(1), *[F.avg(scaled[a] * scaled[b]).alias(f"{a} {b}") for a, b in pairs]).first()
    matrix = np.where(np.outer(varies, varies), np.eye(len(columns)), np.nan)
    for a, b in pairs:
        i, j = columns.index(a), columns.index(b)
        matrix[i, j] = matrix[j, i] = together[f"{a} {b}"]
    traits, with_y = matrix[:-1, :-1], matrix[:-1, -1]
    solved = varies.all() and np.linalg.matrix_rank(traits, tol=1e-9) == len(TRAITS)
    weights = np.linalg.solve(traits, with_y) if solved else [None] * len(TRAITS)
    explained = float(weights @ with_y) if solved else None
    rows = [(trait, spread["n"], None if np.isnan(r) else float(r), None if w is None else float(w), explained)
            for trait, r, w in zip(TRAITS, with_y, weights)]
    return cases.sparkSession.createDataFrame(
        rows, "rasgo string, n_zonas long, correlacion double, coeficiente double, r2 double")
