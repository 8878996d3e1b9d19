"""Shared parameters of the table-building jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def today() -> str:
    """Run date in ``YYYY-MM-DD`` form, UTC."""
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def run_date_col(run_date: str | None) -> Column:
    return F.lit(run_date or today()).cast("date")


#: Lineage labels stamped on the published tables: source of the charging
#: sites, of the vehicle registry and of the housing report; geographic level;
#: how housing rows were tied to zones.
SOURCE_CHARGERS = "Ayuntamiento de Madrid"
SOURCE_VEHICLES = "Padrón de vehículos - Ayuntamiento de Madrid"
SOURCE_HOUSING = "Ayuntamiento de Madrid (CSEBD) - Viviendas por régimen de tenencia y superficie útil"
LEVEL_ZONE = "barrio"
HOUSING_METHOD = "directo_desde_CSEBD_barrio"
