"""Full refreshes: rebuild bronze, a dimension and a fact from every raw file."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.text import iso_date, leading_date
from brisa.operators import bronze, quality, silver
from brisa.plans.steps import side_by_side
from brisa.schemas import BALANCE, FACT_GENERATION_COLUMNS, FACT_WEATHER_COLUMNS, PERIOD
from brisa.sinks.tables import Warehouse


@dataclass
class RefreshResult:
    fact: DataFrame
    dimension: DataFrame
    quarantine: DataFrame
    unexpected_sizes: DataFrame | None = None


def full_refresh_balance(wh: Warehouse, docs: DataFrame, feeds: DataFrame | None = None,
                         loaded_at: dt.datetime | None = None) -> RefreshResult:
    """Rebuild balance bronze, the technology dimension and the generation
    fact from ``docs`` (every balance file, read with a declared schema).

    Bronze is written first and silver is derived from the written bronze,
    which also cuts the lineage back to the JSON scan; the silver tables
    are then written side by side.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    flat = bronze.flatten_balance(docs, loaded_at)
    stored = wh.overwrite(flat, "bronze_balance", period_from=leading_date("datetime"))
    fact_rows = silver.fact_generation(stored).select(*FACT_GENERATION_COLUMNS)
    steps = [
        lambda: wh.overwrite(fact_rows, "fact_generation", period_from=F.col("fecha")),
        lambda: wh.overwrite(silver.dim_technology_from_docs(docs), "dim_technology"),
        lambda: wh.overwrite(silver.quarantine_balance(stored), "quarantine_balance"),
    ]
    if feeds is not None:
        steps.append(lambda: wh.overwrite(quality.unexpected_file_sizes(docs, stored, feeds, BALANCE),
                                          "unexpected_file_sizes"))
    fact, dim, quarantine, *sizes = side_by_side(*steps)
    return RefreshResult(fact, dim, quarantine, sizes[0] if sizes else None)


def full_refresh_weather(wh: Warehouse, records: DataFrame, loaded_at: dt.datetime | None = None,
                         keep_extra: bool = True) -> RefreshResult:
    """Rebuild weather bronze (undeclared fields kept), the station dimension
    and the weather fact from every weather record."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    flat = bronze.flatten_weather(records, loaded_at, keep_extra=keep_extra)
    stored = wh.overwrite(flat, "bronze_weather", period_from=iso_date("fecha"), arranged=True)
    fact_rows = silver.fact_weather(stored, wh.period_of("fact_weather", F.col("fecha"))).select(*FACT_WEATHER_COLUMNS, PERIOD)
    fact, dim, quarantine = side_by_side(
        lambda: wh.overwrite(fact_rows, "fact_weather", period_from=F.col("fecha"), arranged=True),
        lambda: wh.overwrite(silver.dim_station(stored), "dim_station"),
        lambda: wh.overwrite(silver.quarantine_weather(stored), "quarantine_weather"),
    )
    return RefreshResult(fact, dim, quarantine)
