"""Withdraws weather files that turned out faulty after they were loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.text import iso_date
from brisa.operators import silver
from brisa.operators.lake import check_range
from brisa.schemas import FACT_WEATHER_COLUMNS, PERIOD
from brisa.sinks.tables import Warehouse


def retract_weather_files(wh: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Remove what the weather files of an inclusive range of file days brought,
    and restore what they had replaced as far as bronze still holds it; returns
    the weather fact.

    Only periods that hold a withdrawn row are rewritten. Bronze comes last: a
    run that stopped before it still finds the rows, so a rerun completes it.
    """
    check_range(first_day, last_day)
    withdrawn = F.coalesce(F.col("file_day").between(F.lit(first_day), F.lit(last_day)), F.lit(False))
    stored = silver.with_file_day(wh.read("bronze_weather"))
    periods = wh.touched(stored.where(withdrawn), "bronze_weather", iso_date("fecha"))
    if periods:
        kept = silver.with_file_day(wh.read("bronze_weather", periods)).where(~withdrawn)
        fact = silver.fact_weather(kept, wh.period_of("fact_weather", F.col("fecha"))).select(*FACT_WEATHER_COLUMNS, PERIOD)
        wh.replace_periods(fact, "fact_weather", F.col("fecha"), periods, arranged=True)
        wh.overwrite(silver.dim_station(stored.where(~withdrawn)), "dim_station")
        # Stored periods are read one after the other, so their rows can stay where they are.
        wh.replace_periods(kept.drop("file_day"), "bronze_weather", iso_date("fecha"), periods, arranged=True)
    return wh.read("fact_weather")
