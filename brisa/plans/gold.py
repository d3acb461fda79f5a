"""Gold build: the mart and the calendar from silver, then the data checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.operators import gold, quality, silver
from brisa.sinks.tables import SchemaChanged, Warehouse, publish_model


class QualityCheckFailed(RuntimeError):
    """A data check found violations; the report table says which."""


SILVER = {
    quality.DIM_TECHNOLOGY: "dim_technology",
    quality.FACT_GENERATION: "fact_generation",
    quality.DIM_STATION: "dim_station",
    quality.FACT_WEATHER: "fact_weather",
}


@dataclass
class GoldResult:
    mart: DataFrame
    calendar: DataFrame
    report: DataFrame


def _failures(report: DataFrame) -> list[tuple]:
    # A report holds one small row per check.
    return [tuple(r) for r in report.where(~F.col("passed")).select(
        "table_name", "check_name", "column_name", "failures").collect()]


def _checked_silver(wh: Warehouse, fail_on_violation: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """The silver tables and their check results, kept as a table. Bad silver
    stops the run before anything is built from it."""
    tables = {name: wh.read(table) for name, table in SILVER.items()}
    report = wh.overwrite(quality.quality_report(tables), "silver_report")
    if fail_on_violation:
        fail_on_violations(report)
    return tables, report


def _full_report(wh: Warehouse, silver_report: DataFrame, mart: DataFrame) -> DataFrame:
    """The silver results with those of the mart, stored; silver is not scanned again."""
    return wh.overwrite(silver_report.unionByName(quality.table_checks(quality.MART, mart)), "quality_report")


def build_gold(wh: Warehouse, fail_on_violation: bool = True) -> GoldResult:
    """Test silver, rebuild the mart and the calendar, write the quality report,
    then fail on any violation (after the writes, so the failing tables can be
    inspected)."""
    tables, silver_report = _checked_silver(wh, fail_on_violation)
    enriched = gold.enrich_generation(tables[quality.FACT_GENERATION], tables[quality.DIM_TECHNOLOGY])
    mart_rows = gold.daily_mart(gold.daily_energy(enriched), gold.daily_weather(tables[quality.FACT_WEATHER]))
    mart = wh.overwrite(mart_rows, "mart")
    calendar = wh.overwrite(gold.dim_date(mart), "dim_date")
    report = _full_report(wh, silver_report, mart)
    if fail_on_violation:
        fail_on_violations(report)
    return GoldResult(mart, calendar, report)


def publish_models(wh: Warehouse, fail_on_violation: bool = True) -> DataFrame:
    """Test silver, publish the staging and intermediate views and the mart
    table, then test the mart. Returns per model how it is served, its rows as
    read back and its failed checks.

    Silver that fails a check publishes nothing. A mart that fails one is
    written all the same, for inspection, and then fails the run.
    """
    spark = wh.spark
    tables, silver_report = _checked_silver(wh)
    staged = {name: publish_model(wh, silver.staging_projection(df, name), "staging", f"stg_{name}")
              for name, df in tables.items()}
    enriched = gold.enrich_generation(staged[quality.FACT_GENERATION], staged[quality.DIM_TECHNOLOGY])
    energy = publish_model(wh, gold.daily_energy(enriched), "intermediate", "int_energia_diaria")
    weather = publish_model(wh, gold.daily_weather(staged[quality.FACT_WEATHER]), "intermediate", "int_clima_diario")
    mart = publish_model(wh, gold.daily_mart(energy, weather), "gold", quality.MART)

    wh.overwrite(gold.dim_date(mart), "dim_date")
    report = _full_report(wh, silver_report, mart)
    failed = [table for table, *_ in _failures(report)]
    if fail_on_violation:
        fail_on_violations(report)
    views = [("staging", f"stg_{name}", failed.count(name)) for name in tables]
    views += [("intermediate", name, 0) for name in ("int_energia_diaria", "int_clima_diario")]
    published = [(layer, name, "view", spark.table(name), n) for layer, name, n in views]
    published.append(("gold", quality.MART, "table", mart, failed.count(quality.MART)))
    return reduce(DataFrame.unionByName, [
        quality.row_count(df).select(F.lit(layer).alias("layer"), F.lit(name).alias("model"), F.lit(kind).alias("kind"),
                                     F.col("rows").alias("row_count"), F.lit(n).cast("bigint").alias("failed_checks"))
        for layer, name, kind, df, n in published])


def replace_mart(wh: Warehouse, mart: DataFrame, replace_schema: bool) -> DataFrame:
    """Overwrite the stored mart, whose columns may change only with
    ``replace_schema``; returns whether that was accepted and, per column of the
    table as it then stands, its non-NULL values."""
    try:
        stored, accepted = wh.overwrite(mart, "mart", replace_schema=replace_schema), True
    except SchemaChanged:
        stored, accepted = wh.read("mart"), False
    return quality.null_counts("mart", stored, stored.columns).select(
        F.lit(replace_schema).alias("replace_schema"), F.lit(accepted).alias("accepted"), "column_name",
        (F.col("rows") - F.col("nulls")).alias("filled"))


def fail_on_violations(report: DataFrame) -> None:
    failed = _failures(report)
    if failed:
        raise QualityCheckFailed(f"data checks failed: {failed}")


def orphan_dates(wh: Warehouse) -> DataFrame:
    """Stored mart dates missing from the stored calendar."""
    from brisa.operators.quality import orphan_keys

    return orphan_keys(wh.read("mart"), wh.read("dim_date"), "fecha")
