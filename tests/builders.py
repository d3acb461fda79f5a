"""Small hand-made inputs shaped like the lake's tables."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from brisa.schemas import BALANCE_DOC, WEATHER_FIELDS

BALANCE_DOCS_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("year", IntegerType()),
    StructField("month", IntegerType()), StructField("day", IntegerType()), *BALANCE_DOC.fields,
])
WEATHER_DDL = "source_file string, " + ", ".join(f"`{f}` string" for f in WEATHER_FIELDS)


def balance_path(day: str, system: str = "00700", bucket: str = "lake") -> str:
    y, m, d = day.split("-")
    return f"s3://{bucket}/ree/balance-electrico/year={y}/month={m}/day={d}/data-{system}.json"


def weather_path(day: str, network: str = "00000") -> str:
    y, m, d = day.split("-")
    return f"s3://lake/aemet/climatologia-diaria/year={y}/month={m}/day={d}/data-{network}.json"


def entry(tech_id, title, values, composite=False, group_id_attr=None):
    """One technology entry with (datetime, value, percentage) measurements."""
    return {"id": tech_id, "type": title, "groupId": group_id_attr,
            "attributes": {"title": title, "composite": composite, "total": None, "total-percentage": None,
                           "values": [{"datetime": d, "value": v, "percentage": p} for d, v, p in values]}}


def group(group_id, entries):
    return {"id": group_id, "type": group_id, "attributes": {"title": group_id, "content": entries}}


def balance_doc(day: str, groups, system: str = "00700", bucket: str = "lake"):
    y, m, d = (int(x) for x in day.split("-"))
    data = {"type": "Balance", "id": f"bal-{system}", "attributes": {"title": "Balance", "last-update": day}}
    return (balance_path(day, system, bucket), y, m, d, data, groups)


def balance_docs(spark, docs):
    return spark.createDataFrame(docs, BALANCE_DOCS_SCHEMA)


def weather_records(spark, rows):
    """Rows as dicts of the raw fields plus source_file."""
    return spark.createDataFrame([tuple(r.get(c) for c in ["source_file", *WEATHER_FIELDS]) for r in rows],
                                 WEATHER_DDL)


def day_values(day: str, value: float, pct: float = 0.5):
    return [(f"{day}T00:00:00.000+01:00", value, pct)]
