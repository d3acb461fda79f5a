"""Declared schemas and column lists of the lake and its tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# Feed identities as (source, dataset).
BALANCE = ("ree", "balance-electrico")
WEATHER = ("aemet", "climatologia-diaria")


def _s(name: str) -> StructField:
    return StructField(name, StringType())


# One balance file as the JSON reader yields it.
BALANCE_VALUE = StructType([_s("datetime"), StructField("value", DoubleType()),
                            StructField("percentage", DoubleType())])
BALANCE_ENTRY = StructType([
    _s("id"), _s("type"), _s("groupId"),
    StructField("attributes", StructType([
        _s("title"), StructField("composite", BooleanType()),
        StructField("total", DoubleType()), StructField("total-percentage", DoubleType()),
        StructField("values", ArrayType(BALANCE_VALUE)),
    ])),
])
BALANCE_GROUP = StructType([
    _s("id"), _s("type"),
    StructField("attributes", StructType([_s("title"), StructField("content", ArrayType(BALANCE_ENTRY))])),
])
BALANCE_DOC = StructType([
    StructField("data", StructType([_s("type"), _s("id"),
                                    StructField("attributes", StructType([_s("title"), _s("last-update")]))])),
    StructField("included", ArrayType(BALANCE_GROUP)),
])

# Fields of a weather record, all text as delivered, in the feed's order.
WEATHER_FIELDS = [
    "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "horatmin",
    "tmax", "horatmax", "dir", "velmedia", "racha", "horaracha", "sol", "presMax", "presMin",
    "hrMedia", "hrMax", "hrMin",
]
# The sixteen fields the jobs read.
WEATHER_DECLARED = [
    "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "tmin", "tmax", "prec",
    "velmedia", "racha", "sol", "dir", "hrMedia", "hrMin", "hrMax",
]
WEATHER_RECORD = StructType([_s(f) for f in WEATHER_FIELDS])
WEATHER_DOC = StructType([StructField("data", ArrayType(WEATHER_RECORD))])

# Decimal-comma measures and their fact column names.
WEATHER_MEASURES = {
    "tmed": "temperatura_media_c",
    "tmin": "temperatura_minima_c",
    "tmax": "temperatura_maxima_c",
    "prec": "precipitacion_mm",
    "velmedia": "velocidad_media_viento",
    "racha": "racha_maxima_viento",
    "sol": "horas_sol",
}
HUMIDITY = {"hrMedia": "humedad_media_pct", "hrMin": "humedad_minima_pct", "hrMax": "humedad_maxima_pct"}

BRONZE_BALANCE_COLUMNS = [
    "source_file", "dataset_type", "dataset_id", "dataset_title", "dataset_last_update",
    "group_id", "group_type", "group_title", "technology_id", "technology_type",
    "technology_group_id", "technology_title", "is_composite", "total", "total_percentage",
    "datetime", "value", "percentage", "loaded_at",
]
BRONZE_WEATHER_COLUMNS = ["source_file", *WEATHER_FIELDS, "loaded_at"]

DIM_TECHNOLOGY_COLUMNS = ["tecnologia_id", "tecnologia_nombre", "grupo_energia_id",
                          "grupo_energia_nombre", "es_renovable", "es_almacenamiento"]
FACT_GENERATION_COLUMNS = ["fecha", "tecnologia_id", "generacion_mwh", "porcentaje_grupo",
                           "source_file", "loaded_at"]
DIM_STATION_COLUMNS = ["estacion_id", "estacion_nombre", "provincia", "altitud_metros"]
FACT_WEATHER_COLUMNS = [
    "fecha", "estacion_id", "temperatura_media_c", "temperatura_minima_c", "temperatura_maxima_c",
    "precipitacion_mm", "velocidad_media_viento", "racha_maxima_viento", "direccion_viento",
    "humedad_media_pct", "humedad_minima_pct", "humedad_maxima_pct", "horas_sol",
    "source_file", "loaded_at",
]
ENERGY_COLUMNS = [
    "generacion_pura_mwh", "generacion_renovable_mwh", "generacion_no_renovable_mwh",
    "saldo_almacenamiento_mwh", "saldo_intercambios_mwh", "generacion_eolica_mwh",
    "generacion_solar_fotovoltaica_mwh", "porcentaje_renovable",
]
WEATHER_DAY_COLUMNS = [
    "temperatura_media_espana_c", "temperatura_minima_media_espana_c",
    "temperatura_maxima_media_espana_c", "precipitacion_media_mm", "velocidad_media_viento",
    "racha_maxima_media_viento", "horas_sol_media", "num_estaciones",
]
MART_COLUMNS = ["fecha", *ENERGY_COLUMNS, *WEATHER_DAY_COLUMNS]
DIM_DATE_COLUMNS = ["fecha_id", "fecha", "anio", "mes", "dia", "trimestre", "semana_anio",
                    "dia_semana_num", "es_fin_de_semana"]

# Keys of bronze rows. Rows without a date are dealt to parts by them.
BALANCE_BRONZE_KEY = ["source_file", "technology_id", "datetime"]
WEATHER_BRONZE_KEY = ["fecha", "indicativo"]
UNDATED_KEYS = {"bronze_balance": BALANCE_BRONZE_KEY, "bronze_weather": WEATHER_BRONZE_KEY}

# Column that stored tables are cut by.
PERIOD = "period"

# Table names in the warehouse, as layer/table folders.
TABLES = {
    "bronze_balance": "bronze/ree_balance_electrico",
    "bronze_weather": "bronze/aemet_climatologia_diaria",
    "dim_technology": "silver/dim_tecnologia_energia",
    "fact_generation": "silver/fct_generacion_energia_diaria",
    "dim_station": "silver/dim_estacion_meteorologica",
    "fact_weather": "silver/fct_climatologia_diaria",
    "quarantine_balance": "silver/quarantine_ree_balance",
    "quarantine_weather": "silver/quarantine_aemet_climatologia",
    "mart": "gold/mart_energia_clima_diario",
    "dim_date": "gold/dim_fecha",
    "quality_report": "gold/quality_report",
    "manifest": "audit/raw_manifest",
}
