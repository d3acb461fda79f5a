"""Learning the daily renewable share from national weather and calendar.

A gradient-boosted tree model (Spark ML) is fitted on the earlier mart days
and scored on the later ones, so the held-out days are genuinely in the
model's future.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.session import shared_dir

WEATHER_FEATURES = [
    "temperatura_media_espana_c", "temperatura_minima_media_espana_c", "temperatura_maxima_media_espana_c",
    "precipitacion_media_mm", "velocidad_media_viento", "racha_maxima_media_viento", "horas_sol_media",
]
CALENDAR_FEATURES = ["day_of_year_sin", "day_of_year_cos", "weekday", "weekend"]


def calendar_features(df: DataFrame) -> DataFrame:
    angle = F.dayofyear("fecha") * F.lit(2 * math.pi / 365.25)
    return df.withColumns({
        "day_of_year_sin": F.sin(angle),
        "day_of_year_cos": F.cos(angle),
        "weekday": F.dayofweek("fecha").cast("double"),
        "weekend": F.dayofweek("fecha").isin(1, 7).cast("double"),
    })


def holdout_cutoff(mart: DataFrame, holdout_fraction: float) -> DataFrame:
    """The first held-out day: the (1 - fraction) quantile of the dates."""
    return mart.agg(F.date_from_unix_date(
        F.percentile_approx(F.unix_date("fecha"), 1.0 - holdout_fraction, 10000)).alias("cutoff"))


def renewable_share_forecast(mart: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit on days before the cutoff, predict every day with a known share.

    Returns (fecha, split, porcentaje_renovable, prediction, abs_error);
    ``split`` is 'train' or 'test'. Missing weather values are imputed
    with the training means.
    """
    known = calendar_features(mart.where(F.col("porcentaje_renovable").isNotNull()))
    cutoff = holdout_cutoff(known, holdout_fraction)
    # The cutoff is one row, attached to every day by a broadcast join. The
    # feature table (one row per day) is checkpointed because fitting scans
    # it many times.
    shared_dir(known.sparkSession)  # a place for the checkpoint
    split = (known.withColumn("_k", F.lit(1)).join(F.broadcast(cutoff.withColumn("_k", F.lit(1))), "_k")
             .withColumn("split", F.when(F.col("fecha") < F.col("cutoff"), "train").otherwise("test"))
             .drop("_k", "cutoff")).checkpoint()
    imputed = [f"{c}_f" for c in WEATHER_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=WEATHER_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed + CALENDAR_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="porcentaje_renovable", maxDepth=4, maxIter=60,
                     stepSize=0.1, seed=seed),
    ])
    model = pipeline.fit(split.where(F.col("split") == "train"))
    scored = model.transform(split)
    return scored.select(
        "fecha", "split", "porcentaje_renovable", "prediction",
        F.abs(F.col("prediction") - F.col("porcentaje_renovable")).alias("abs_error"))
