"""Forecasts of hourly bike demand.

A linear regression on the logarithm of the hires learns from readings before a cut in
time: the hour, apart for working days and free days, the month, the weather, and how
busy an area is. A forecast uses the calendar and weather of its own hour and nothing
else from after the cut.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import WEATHER
from quarry.plans.bikes import bike_hours, readings
from quarry.plans.sales_quality import output_folder
from quarry.plans.series import known
from quarry.session import checkpoint_root

#: The part of the time span that the model learns from.
LEARN = 0.75
NUMBERS = ("t1", "hum", "wind_speed")
CODES = {"hour_kind": 48, "month": 13, "weather": len(WEATHER) + 1}
INPUTS = [*(f"{code}_is" for code in CODES), *NUMBERS, *(f"{name}_missing" for name in NUMBERS), "t1_squared", "busy"]


def cut_in_time(rows: DataFrame, part: float = LEARN) -> DataFrame:
    """``rows`` with ``past``: whether a reading lies before the given part of the table's time span."""
    span = rows.agg(F.unix_micros(F.min("timestamp").cast("timestamp")).alias("a"),
                    F.unix_micros(F.max("timestamp").cast("timestamp")).alias("b")).first()
    cut = 0 if span["a"] is None else span["a"] + part * (span["b"] - span["a"])
    return rows.withColumn("past", F.unix_micros(F.col("timestamp").cast("timestamp")) < F.lit(cut))


def demand_features(rows: DataFrame) -> DataFrame:
    """Calendar and weather of each reading as numbers; missing weather takes the mean of the past, and says so.

    An area is as busy as it was on average before the cut, a new area as the average reading.
    """
    free = F.greatest(F.coalesce("is_weekend", F.lit(0.0)), F.coalesce("is_holiday", F.lit(0.0))) > 0
    labels = F.array(*(F.lit(float(code)) for code in WEATHER))
    past = rows.where("past")
    means = past.agg(F.avg("cnt").alias("cnt"), *(F.avg(known(F.col(name))).alias(name) for name in NUMBERS)).first()
    busy = past.groupBy("area_id").agg(F.log1p(F.avg("cnt")).alias("busy"))
    values = {}
    for name in NUMBERS:
        values[name] = F.coalesce(known(F.col(name)), F.lit(means[name] or 0.0))
        values[f"{name}_missing"] = known(F.col(name)).isNull().cast("double")
    return rows.join(busy, "area_id", "left").withColumns({
        "hour_kind": F.hour("timestamp") + F.when(free, 24).otherwise(0), "month": F.month("timestamp"),
        "weather": F.coalesce(F.array_position(labels, F.col("weather_code").cast("double")), F.lit(0)).cast("int"),
        "busy": F.coalesce("busy", F.log1p(F.lit(float(means["cnt"] or 0.0)))), **values}).withColumn(
        "t1_squared", F.col("t1") * F.col("t1"))


def fit_demand(features: DataFrame) -> PipelineModel:
    """Fit the regression on readings with a known count."""
    codes = list(CODES)
    return Pipeline(stages=[
        OneHotEncoder(inputCols=codes, outputCols=[f"{code}_is" for code in codes], handleInvalid="keep"),
        VectorAssembler(inputCols=INPUTS, outputCol="features"),
        # The small ridge keeps months and weathers apart that the past has not seen.
        LinearRegression(featuresCol="features", labelCol="demand", regParam=1e-3, solver="normal"),
    ]).fit(features.where("cnt is not null").withColumn("demand", F.log1p(F.greatest("cnt", F.lit(0)).cast("double"))))


def bike_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last quarter of the readings' time span from the rest; saves the model and the forecasts."""
    out = output_folder(spark, "bike_demand_forecast", folder)
    checkpoint_root(spark)
    rows = cut_in_time(readings(bike_hours(spark, folder))).checkpoint()
    features = demand_features(rows)
    after = features.where("not past")
    if rows.where("past and cnt is not null").isEmpty():
        forecasts = after.withColumn("predicted_cnt", F.lit(None).cast("double"))
    else:
        model = fit_demand(features.where("past"))
        model.write().overwrite().save(f"{out}/model")
        forecasts = model.transform(after).withColumn("predicted_cnt", F.greatest(F.expm1(F.least("prediction", F.lit(50.0))), F.lit(0.0)))
    forecasts.select("area_id", "timestamp", "cnt", "predicted_cnt").write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")
