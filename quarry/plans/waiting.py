"""How long customers wait before they order again.

Every order starts a wait that ends with the customer's next order, or is still going on
when the known past ends. A survival regression (Weibull) learns from both kinds how the
number of orders so far, their usual distance, and the days already waited lengthen or
shorten the rest of a wait. For that, a wait is also looked at after some days of it have
passed: who has been silent for long tends to stay silent for longer.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.churn import CUTOFF
from quarry.plans.sales_quality import output_folder
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

FACTORS = ("orders", "usual_wait", "first_order", "waited")
#: Days between the looks at a wait. Evenly spaced looks meet customers as any given day does.
LOOK = 10
#: The shortest and longest wait that is told apart, in days.
SHORTEST, LONGEST = 1e-3, 1e5


def waits(orders: DataFrame, until: str = CUTOFF) -> DataFrame:
    """A row per customer and order before ``until``: the ``days`` to the next order and ``ended`` (1), or to ``until`` (0).

    ``orders`` is the logarithm of the orders so far, and ``usual_wait`` that of their mean
    distance in days; after a ``first_order`` (1) there is none, and it is 0.
    """
    end = F.to_timestamp_ntz(F.lit(until))
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < end)).select(
        "order_id", "customer_id", "order_ts").distinct()
    history = Window.partitionBy("customer_id").orderBy("order_ts", "order_id")
    placed = known.select("customer_id", "order_ts", F.lead("order_ts").over(history).alias("next"),
                          F.row_number().over(history).alias("n"), F.first("order_ts").over(history).alias("first"))

    def days(a, b):
        return F.greatest(F.timestamp_diff("MICROSECOND", a, b) / 86_400e6, F.lit(SHORTEST))

    usual = F.log(days(F.col("first"), F.col("order_ts")) / (F.col("n") - 1))
    return placed.select(
        "customer_id", F.col("next").isNotNull().cast("double").alias("ended"),
        days(F.col("order_ts"), F.coalesce("next", end)).alias("days"), F.log("n").alias("orders"),
        F.when(F.col("n") > 1, usual).otherwise(0.0).alias("usual_wait"), (F.col("n") == 1).cast("double").alias("first_order"))


def rests(rows: DataFrame) -> DataFrame:
    """The rest of each wait as ``days`` every ``LOOK`` days, with the logarithm of the days ``waited``."""
    looks = F.sequence(F.lit(0), F.greatest(F.ceil((F.col("days") - SHORTEST) / LOOK) - 1, F.lit(0)).cast("int") * LOOK, F.lit(LOOK))
    return rows.withColumn("look", F.explode(looks)).withColumn("days", F.col("days") - F.col("look")).withColumn(
        "waited", F.log1p("look")).drop("look")


def fit_waits(rows: DataFrame) -> PipelineModel:
    """Fit the regression on ``rows(days, ended)`` with all ``FACTORS``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FACTORS), outputCol="features"),
        AFTSurvivalRegression(featuresCol="features", labelCol="days", censorCol="ended", maxIter=100),
    ]).fit(rows)


def expected_waits(model: PipelineModel, waiting: DataFrame) -> DataFrame:
    """``customer_id, median_days``: in how many more days a customer orders with an even chance."""
    half = math.log(2) ** float(model.stages[-1].scale)
    days = F.least(F.greatest(F.col("prediction") * half, F.lit(SHORTEST)), F.lit(LONGEST))
    return model.transform(waiting.withColumn("waited", F.log1p("days"))).select("customer_id", days.alias("median_days"))


def factor_effects(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """``factor, effect``: by what a wait is multiplied when the factor grows by one."""
    effects = model.stages[-1].coefficients.toArray().tolist()
    return spark.createDataFrame([(name, math.exp(value)) for name, value in zip(FACTORS, effects)], "factor string, effect double")


def next_order_wait(spark: SparkSession, folder: str) -> DataFrame:
    """When each customer can be expected to order again; saves the model and the factors' effects.

    If no customer has ordered twice nothing can be learned, and every wait is NULL.
    """
    out = output_folder(spark, "next_order_wait", folder)
    checkpoint_root(spark)
    rows = waits(read_table(spark, folder, "pizza_orders")).checkpoint()
    waiting = rows.where("ended = 0")
    if rows.where("ended = 1").isEmpty():
        return waiting.select("customer_id", F.lit(None).cast("double").alias("median_days"))
    model = fit_waits(rests(rows))
    model.write().overwrite().save(f"{out}/model")
    factor_effects(model, spark).write.mode("overwrite").parquet(f"{out}/effects")
    return expected_waits(model, waiting)
