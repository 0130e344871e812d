"""Customer churn: features before a cutoff, a logistic-regression model and scores.

A customer with an order before the cutoff churns when they place no order at
or after it. Features use orders before the cutoff only:

* ``n_orders``     - orders before the cutoff;
* ``recency_days`` - days from the latest such order to the cutoff;
* ``spend``        - total price of those orders' lines (each line once).

Plan: line prices are de-duplicated by ``line_id``, reduced per order with
map-side partial sums and joined to de-duplicated headers; one more shuffle on
``customer_id`` (of per-order rows) builds the feature table. Fitting is MLlib's distributed
L-BFGS over standardised features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.kpi import MONEY_SUM
from quarry.plans.sales import distinct_lines, sales_tables
from quarry.plans.sales_quality import output_folder
from quarry.session import checkpoint_root

CUTOFF = "2024-10-01 00:00:00"
FEATURES = ("n_orders", "recency_days", "spend")
MICROS_PER_DAY = 86_400 * 1_000_000


def churn_feature_table(lines: DataFrame, orders: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per customer with an order before ``cutoff``: features and ``churned``."""
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    headers = (orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
               .select("order_id", "customer_id", "order_ts")
               .dropDuplicates())
    spend = (distinct_lines(lines.select("order_id", "line_id", "total_price"))
             .groupBy("order_id").agg(F.sum("total_price").alias("order_spend")))
    joined = headers.join(spend, "order_id", "left")
    before = F.col("order_ts") < cut
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.when(before, 1)).alias("n_orders"),
        F.max(F.when(before, F.col("order_ts"))).alias("last_before"),
        F.sum(F.when(before, F.col("order_spend"))).alias("spend"),
        F.max(F.when(~before, 1)).alias("ordered_after"),
    )
    return (per_customer.where(F.col("n_orders") > 0)
            .select("customer_id", "n_orders",
                    (F.timestamp_diff("MICROSECOND", F.col("last_before"), cut) / MICROS_PER_DAY)
                    .cast("double").alias("recency_days"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
                    F.when(F.col("ordered_after").isNull(), 1).otherwise(0).cast("int").alias("churned")))


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    lines, orders, _ = sales_tables(spark, folder)
    return churn_feature_table(lines, orders)


def _training_rows(features: DataFrame) -> DataFrame:
    return features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                           F.col("churned").cast("double").alias("label"), "churned")


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])


def fit_churn(features: DataFrame) -> PipelineModel:
    """Fit the standardised logistic regression on a churn feature table."""
    return churn_pipeline().fit(_training_rows(features))


def coefficients(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """``feature, coefficient, rank`` with rank 1 for the largest absolute coefficient."""
    coef = model.stages[-1].coefficients.toArray().tolist()
    rows = [(f, float(c)) for f, c in zip(FEATURES, coef)]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("coefficient")))).cast("int"))


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, churned, churn_probability`` for every row of a feature table."""
    scored = model.transform(_training_rows(features))
    return scored.select("customer_id", F.col("churned").cast("int"),
                         vector_to_array("probability")[1].alias("churn_probability"))


def churn_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the churn model, save it and the per-customer scores, and report the coefficients."""
    out = output_folder(spark, "churn_model_fit", folder)
    checkpoint_root(spark)
    features = churn_features(spark, folder).checkpoint()
    model = fit_churn(features)
    model.write().overwrite().save(f"{out}/model")
    score_churn(model, features).write.mode("overwrite").parquet(f"{out}/scores")
    return coefficients(model, spark)


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability of each customer from a model fitted on the same features."""
    checkpoint_root(spark)
    features = churn_features(spark, folder).checkpoint()
    return score_churn(fit_churn(features), features)
