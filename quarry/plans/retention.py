"""Who comes back: cohorts of new customers, and a campaign for those likely to leave."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.plans.churn import churn_feature_table
from quarry.plans.sales import sales_tables
from quarry.plans.sales_quality import output_folder
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

#: The campaign learns from who left between these dates, and scores customers at the later one.
LEARN_FROM, SCORE_AT = "2024-07-01 00:00:00", "2024-10-01 00:00:00"
LOGS = ("n_orders", "recency_days", "spend")

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_ts)::DATE AS month
    FROM pizza_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
joined AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY ALL),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY ALL),
grid AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS order_month FROM size),
seen AS (SELECT cohort_month, month AS order_month, count(*) AS n FROM joined JOIN active USING (customer_id) GROUP BY ALL)
SELECT cohort_month, order_month, datediff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN seen USING (cohort_month, order_month)
"""


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of a first order and month since: customers who order then, out of all who started together.

    ``orders(customer_id, order_ts)`` may hold copies; rows with a NULL are left out. Months in
    which nobody of a cohort returns have a row too.
    """
    active = orders.where("customer_id is not null and order_ts is not null").select(
        "customer_id", month_start("order_ts").alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    cohorts = counts.withColumn("last", last).groupBy("cohort_month", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("order_month"))
    n, size = F.coalesce(F.try_element_at("active", "order_month"), F.lit(0)), F.try_element_at("active", "cohort_month")
    return grid.select("cohort_month", "order_month", F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
                       size.alias("cohort_size"), n.alias("n_active"), (n / size).alias("retention"))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers still order in the months after their first order."""
    return retention_cohorts(read_table(spark, folder, "pizza_orders"))


def features_at(lines: DataFrame, orders: DataFrame, date: str, until: str | None = None) -> DataFrame:
    """Each customer's orders before ``date`` as features, and as ``churned`` whether none followed before ``until``.

    Nothing from ``until`` (else ``date``) on is looked at.
    """
    seen = orders.where(F.col("order_ts") < F.to_timestamp_ntz(F.lit(until or date)))
    table = churn_feature_table(lines, seen, date)
    # Another order or day matters less the more there are.
    return table.select("customer_id", *(F.log1p(F.col(name).cast("double")).alias(name) for name in LOGS), "churned")


def fit_leaving(rows: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``churned``, or ``None`` unless some customers left and some stayed."""
    if rows.select("churned").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(LOGS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100),
    ]).fit(rows)


def retention_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Today's customers with the chance that they leave, and whether they may be written to.

    Saves the model, and as the campaign list the customers who agreed to be written to and
    have an address, likeliest leavers first. If all past customers left, or none did, that is
    what everybody is expected to do; without past customers the chance is a half.
    """
    lines, orders, _ = sales_tables(spark, folder)
    out = output_folder(spark, "retention_campaign", folder)
    checkpoint_root(spark)
    past = features_at(lines, orders, LEARN_FROM, SCORE_AT).checkpoint()
    today = features_at(lines, orders, SCORE_AT)
    model = fit_leaving(past)
    if model is None:
        share = past.agg(F.avg("churned")).first()[0]
        scored = today.withColumn("leave_probability", F.lit(0.5 if share is None else float(share)))
    else:
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(today).withColumn("leave_probability", vector_to_array("probability")[1])
    agreed = read_table(spark, folder, "diners").where("marketing_opt_in and email is not null").select(
        "customer_id", F.lit(True).alias("agreed"))
    listed = scored.join(agreed, "customer_id", "left").select(
        "customer_id", "leave_probability", F.coalesce("agreed", F.lit(False)).alias("can_write"))
    listed.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    scores.where("can_write").orderBy(F.desc("leave_probability"), "customer_id").write.mode("overwrite").parquet(f"{out}/campaign")
    return scores
