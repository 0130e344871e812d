"""Customers divided into four segments by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.churn import FEATURES, churn_feature_table
from quarry.plans.sales import sales_tables
from quarry.plans.sales_quality import output_folder
from quarry.session import checkpoint_root

#: Segments are made from what was ordered before this moment.
AS_OF = "2025-01-01 00:00:00"
SEGMENTS = 4
#: Clusterings are started this often from other customers, and the tightest one is taken.
STARTS = 8


def standardised(table: DataFrame) -> list[Column]:
    """The features with mean 0 and variance 1 over all rows; a constant feature becomes 0."""
    values = {name: F.col(name).cast("double") for name in FEATURES}
    measured = table.agg(*(F.struct(F.avg(value).alias("mean"), F.stddev_pop(value).alias("spread"),
                                    (F.min(value) < F.max(value)).alias("varies")).alias(name) for name, value in values.items())).first()
    return [((value - measured[name]["mean"]) / measured[name]["spread"] if measured[name]["varies"] else F.lit(0.0)).alias(name)
            for name, value in values.items()]


def find_centres(points: DataFrame, k: int = SEGMENTS, starts: int = STARTS) -> list[list[float]]:
    """Up to ``k`` centres with the least sum of squared distances to their nearest ``points``.

    If there are no more than ``k`` different points, they are the centres.
    """
    different = points.distinct().limit(k + 1).collect()
    if len(different) <= k:
        return [list(row) for row in different]
    vectors = VectorAssembler(inputCols=points.columns, outputCol="features").transform(points).select("features").cache()
    models = [KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(vectors) for seed in range(starts)]
    vectors.unpersist()
    return [centre.tolist() for centre in min(models, key=lambda model: model.summary.trainingCost).clusterCenters()]


def nearest(point: list[Column], centres: list[list[float]]) -> Column:
    """The number of the centre nearest to ``point``; the lowest of equally near ones."""
    distances = [sum(((value - F.lit(at)) ** 2 for value, at in zip(point, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*(F.struct(distance.alias("distance"), F.lit(n).alias("n")) for n, distance in enumerate(distances))))["n"]


def segment_customers(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a feature table with their ``segment``, and each segment's size and mean features.

    Segment 1 spends most on average. Customers with the same features share a segment.
    """
    point = standardised(table)
    centres = find_centres(table.select(*point))
    grouped = table.withColumn("group", nearest(point, centres) if centres else F.lit(0))
    means = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n_customers"), *(F.avg(name).alias(f"mean_{name}") for name in FEATURES))
    # There are four groups at most.
    numbered = means.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("mean_spend"), "group")))
    return grouped.join(numbered.select("group", "segment"), "group").drop("group"), numbered.drop("group")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's segment. The segments' sizes and mean features are saved next to it."""
    lines, orders, _ = sales_tables(spark, folder)
    out = output_folder(spark, "customer_segments", folder)
    checkpoint_root(spark)
    customers, segments = segment_customers(churn_feature_table(lines, orders, AS_OF).drop("churned").checkpoint())
    segments.write.mode("overwrite").parquet(f"{out}/segments")
    return customers.select("customer_id", *FEATURES, "segment")
