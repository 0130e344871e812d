"""Customer accounts and approximate dashboard aggregates.

Approximate aggregates use Spark's mergeable sketches: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles. Both aggregate
partially per task before the shuffle, so a hot group (the busiest store) only
merges small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.plans.sales import order_totals_of
from quarry.sources.tables import read_table


def email_key(col: str = "email") -> F.Column:
    """The email with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def duplicate_accounts(diners: DataFrame) -> DataFrame:
    """Customers sharing an email key with another id: ``customer_id, email_key, primary_id, n_accounts``.

    Keys are aggregated first (partial counts per task), then joined back; the
    join to a hot key is split by adaptive skew handling.
    """
    keyed = diners.where(F.col("email").isNotNull()).select("customer_id", email_key().alias("email_key"))
    groups = (keyed.groupBy("email_key")
              .agg(F.min("customer_id").alias("primary_id"), F.countDistinct("customer_id").alias("n_accounts"))
              .where(F.col("n_accounts") > 1))
    return keyed.join(groups, "email_key").select("customer_id", "email_key", "primary_id", "n_accounts")


def duplicate_diner_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_accounts(read_table(spark, folder, "diners"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++, relative error ``rsd``)."""
    orders = read_table(spark, folder, "pizza_orders")
    return (orders.where(F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(month_start("order_ts").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est")))


def approx_order_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per store (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    return (order_totals_of(spark, folder, header=("store_id",)).where(F.col("revenue").isNotNull())
            .groupBy("store_id").agg(q.alias("q"))
            .select("store_id", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))]))
