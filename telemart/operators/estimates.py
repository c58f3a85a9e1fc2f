"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge map-side partial sketches, so memory per
task is bounded whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize

# Relative standard error of the distinct-count sketch: 1 % keeps the 5 %
# bound five standard errors away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most N / accuracy, far inside 1 %.
QUANTILE_ACCURACY = 10_000


def monthly_active_customers(stg_billing: DataFrame, stg_sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers with a transaction or a session per UTC month."""
    b = stg_billing.select(F.trunc("transaction_ts", "month").alias("activity_month"), "customer_id")
    s = stg_sessions.select(F.trunc("start_ts", "month").alias("activity_month"), "customer_id")
    return b.unionByName(s).groupBy("activity_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate")
    )


def duration_quantiles(stg_sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of session duration; each estimate is a value that
    occurs in the input."""
    qs = list(quantiles)
    est = stg_sessions.agg(F.percentile_approx("session_duration_sec", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("duration_sec"))).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.duration_sec").cast("int").alias("duration_sec"))


def amount_quantiles_by_month(
    stg_billing: DataFrame, quantiles=(0.5, 0.95), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated quantiles of staged amounts per UTC month."""
    qs = list(quantiles)
    est = stg_billing.groupBy(F.trunc("transaction_ts", "month").alias("revenue_month")).agg(
        F.percentile_approx("amount", qs, accuracy).alias("v")
    )
    return est.select(
        "revenue_month",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("amount"))).alias("z"),
    ).select(
        "revenue_month",
        F.col("z.quantile").cast("double").alias("quantile"),
        F.col("z.amount").cast("decimal(18,2)").alias("amount"),
    )


def heavy_users(stg_sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all sessions, with their counts.

    Per-customer counts come from one grouped count that aggregates on the map
    side, so even a customer holding a third of all rows costs one row per task
    before the shuffle; the counts are exact, which meets any error bound.  The
    counts are materialised once and the total is summed from them, so the
    sessions are read a single time.
    """
    per_customer = materialize(stg_sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions_estimate")))
    total = per_customer.agg(F.sum("sessions_estimate")).first()[0] or 0
    return per_customer.where(F.col("sessions_estimate") >= F.lit(share * total)).select(
        "customer_id", F.col("sessions_estimate").cast("long")
    )
