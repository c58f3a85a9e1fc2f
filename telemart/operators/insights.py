"""Business reports over the staged tables and the analytics table.

Distinct counts are written as two grouped aggregations (entity-and-key first,
then key), which pre-aggregate on the map side; the only global ordering is the
top-k report, and it ranks at most k distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemart.functions.numeric import exact_ratio
from telemart.functions.time import as_date_literal, as_ts_literal
from telemart.operators.staging import bucket_of
from telemart.session import materialize

DAY_MICROS = 86_400_000_000


def monthly_revenue_totals(stg_billing: DataFrame) -> DataFrame:
    """Company revenue, paying customers and transactions per UTC month."""
    per_customer = stg_billing.groupBy(
        F.trunc("transaction_ts", "month").alias("revenue_month"), "customer_id"
    ).agg(F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("revenue_month").agg(
        F.sum("_rev").cast("decimal(18,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("long").alias("paying_customers"),
        F.sum("_n").cast("long").alias("transactions"),
    )


def daily_revenue_summary(stg_billing: DataFrame) -> DataFrame:
    """Revenue, paying customers and transactions per UTC day."""
    per_customer = stg_billing.groupBy(F.to_date("transaction_ts").alias("revenue_date"), "customer_id").agg(
        F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    return per_customer.groupBy("revenue_date").agg(
        F.sum("_rev").cast("decimal(18,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("long").alias("paying_customers"),
        F.sum("_n").cast("long").alias("transactions"),
    )


def daily_usage_summary(stg_sessions: DataFrame) -> DataFrame:
    """Sessions, active customers, data volume and length mix per day."""
    b = bucket_of("session_duration_sec")
    per_customer = stg_sessions.groupBy("session_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("data_used_mb").alias("_mb"),
        F.count_if(b == "short").alias("_s"),
        F.count_if(b == "medium").alias("_m"),
        F.count_if(b == "long").alias("_l"),
    )
    return per_customer.groupBy("session_date").agg(
        F.sum("_n").cast("long").alias("sessions"),
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.sum("_mb").cast("decimal(18,2)").alias("total_data_mb"),
        F.sum("_s").cast("long").alias("short_sessions"),
        F.sum("_m").cast("long").alias("medium_sessions"),
        F.sum("_l").cast("long").alias("long_sessions"),
    )


def country_revenue_summary(dw: DataFrame) -> DataFrame:
    """Customers, revenue, usage and exact mean ARPU per country value."""
    t = dw.groupBy("country").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("total_data_used_mb").alias("_mb"),
        F.sum("arpu").alias("_arpu"),
    )
    return t.select(
        "country",
        F.col("_n").cast("long").alias("customers"),
        F.col("_rev").cast("decimal(18,2)").alias("total_revenue"),
        F.col("_mb").cast("decimal(18,2)").alias("total_data_mb"),
        exact_ratio("_arpu", "_n").alias("avg_arpu"),
    )


def signup_cohort_revenue(dw: DataFrame) -> DataFrame:
    """Revenue and usage per signup month; undated customers form one cohort."""
    active = (F.col("total_sessions") > 0) | (F.col("total_transactions") > 0)
    return dw.groupBy(F.trunc("customer_since", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        F.count_if(active).cast("long").alias("active_customers"),
    )


def top_by(df: DataFrame, value_col: str, k: int, rank_col: str) -> DataFrame:
    """Rows whose ``value_col`` ranks within the top ``k``, ties kept, with
    rank = 1 + number of rows with a strictly greater value.

    The input is materialised once, since it is read twice.  The k-th largest
    value is found with a bounded top-k (each task keeps k values); every row
    at or above it qualifies.  Ranks are computed on the at
    most k distinct qualifying values and joined back through a broadcast of
    that k-bounded table.
    """
    df = materialize(df)
    kth = df.select(value_col).where(F.col(value_col).isNotNull()).orderBy(F.col(value_col).desc()).limit(k)
    threshold = kth.agg(F.min(value_col).alias("t")).first()["t"]
    if threshold is None:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("int"))
    picked = df.where(F.col(value_col) >= F.lit(threshold))
    values = picked.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ahead = W.orderBy(F.col(value_col).desc()).rowsBetween(W.unboundedPreceding, -1)
    ranks = values.select(
        value_col, (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return picked.join(F.broadcast(ranks), value_col)


def top_revenue_customers(dw: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_by(dw.select("customer_id", "customer_name", "total_revenue"), "total_revenue", k, "revenue_rank")
    return ranked.select("customer_id", "customer_name", "total_revenue", "revenue_rank")


def moved_transactions(billing: DataFrame, stg_billing: DataFrame) -> DataFrame:
    """Transaction ids whose raw rows name two or more customers, with the
    customer the staged version ended up with."""
    pairs = (
        billing.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("transaction_id", "customer_id")
        .distinct()
    )
    moved = pairs.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("customer_count")).where(
        F.col("customer_count") >= 2
    )
    staged = stg_billing.select("transaction_id", F.col("customer_id").alias("staged_customer_id"))
    return moved.join(staged, "transaction_id", "left").select(
        "transaction_id", F.col("customer_count").cast("long"), "staged_customer_id"
    )


def usage_spike_sessions(stg_sessions: DataFrame, max_rate_mb_per_sec: str = "0.25") -> DataFrame:
    """Sessions moving more than ``max_rate`` MB per second, compared exactly."""
    rate = F.lit(max_rate_mb_per_sec).cast("decimal(10,4)")
    return stg_sessions.where(
        (F.col("session_duration_sec") > 0)
        & (F.col("data_used_mb") > rate * F.col("session_duration_sec").cast("decimal(10,0)"))
    ).select("session_id", "customer_id", "session_duration_sec", "data_used_mb")


def hourly_traffic_profile(stg_sessions: DataFrame) -> DataFrame:
    t = stg_sessions.groupBy(F.hour("start_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("data_used_mb").alias("_mb"),
        F.sum(F.col("session_duration_sec").cast("long")).alias("_dur"),
    )
    return t.select(
        F.col("hour_of_day").cast("int"),
        F.col("_n").cast("long").alias("sessions"),
        F.col("_mb").cast("decimal(18,2)").alias("total_data_mb"),
        exact_ratio("_dur", "_n", num_scale=0).alias("avg_duration_sec"),
    )


def customer_last_activity(stg_customers: DataFrame, stg_billing: DataFrame, stg_sessions: DataFrame, as_of) -> DataFrame:
    """Latest transaction and session per staged customer and whole days idle
    (rounded down) from the later of the two to ``as_of``."""
    last_tx = stg_billing.groupBy("customer_id").agg(F.max("transaction_ts").alias("last_transaction_ts"))
    last_s = stg_sessions.groupBy("customer_id").agg(F.max("start_ts").alias("last_session_ts"))
    t = stg_customers.select("customer_id").join(last_tx, "customer_id", "left").join(last_s, "customer_id", "left")
    latest = F.greatest("last_transaction_ts", "last_session_ts")
    diff = F.unix_micros(as_ts_literal(as_of)) - F.unix_micros(latest)
    floor_days = F.call_function("div", diff - F.pmod(diff, F.lit(DAY_MICROS)), F.lit(DAY_MICROS))
    return t.select("customer_id", "last_transaction_ts", "last_session_ts", floor_days.cast("int").alias("idle_days"))


def high_value_customers(dw: DataFrame, min_revenue: str = "100000.00", min_data_mb: str = "5000.00") -> DataFrame:
    return dw.where(
        (F.col("total_revenue") >= F.lit(min_revenue).cast("decimal(18,2)"))
        & (F.col("total_data_used_mb") >= F.lit(min_data_mb).cast("decimal(18,2)"))
    ).select("customer_id", "total_revenue", "total_data_used_mb")


def churn_risk(
    dw: DataFrame,
    as_of="2025-03-01 00:00:00",
    min_age_days: int = 30,
    max_sessions: int = 5,
    max_revenue: str = "5000.00",
) -> DataFrame:
    """Customers signed up no later than ``min_age_days`` before the moment
    ``as_of``, with few sessions and little revenue."""
    cutoff = as_ts_literal(as_of) - F.make_dt_interval(F.lit(min_age_days))
    return dw.where(
        F.col("customer_since").isNotNull()
        & (F.col("customer_since") <= cutoff)
        & (F.col("total_sessions") <= max_sessions)
        & (F.col("total_revenue") <= F.lit(max_revenue).cast("decimal(18,2)"))
    ).select("customer_id", "customer_since", "total_sessions", "total_revenue")


def revenue_usage_mismatch(
    dw: DataFrame,
    heavy_mb: str = "5000.00",
    low_revenue: str = "10000.00",
    high_revenue: str = "100000.00",
    light_mb: str = "500.00",
) -> DataFrame:
    """Heavy users paying little, and big payers using little."""
    def d(v):
        return F.lit(v).cast("decimal(18,2)")

    kind = (
        F.when((F.col("total_data_used_mb") >= d(heavy_mb)) & (F.col("total_revenue") < d(low_revenue)),
               F.lit("high_usage_low_revenue"))
        .when((F.col("total_revenue") >= d(high_revenue)) & (F.col("total_data_used_mb") < d(light_mb)),
              F.lit("high_revenue_low_usage"))
    )
    return dw.select("customer_id", kind.alias("mismatch_type"), "total_revenue", "total_data_used_mb").where(
        F.col("mismatch_type").isNotNull()
    )


def orphan_fact_customers(stg_billing: DataFrame, stg_sessions: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Customer ids with staged facts but no staged profile."""
    b = stg_billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("billing_rows"), F.sum("amount").alias("total_revenue")
    )
    s = stg_sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("session_rows"))
    facts = b.join(s, "customer_id", "full_outer")
    return facts.join(stg_customers.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id",
        F.coalesce("billing_rows", F.lit(0)).cast("long").alias("billing_rows"),
        F.coalesce("session_rows", F.lit(0)).cast("long").alias("session_rows"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
    )


UNKNOWN_NAME = "Unknown customer"
UNKNOWN_COUNTRY = "Unknown"


def customers_with_placeholders(stg_customers: DataFrame, *fact_ids: DataFrame) -> DataFrame:
    """Staged customers plus a placeholder profile for every id seen only in facts."""
    ids = fact_ids[0].select("customer_id")
    for other in fact_ids[1:]:
        ids = ids.unionByName(other.select("customer_id"))
    unknown = ids.distinct().join(stg_customers.select("customer_id"), "customer_id", "left_anti")
    placeholders = unknown.select(
        "customer_id",
        F.lit(UNKNOWN_NAME).alias("customer_name"),
        F.lit(None).cast("string").alias("email"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
        F.lit(None).cast("timestamp").alias("customer_since"),
    )
    return stg_customers.select("customer_id", "customer_name", "email", "country", "customer_since").unionByName(
        placeholders
    )
