"""Per-customer metrics and the analytics table.

Every aggregate groups staged rows by ``customer_id`` (and month).  Grouped
sums and counts aggregate partially on the map side, so a heavy account that
holds a large share of all rows is reduced to one row per task before the
shuffle.  Joins happen only between aggregates, which hold one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.numeric import exact_ratio
from telemart.functions.time import as_ts_literal
from telemart.operators.staging import bucket_of
from telemart.schemas import DW_COLUMNS

def _zero_money():
    return F.lit(0).cast("decimal(18,2)")


def _money(c) -> F.Column:
    return c.cast("decimal(18,2)")


def user_revenue(stg_billing: DataFrame, run_ts, rollup: DataFrame | None = None) -> DataFrame:
    """Total revenue and transaction count per billed customer; zero-amount
    transactions count, customers without a profile are included.  The
    ``rollup`` of the same rows, if at hand, saves a pass over them."""
    if rollup is not None:
        return rollup.select(
            "customer_id", _money(F.col("_rev")).alias("total_revenue"), F.col("_n").cast("int").alias("total_transactions")
        ).withColumn("updated_at", as_ts_literal(run_ts))
    return stg_billing.groupBy("customer_id").agg(
        _money(F.sum("amount")).alias("total_revenue"),
        F.count(F.lit(1)).cast("int").alias("total_transactions"),
    ).withColumn("updated_at", as_ts_literal(run_ts))


def usage_totals(stg_sessions: DataFrame) -> DataFrame:
    """One pass over staged sessions for both the usage and the bucket metrics."""
    bucket = bucket_of("session_duration_sec")
    return stg_sessions.groupBy("customer_id").agg(
        F.sum("data_used_mb").alias("_mb"),
        F.sum(F.col("session_duration_sec").cast("long")).alias("_dur"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(bucket == "short").alias("_short"),
        F.count_if(bucket == "medium").alias("_medium"),
        F.count_if(bucket == "long").alias("_long"),
    )


def _usage_columns(t: DataFrame, with_buckets: bool = False) -> DataFrame:
    cols = [
        "customer_id",
        _money(F.col("_mb")).alias("total_data_used_mb"),
        exact_ratio("_dur", "_n", scale=2, num_scale=0).alias("avg_session_duration_sec"),
        F.col("_n").cast("int").alias("total_sessions"),
    ]
    if with_buckets:
        cols += [
            F.col("_short").alias("short_sessions"),
            F.col("_medium").alias("medium_sessions"),
            F.col("_long").alias("long_sessions"),
        ]
    return t.select(*cols)


def user_usage(stg_sessions: DataFrame, run_ts, totals: DataFrame | None = None) -> DataFrame:
    """Data volume, exact mean duration (zeros included, 2 places) and session
    count per customer.  ``totals`` are the usage totals of the same rows, if at hand."""
    return _usage_columns(usage_totals(stg_sessions) if totals is None else totals).withColumn("updated_at", as_ts_literal(run_ts))


def billing_months(stg_billing: DataFrame) -> DataFrame:
    """Revenue and transactions per customer and UTC calendar month."""
    return stg_billing.groupBy("customer_id", F.trunc("transaction_ts", "month").alias("revenue_month")).agg(
        F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )


def monthly_revenue(stg_billing: DataFrame, run_ts, months: DataFrame | None = None) -> DataFrame:
    """Revenue per customer and UTC calendar month; a month of zero-amount
    transactions still has a row.  ``months`` are the billing months of the same rows, if at hand."""
    months = billing_months(stg_billing) if months is None else months
    return months.select(
        "customer_id", "revenue_month", _money(F.col("_rev")).alias("total_revenue"), as_ts_literal(run_ts).alias("updated_at")
    )


def billing_rollup(stg_billing: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Revenue, transactions and active months per customer in two small
    aggregations: customer-month first, then customer.  The second step reads
    only customer-month rows, so ARPU never needs a distinct count over facts.
    ``months`` are the billing months of the same rows, if at hand."""
    months = billing_months(stg_billing) if months is None else months
    return months.groupBy("customer_id").agg(
        F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_months")
    )


def arpu_from_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "customer_id",
        exact_ratio("_rev", "_months").alias("arpu"),
        F.col("_months").cast("int").alias("active_revenue_months"),
    )


def arpu(stg_billing: DataFrame, stg_customers: DataFrame, run_ts) -> DataFrame:
    """Revenue per active month for each billed customer, plus a zero row for
    every staged customer never billed."""
    billed = arpu_from_rollup(billing_rollup(stg_billing))
    unbilled = stg_customers.select("customer_id").join(billed.select("customer_id"), "customer_id", "left_anti")
    zero = unbilled.select(
        "customer_id", F.lit(0).cast("decimal(18,2)").alias("arpu"), F.lit(0).cast("int").alias("active_revenue_months")
    )
    return billed.unionByName(zero).withColumn("updated_at", as_ts_literal(run_ts))


def arpu_from_monthly(monthly: DataFrame) -> DataFrame:
    """ARPU rolled up from monthly revenue rows: summed revenue over the number
    of monthly rows."""
    rolled = monthly.groupBy("customer_id").agg(
        F.sum("total_revenue").alias("_rev"), F.count(F.lit(1)).alias("_months")
    )
    return arpu_from_rollup(rolled)


def session_buckets(stg_sessions: DataFrame, run_ts) -> DataFrame:
    return stg_sessions.select(
        "session_id",
        "customer_id",
        bucket_of("session_duration_sec").alias("session_bucket"),
        as_ts_literal(run_ts).alias("updated_at"),
    )


def session_distribution(buckets: DataFrame, run_ts, totals: DataFrame | None = None) -> DataFrame:
    """Sessions of each length per customer.  ``totals`` are the usage totals of the same sessions, if at hand."""
    if totals is not None:
        counts = [F.col(f"_{length}").cast("int").alias(f"{length}_sessions") for length in ("short", "medium", "long")]
        return totals.select("customer_id", *counts).withColumn("updated_at", as_ts_literal(run_ts))
    b = F.col("session_bucket")
    return buckets.groupBy("customer_id").agg(
        F.count_if(b == "short").cast("int").alias("short_sessions"),
        F.count_if(b == "medium").cast("int").alias("medium_sessions"),
        F.count_if(b == "long").cast("int").alias("long_sessions"),
    ).withColumn("updated_at", as_ts_literal(run_ts))


def warehouse_rows(
    customers: DataFrame,
    revenue: DataFrame,
    usage: DataFrame,
    arpu_rows: DataFrame,
    distribution: DataFrame,
    run_ts,
) -> DataFrame:
    """The 16-column analytics row per staged customer from the metric tables;
    a customer missing from a metric table gets zeros, and facts of customers
    without a profile drop out.  All inputs hold one row per customer, so the
    joins never multiply rows."""
    r = revenue.select("customer_id", "total_revenue", "total_transactions")
    u = usage.select("customer_id", "total_data_used_mb", "avg_session_duration_sec", "total_sessions")
    a = arpu_rows.select("customer_id", "arpu")
    d = distribution.select("customer_id", "short_sessions", "medium_sessions", "long_sessions")
    joined = (
        customers.select("customer_id", "customer_name", "email", "country", "customer_since")
        .join(r, "customer_id", "left")
        .join(u, "customer_id", "left")
        .join(a, "customer_id", "left")
        .join(d, "customer_id", "left")
    )
    return _finish_warehouse(joined, run_ts)


def _finish_warehouse(joined: DataFrame, run_ts) -> DataFrame:
    def money(c):
        return F.coalesce(F.col(c).cast("decimal(18,2)"), _zero_money())

    def count(c):
        return F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))

    out = joined.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        "customer_since",
        money("total_revenue").alias("total_revenue"),
        count("total_transactions").alias("total_transactions"),
        money("total_data_used_mb").alias("total_data_used_mb"),
        money("avg_session_duration_sec").alias("avg_session_duration_sec"),
        count("total_sessions").alias("total_sessions"),
        money("arpu").alias("arpu"),
        count("short_sessions").alias("short_sessions"),
        count("medium_sessions").alias("medium_sessions"),
        count("long_sessions").alias("long_sessions"),
    )
    return out.withColumn(
        "avg_data_per_session_mb", exact_ratio("total_data_used_mb", "total_sessions")
    ).withColumn("refreshed_at", as_ts_literal(run_ts)).select(*DW_COLUMNS)


def build_warehouse(stg_customers: DataFrame, stg_billing: DataFrame, stg_sessions: DataFrame, run_ts) -> DataFrame:
    """The analytics table straight from staged tables, for full runs.

    Equal to :func:`warehouse_rows` over the separate metric tables, but
    billing is aggregated once (revenue, transactions and ARPU from one
    customer-month rollup) and sessions once (usage and bucket counts from one
    aggregate), so each fact table is shuffled a single time.
    """
    bill = billing_rollup(stg_billing).select(
        "customer_id",
        _money(F.col("_rev")).alias("total_revenue"),
        F.col("_n").alias("total_transactions"),
        exact_ratio("_rev", "_months").alias("arpu"),
    )
    use = _usage_columns(usage_totals(stg_sessions), with_buckets=True)
    joined = (
        stg_customers.select("customer_id", "customer_name", "email", "country", "customer_since")
        .join(bill, "customer_id", "left")
        .join(use, "customer_id", "left")
    )
    return _finish_warehouse(joined, run_ts)
