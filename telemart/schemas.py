"""Declared schemas of every source, state and output table.

Ids stay text, money and volumes are decimal(18,2), event times are UTC
timestamps.  Reading with a declared schema avoids inference and makes an empty
table carry the right columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SRC_BILLING = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
])

SRC_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("data_used_mb", MONEY),
])

SRC_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

CHURN_LABELS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("churned", T.BooleanType()),
])

PIPELINE_WATERMARKS = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("last_processed_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

ETL_WATERMARKS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("loaded_until", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

STG_BILLING = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STG_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("data_used_mb", MONEY),
    T.StructField("session_duration_sec", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STG_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_since", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

AGG_USER_REVENUE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("total_transactions", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

AGG_USER_USAGE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_data_used_mb", MONEY),
    T.StructField("avg_session_duration_sec", MONEY),
    T.StructField("total_sessions", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

AGG_MONTHLY_REVENUE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("revenue_month", T.DateType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("updated_at", T.TimestampType()),
])

AGG_ARPU = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("arpu", MONEY),
    T.StructField("active_revenue_months", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

SESSION_BUCKETS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_bucket", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

AGG_SESSION_DISTRIBUTION = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("short_sessions", T.IntegerType()),
    T.StructField("medium_sessions", T.IntegerType()),
    T.StructField("long_sessions", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("record_json", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])

VALIDATION_RESULTS = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("issue_count", T.IntegerType()),
    T.StructField("check_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

DW_USER_ANALYTICS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_since", T.TimestampType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_data_used_mb", MONEY),
    T.StructField("avg_session_duration_sec", MONEY),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("arpu", MONEY),
    T.StructField("short_sessions", T.LongType()),
    T.StructField("medium_sessions", T.LongType()),
    T.StructField("long_sessions", T.LongType()),
    T.StructField("avg_data_per_session_mb", MONEY),
    T.StructField("refreshed_at", T.TimestampType()),
])

@dataclass(frozen=True)
class Rules:
    """What every row of a table keeps to: a unique key, values in all columns but ``nullable``, and listed values."""

    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


TABLE_RULES = {
    "stg_billing": Rules(("transaction_id",)),
    "stg_sessions": Rules(("session_id",), nullable=("session_date",)),
    "stg_customers": Rules(("customer_id",), nullable=("email", "customer_since")),
    "agg_user_revenue": Rules(("customer_id",)),
    "agg_user_usage": Rules(("customer_id",)),
    "agg_monthly_revenue": Rules(("customer_id", "revenue_month")),
    "agg_arpu": Rules(("customer_id",)),
    "session_buckets": Rules(("session_id",), allowed={"session_bucket": ("short", "medium", "long")}),
    "agg_session_distribution": Rules(("customer_id",)),
}

DW_COLUMNS = [f.name for f in DW_USER_ANALYTICS.fields]

# Names of the raw source tables as they are stored.
SOURCE_TABLES = {
    "src_billing_transactions": SRC_BILLING,
    "src_network_sessions": SRC_SESSIONS,
    "src_customers": SRC_CUSTOMERS,
}
