"""Reporting jobs over the default-window staged tables and the analytics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import insights as I
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.plans import checks as C
from telemart.plans import warehouse as W
from telemart.plans.defaults import AS_OF, DEFAULT_RUN_TS, DEFAULT_WINDOW
from telemart.plans.sources import Sources

TOP_K = 100


def _dw(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dw_user_analytics(spark, source_dir)


def full_run_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every table a full run writes (eleven rows)."""
    src = Sources.load(spark, source_dir)
    bill, sess, cust = W.staged(spark, source_dir)
    revenue = M.user_revenue(bill, DEFAULT_RUN_TS)
    buckets = M.session_buckets(sess, DEFAULT_RUN_TS)
    tables = {
        "stg_billing": bill,
        "stg_sessions": sess,
        "stg_customers": cust,
        "agg_user_revenue": revenue,
        "agg_user_usage": M.user_usage(sess, DEFAULT_RUN_TS),
        "agg_monthly_revenue": M.monthly_revenue(bill, DEFAULT_RUN_TS),
        # billed customers only: one ARPU row per customer with revenue rows
        "agg_arpu": revenue,
        "session_buckets": buckets,
        "agg_session_distribution": M.session_distribution(buckets, DEFAULT_RUN_TS),
        "dw_user_analytics": M.build_warehouse(cust, bill, sess, DEFAULT_RUN_TS),
        "quarantine": Q.quarantine_null_ids(src.billing, src.sessions, src.customers, DEFAULT_WINDOW, DEFAULT_RUN_TS)
        .unionByName(Q.quarantine_duplicate_transactions(src.billing, DEFAULT_WINDOW, DEFAULT_RUN_TS))
        .unionByName(Q.quarantine_duplicate_sessions(src.sessions, DEFAULT_WINDOW, DEFAULT_RUN_TS))
        .unionByName(Q.quarantine_invalid_session_times(src.sessions, DEFAULT_WINDOW, DEFAULT_RUN_TS)),
    }
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def monthly_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company revenue, paying customers and transactions per month."""
    return I.monthly_revenue_totals(W.stg_billing(spark, source_dir))


def daily_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, paying customers and transactions per day."""
    return I.daily_revenue_summary(W.stg_billing(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per check and source for the default window: what the
    four daily checks would append."""
    src = Sources.load(spark, source_dir)
    w, run = DEFAULT_WINDOW, DEFAULT_RUN_TS
    parts = [
        ("null_primary_identifiers", Q.quarantine_null_ids(src.billing, src.sessions, src.customers, w, run)),
        ("duplicate_transaction_ids", Q.quarantine_duplicate_transactions(src.billing, w, run)),
        ("duplicate_session_ids", Q.quarantine_duplicate_sessions(src.sessions, w, run)),
        ("invalid_session_times", Q.quarantine_invalid_session_times(src.sessions, w, run)),
    ]
    out = None
    for name, df in parts:
        part = df.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("check_name"), "source", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def daily_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, active customers, volume and length mix per day."""
    return I.daily_usage_summary(W.stg_sessions(spark, source_dir))


def country_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, revenue, usage and mean ARPU per country value."""
    return I.country_revenue_summary(_dw(spark, source_dir))


def signup_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and usage per signup month."""
    return I.signup_cohort_revenue(_dw(spark, source_dir))


def top_revenue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred highest-revenue profiled customers, ties kept."""
    return I.top_revenue_customers(_dw(spark, source_dir), TOP_K)


def moved_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose raw copies name more than one customer."""
    src = Sources.load(spark, source_dir)
    return I.moved_transactions(src.billing, W.stg_billing(spark, source_dir))


def usage_spike_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions moving more than 0.25 MB per second."""
    return I.usage_spike_sessions(W.stg_sessions(spark, source_dir))


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, volume and mean length per UTC hour of day."""
    return I.hourly_traffic_profile(W.stg_sessions(spark, source_dir))


def customer_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest billing and session per customer and days idle at the reference date."""
    bill, sess, cust = W.staged(spark, source_dir)
    return I.customer_last_activity(cust, bill, sess, AS_OF)


def high_value_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with both high revenue and high data usage."""
    return I.high_value_customers(_dw(spark, source_dir))


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Established customers with low activity and low revenue."""
    return I.churn_risk(_dw(spark, source_dir))


def revenue_usage_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose usage and revenue disagree."""
    return I.revenue_usage_mismatch(_dw(spark, source_dir))


def orphan_fact_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids with staged facts but no profile."""
    bill, sess, cust = W.staged(spark, source_dir)
    return I.orphan_fact_customers(bill, sess, cust)


def dw_all_customer_ids(spark: SparkSession, source_dir: str, window=DEFAULT_WINDOW) -> DataFrame:
    """Analytics rows for every id seen in profiles, billing or sessions;
    ids without a profile get a placeholder profile."""
    bill, sess, cust = W.staged(spark, source_dir, window=window)
    people = I.customers_with_placeholders(cust, bill, sess)
    return M.build_warehouse(people, bill, sess, DEFAULT_RUN_TS)


# ---------------------------------------------------------------------------
# Portable SQL of the same reports.

_RUN = DEFAULT_RUN_TS
_DW = W.DW_USER_ANALYTICS_SQL
_SB = W.STG_BILLING_SQL
_SS = W.STG_SESSIONS_SQL
_SC = W.STG_CUSTOMERS_SQL


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) t)::BIGINT AS rows"


FULL_RUN_ROW_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("stg_billing", _SB),
    _count("stg_sessions", _SS),
    _count("stg_customers", _SC),
    _count("agg_user_revenue", W.AGG_USER_REVENUE_SQL),
    _count("agg_user_usage", W.AGG_USER_USAGE_SQL),
    _count("agg_monthly_revenue", W.AGG_MONTHLY_REVENUE_SQL),
    f"SELECT 'agg_arpu', (SELECT count(*) FROM ({W.AGG_ARPU_SQL}) t WHERE active_revenue_months > 0)::BIGINT",
    _count("session_buckets", W.SESSION_BUCKETS_SQL),
    _count("agg_session_distribution", W.AGG_SESSION_DISTRIBUTION_SQL),
    _count("dw_user_analytics", _DW),
    "SELECT 'quarantine', ((SELECT count(*) FROM ({a}) a) + (SELECT count(*) FROM ({b}) b) "
    "+ (SELECT count(*) FROM ({c}) c) + (SELECT count(*) FROM ({d}) d))::BIGINT".format(
        a=C.QUARANTINE_NULL_IDS_SQL, b=C.QUARANTINE_DUPLICATE_TRANSACTIONS_SQL,
        c=C.QUARANTINE_DUPLICATE_SESSIONS_SQL, d=C.QUARANTINE_INVALID_SESSION_TIMES_SQL),
])

MONTHLY_REVENUE_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS revenue_month,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT customer_id)::BIGINT AS paying_customers, count(*)::BIGINT AS transactions
FROM ({_SB}) b GROUP BY 1
"""

DAILY_REVENUE_SUMMARY_SQL = f"""
SELECT CAST(transaction_ts AS DATE) AS revenue_date, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT customer_id)::BIGINT AS paying_customers, count(*)::BIGINT AS transactions
FROM ({_SB}) b GROUP BY 1
"""

QUARANTINE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, source, count(*)::BIGINT AS rows FROM ({sql}) q GROUP BY source"
    for name, sql in [
        ("null_primary_identifiers", C.QUARANTINE_NULL_IDS_SQL),
        ("duplicate_transaction_ids", C.QUARANTINE_DUPLICATE_TRANSACTIONS_SQL),
        ("duplicate_session_ids", C.QUARANTINE_DUPLICATE_SESSIONS_SQL),
        ("invalid_session_times", C.QUARANTINE_INVALID_SESSION_TIMES_SQL),
    ]
)

DAILY_USAGE_SUMMARY_SQL = f"""
SELECT session_date, count(*)::BIGINT AS sessions, count(DISTINCT customer_id)::BIGINT AS active_customers,
       CAST(sum(data_used_mb) AS DECIMAL(18,2)) AS total_data_mb,
       (count(*) FILTER (WHERE session_duration_sec < 60))::BIGINT AS short_sessions,
       (count(*) FILTER (WHERE session_duration_sec >= 60 AND session_duration_sec < 300))::BIGINT AS medium_sessions,
       (count(*) FILTER (WHERE session_duration_sec >= 300))::BIGINT AS long_sessions
FROM ({_SS}) s GROUP BY 1
"""

COUNTRY_REVENUE_SUMMARY_SQL = f"""
SELECT country, count(*)::BIGINT AS customers, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(total_data_used_mb) AS DECIMAL(18,2)) AS total_data_mb,
       CAST(CAST((2 * CAST(sum(arpu) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_arpu
FROM ({_DW}) d GROUP BY country
"""

SIGNUP_COHORT_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', customer_since) AS DATE) AS cohort_month, count(*)::BIGINT AS customers,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue, sum(total_sessions)::BIGINT AS total_sessions,
       (count(*) FILTER (WHERE total_sessions > 0 OR total_transactions > 0))::BIGINT AS active_customers
FROM ({_DW}) d GROUP BY 1
"""

TOP_REVENUE_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, total_revenue, revenue_rank FROM (
  SELECT customer_id, customer_name, total_revenue,
         CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
  FROM ({_DW}) d
) r WHERE revenue_rank <= {TOP_K}
"""

MOVED_TRANSACTIONS_SQL = f"""
SELECT m.transaction_id, m.customer_count, s.customer_id AS staged_customer_id
FROM (
  SELECT transaction_id, count(DISTINCT customer_id)::BIGINT AS customer_count
  FROM src_billing_transactions WHERE transaction_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
) m LEFT JOIN ({_SB}) s USING (transaction_id)
"""

USAGE_SPIKE_SESSIONS_SQL = f"""
SELECT session_id, customer_id, session_duration_sec, data_used_mb FROM ({_SS}) s
WHERE session_duration_sec > 0 AND data_used_mb > 0.25 * session_duration_sec
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT CAST(hour(start_ts) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS sessions,
       CAST(sum(data_used_mb) AS DECIMAL(18,2)) AS total_data_mb,
       CAST(CAST((200 * sum(session_duration_sec) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_duration_sec
FROM ({_SS}) s GROUP BY 1
"""

CUSTOMER_LAST_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT c.customer_id,
         (SELECT max(transaction_ts) FROM ({_SB}) b WHERE b.customer_id = c.customer_id) AS last_transaction_ts,
         (SELECT max(start_ts) FROM ({_SS}) s WHERE s.customer_id = c.customer_id) AS last_session_ts
  FROM ({_SC}) c
)
SELECT customer_id, last_transaction_ts, last_session_ts,
       CAST(floor((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(greatest(last_transaction_ts, last_session_ts)))
                  / 86400000000.0) AS INTEGER) AS idle_days
FROM t
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT customer_id, total_revenue, total_data_used_mb FROM ({_DW}) d
WHERE total_revenue >= 100000.00 AND total_data_used_mb >= 5000.00
"""

CHURN_RISK_SQL = f"""
SELECT customer_id, customer_since, total_sessions, total_revenue FROM ({_DW}) d
WHERE customer_since IS NOT NULL AND customer_since <= TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 30 DAY
  AND total_sessions <= 5 AND total_revenue <= 5000.00
"""

REVENUE_USAGE_MISMATCH_SQL = f"""
SELECT customer_id,
       CASE WHEN total_data_used_mb >= 5000.00 AND total_revenue < 10000.00 THEN 'high_usage_low_revenue'
            ELSE 'high_revenue_low_usage' END AS mismatch_type,
       total_revenue, total_data_used_mb
FROM ({_DW}) d
WHERE (total_data_used_mb >= 5000.00 AND total_revenue < 10000.00)
   OR (total_revenue >= 100000.00 AND total_data_used_mb < 500.00)
"""

ORPHAN_FACT_CUSTOMERS_SQL = f"""
WITH ids AS (SELECT customer_id FROM ({_SB}) b UNION SELECT customer_id FROM ({_SS}) s)
SELECT i.customer_id,
       (SELECT count(*) FROM ({_SB}) b WHERE b.customer_id = i.customer_id)::BIGINT AS billing_rows,
       (SELECT count(*) FROM ({_SS}) s WHERE s.customer_id = i.customer_id)::BIGINT AS session_rows,
       CAST(coalesce((SELECT sum(amount) FROM ({_SB}) b WHERE b.customer_id = i.customer_id), 0) AS DECIMAL(18,2))
         AS total_revenue
FROM ids i WHERE i.customer_id NOT IN (SELECT customer_id FROM ({_SC}) c)
"""
