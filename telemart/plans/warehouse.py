"""Full-history staging, metric tables and the analytics table.

Each job reads the raw extracts of ``source_dir``, stages the default window and
returns one table.  The ``*_SQL`` constants state the same tables in portable
SQL over views named like the source tables; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.operators import metrics as M
from telemart.operators import staging as T
from telemart.functions.time import ts_text
from telemart.plans.defaults import DEFAULT_RUN_TS, DEFAULT_WINDOW
from telemart.plans.sources import Sources


def staged(spark: SparkSession, source_dir: str, window=DEFAULT_WINDOW, run_ts=DEFAULT_RUN_TS):
    """Staged billing, sessions and customers of the default window."""
    src = Sources.load(spark, source_dir)
    return (
        T.stage_billing(src.billing, window, run_ts),
        T.stage_sessions(src.sessions, window, run_ts),
        T.stage_customers(src.customers, run_ts),
    )


def stg_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing of the default window, one row per transaction, latest version."""
    return staged(spark, source_dir)[0]


def stg_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network sessions of the default window, one row per session."""
    return staged(spark, source_dir)[1]


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned customer master, one row per customer."""
    return staged(spark, source_dir)[2]


def agg_user_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transaction count per billed customer."""
    return M.user_revenue(stg_billing(spark, source_dir), DEFAULT_RUN_TS)


def agg_user_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data volume, mean session length and session count per customer."""
    return M.user_usage(stg_sessions(spark, source_dir), DEFAULT_RUN_TS)


def agg_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer and calendar month."""
    return M.monthly_revenue(stg_billing(spark, source_dir), DEFAULT_RUN_TS)


def agg_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per active month, with zero rows for never-billed customers."""
    bill, _, cust = staged(spark, source_dir)
    return M.arpu(bill, cust, DEFAULT_RUN_TS)


def session_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged session classified short, medium or long."""
    return M.session_buckets(stg_sessions(spark, source_dir), DEFAULT_RUN_TS)


def agg_session_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short, medium and long session counts per customer."""
    return M.session_distribution(session_buckets(spark, source_dir), DEFAULT_RUN_TS)


def dw_user_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship analytics table: one row per staged customer."""
    bill, sess, cust = staged(spark, source_dir)
    return M.build_warehouse(cust, bill, sess, DEFAULT_RUN_TS)


# ---------------------------------------------------------------------------
# The same tables in portable SQL.  Exact means and ratios are computed in
# integer cents, ``(2 * cents + n) // (2 * n)``, which is the quotient rounded
# half away from zero for non-negative sums.

def _bounds(window, run_ts, lo_expr, hi_expr, run_expr) -> tuple[str, str, str]:
    """SQL expressions of the window bounds and stamp: literals by default, or
    expressions (for bounds that come from a control table)."""
    lo = lo_expr or f"TIMESTAMP '{window.lo_text}'"
    hi = hi_expr or f"TIMESTAMP '{window.hi_text}'"
    run = run_expr or f"TIMESTAMP '{ts_text(run_ts)}'"
    return lo, hi, run


def stg_billing_sql(window=DEFAULT_WINDOW, run_ts=DEFAULT_RUN_TS, lo_expr=None, hi_expr=None, run_expr=None) -> str:
    lo, hi, run = _bounds(window, run_ts, lo_expr, hi_expr, run_expr)
    return f"""
WITH w AS (
  SELECT transaction_id, customer_id, amount, CAST(transaction_date AS TIMESTAMP) AS transaction_ts
  FROM src_billing_transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND CAST(transaction_date AS TIMESTAMP) >= {lo}
    AND CAST(transaction_date AS TIMESTAMP) < {hi}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY transaction_ts DESC, customer_id DESC, amount DESC NULLS LAST) AS rn
  FROM w
)
SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount,
       transaction_ts, {run} AS loaded_at
FROM r WHERE rn = 1
"""


def stg_sessions_sql(window=DEFAULT_WINDOW, run_ts=DEFAULT_RUN_TS, lo_expr=None, hi_expr=None, run_expr=None) -> str:
    lo, hi, run = _bounds(window, run_ts, lo_expr, hi_expr, run_expr)
    return f"""
WITH w AS (
  SELECT session_id, customer_id, CAST(start_time AS TIMESTAMP) AS start_ts,
         CAST(end_time AS TIMESTAMP) AS end_ts, data_used_mb
  FROM src_network_sessions
  WHERE session_id IS NOT NULL AND customer_id IS NOT NULL
    AND CAST(start_time AS TIMESTAMP) >= {lo}
    AND CAST(start_time AS TIMESTAMP) < {hi}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id
      ORDER BY start_ts DESC, end_ts DESC NULLS LAST, customer_id DESC, data_used_mb DESC NULLS LAST) AS rn
  FROM w
)
SELECT session_id, customer_id, start_ts, end_ts, CAST(start_ts AS DATE) AS session_date,
       CAST(coalesce(data_used_mb, 0) AS DECIMAL(18,2)) AS data_used_mb,
       CAST(CASE WHEN end_ts > start_ts
                 THEN (epoch_us(end_ts) - epoch_us(start_ts) + 500000) // 1000000 ELSE 0 END AS INTEGER)
         AS session_duration_sec,
       {run} AS loaded_at
FROM r WHERE rn = 1
"""


# Upper-case the first character of each letter-or-digit run, lower-case the rest.
INITCAP_SQL = (
    "array_to_string(list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'),"
    " lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), '')"
)


def stg_customers_sql(run_ts=DEFAULT_RUN_TS) -> str:
    run = ts_text(run_ts)
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY (created_at IS NULL) DESC, CAST(created_at AS TIMESTAMP) DESC,
               name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM src_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       CASE WHEN name IS NULL THEN NULL ELSE {INITCAP_SQL.format(x="trim(name, ' ')")} END AS customer_name,
       lower(trim(email, ' ')) AS email,
       CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'Nigeria' ELSE trim(country, ' ') END AS country,
       CAST(created_at AS TIMESTAMP) AS customer_since,
       TIMESTAMP '{run}' AS loaded_at
FROM r WHERE rn = 1
"""


def cents_mean_sql(cents: str, n: str) -> str:
    """Non-negative ``cents / n`` rounded half away from zero, as decimal(18,2)."""
    return f"CAST(CAST((2 * ({cents}) + ({n})) // (2 * ({n})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def user_revenue_sql(billing_sql: str, run_ts) -> str:
    return f"""
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
       CAST(count(*) AS INTEGER) AS total_transactions, TIMESTAMP '{ts_text(run_ts)}' AS updated_at
FROM ({billing_sql}) b GROUP BY customer_id
"""


def user_usage_sql(sessions_sql: str, run_ts) -> str:
    return f"""
SELECT customer_id, CAST(sum(data_used_mb) AS DECIMAL(18,2)) AS total_data_used_mb,
       {cents_mean_sql("100 * sum(session_duration_sec)", "count(*)")} AS avg_session_duration_sec,
       CAST(count(*) AS INTEGER) AS total_sessions, TIMESTAMP '{ts_text(run_ts)}' AS updated_at
FROM ({sessions_sql}) s GROUP BY customer_id
"""


def monthly_revenue_sql(billing_sql: str, run_ts) -> str:
    return f"""
SELECT customer_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS revenue_month,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue, TIMESTAMP '{ts_text(run_ts)}' AS updated_at
FROM ({billing_sql}) b GROUP BY 1, 2
"""


def billed_arpu_sql(billing_sql: str) -> str:
    months = "count(DISTINCT date_trunc('month', transaction_ts))"
    return f"""
SELECT customer_id, {cents_mean_sql("CAST(sum(amount) * 100 AS HUGEINT)", months)} AS arpu,
       CAST({months} AS INTEGER) AS active_revenue_months
FROM ({billing_sql}) b GROUP BY customer_id
"""


def session_buckets_sql(sessions_sql: str, run_ts) -> str:
    return f"""
SELECT session_id, customer_id,
       CASE WHEN session_duration_sec < 60 THEN 'short'
            WHEN session_duration_sec < 300 THEN 'medium' ELSE 'long' END AS session_bucket,
       TIMESTAMP '{ts_text(run_ts)}' AS updated_at
FROM ({sessions_sql}) s
"""


def session_distribution_sql(buckets_sql: str, run_ts) -> str:
    return f"""
SELECT customer_id,
       CAST(count(*) FILTER (WHERE session_bucket = 'short') AS INTEGER) AS short_sessions,
       CAST(count(*) FILTER (WHERE session_bucket = 'medium') AS INTEGER) AS medium_sessions,
       CAST(count(*) FILTER (WHERE session_bucket = 'long') AS INTEGER) AS long_sessions,
       TIMESTAMP '{ts_text(run_ts)}' AS updated_at
FROM ({buckets_sql}) b GROUP BY customer_id
"""


def warehouse_sql(customers_sql: str, revenue_sql: str, usage_sql: str, arpu_sql: str, dist_sql: str, run_ts) -> str:
    return f"""
SELECT c.customer_id, c.customer_name, c.email, c.country, c.customer_since,
       coalesce(r.total_revenue, 0)::DECIMAL(18,2) AS total_revenue,
       coalesce(r.total_transactions, 0)::BIGINT AS total_transactions,
       coalesce(u.total_data_used_mb, 0)::DECIMAL(18,2) AS total_data_used_mb,
       coalesce(u.avg_session_duration_sec, 0)::DECIMAL(18,2) AS avg_session_duration_sec,
       coalesce(u.total_sessions, 0)::BIGINT AS total_sessions,
       coalesce(a.arpu, 0)::DECIMAL(18,2) AS arpu,
       coalesce(d.short_sessions, 0)::BIGINT AS short_sessions,
       coalesce(d.medium_sessions, 0)::BIGINT AS medium_sessions,
       coalesce(d.long_sessions, 0)::BIGINT AS long_sessions,
       CASE WHEN coalesce(u.total_sessions, 0) = 0 THEN 0::DECIMAL(18,2)
            ELSE {cents_mean_sql("CAST(u.total_data_used_mb * 100 AS HUGEINT)", "u.total_sessions")} END
         AS avg_data_per_session_mb,
       TIMESTAMP '{ts_text(run_ts)}' AS refreshed_at
FROM ({customers_sql}) c
LEFT JOIN ({revenue_sql}) r USING (customer_id)
LEFT JOIN ({usage_sql}) u USING (customer_id)
LEFT JOIN ({arpu_sql}) a USING (customer_id)
LEFT JOIN ({dist_sql}) d USING (customer_id)
"""


_RUN = DEFAULT_RUN_TS

STG_BILLING_SQL = stg_billing_sql()
STG_SESSIONS_SQL = stg_sessions_sql()
STG_CUSTOMERS_SQL = stg_customers_sql()
AGG_USER_REVENUE_SQL = user_revenue_sql(STG_BILLING_SQL, _RUN)
AGG_USER_USAGE_SQL = user_usage_sql(STG_SESSIONS_SQL, _RUN)
AGG_MONTHLY_REVENUE_SQL = monthly_revenue_sql(STG_BILLING_SQL, _RUN)
AGG_ARPU_SQL = f"""
SELECT customer_id, arpu, active_revenue_months, TIMESTAMP '{_RUN}' AS updated_at
FROM ({billed_arpu_sql(STG_BILLING_SQL)}) a
UNION ALL
SELECT c.customer_id, CAST(0 AS DECIMAL(18,2)), 0, TIMESTAMP '{_RUN}'
FROM ({STG_CUSTOMERS_SQL}) c
WHERE c.customer_id NOT IN (SELECT customer_id FROM ({STG_BILLING_SQL}) b)
"""
SESSION_BUCKETS_SQL = session_buckets_sql(STG_SESSIONS_SQL, _RUN)
AGG_SESSION_DISTRIBUTION_SQL = session_distribution_sql(SESSION_BUCKETS_SQL, _RUN)
DW_USER_ANALYTICS_SQL = warehouse_sql(
    STG_CUSTOMERS_SQL, AGG_USER_REVENUE_SQL, AGG_USER_USAGE_SQL, AGG_ARPU_SQL, AGG_SESSION_DISTRIBUTION_SQL, _RUN
)
