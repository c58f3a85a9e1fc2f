"""Data-quality jobs over the raw extracts and the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.plans import warehouse as W
from telemart.plans.defaults import AS_OF, DEFAULT_RUN_TS, DEFAULT_WINDOW
from telemart.plans.sources import Sources

LEDGER_RUN_DATE = "2025-01-15"
GATE_PREFIX = "src_billing"
FRESHNESS_MAX_LAG_SECONDS = 24 * 3600


def quarantine_null_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows missing identifiers: facts in the default window, customers always."""
    src = Sources.load(spark, source_dir)
    return Q.quarantine_null_ids(src.billing, src.sessions, src.customers, DEFAULT_WINDOW, DEFAULT_RUN_TS)


def quarantine_duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every copy of each transaction id repeated inside the default window."""
    src = Sources.load(spark, source_dir)
    return Q.quarantine_duplicate_transactions(src.billing, DEFAULT_WINDOW, DEFAULT_RUN_TS)


def quarantine_duplicate_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every copy of each session id repeated inside the default window."""
    src = Sources.load(spark, source_dir)
    return Q.quarantine_duplicate_sessions(src.sessions, DEFAULT_WINDOW, DEFAULT_RUN_TS)


def quarantine_invalid_session_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions in the default window that end before they start."""
    src = Sources.load(spark, source_dir)
    return Q.quarantine_invalid_session_times(src.sessions, DEFAULT_WINDOW, DEFAULT_RUN_TS)


def window_check_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four counts of the daily checks for the default window."""
    src = Sources.load(spark, source_dir)
    return Q.window_check_counts(src.billing, src.sessions, src.customers, DEFAULT_WINDOW)


def validation_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table identifier checks as PASS/FAIL ledger rows."""
    src = Sources.load(spark, source_dir)
    return Q.validation_ledger(src.billing, src.sessions, LEDGER_RUN_DATE)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed ledger checks that block the billing load; empty means go."""
    return Q.quality_gate_failures(validation_ledger(spark, source_dir), LEDGER_RUN_DATE, GATE_PREFIX)


def quarantine_all_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table quarantine of missing ids and every copy of repeated ids."""
    src = Sources.load(spark, source_dir)
    return Q.quarantine_all_faults(src.billing, src.sessions, DEFAULT_RUN_TS)


def staged_constraint_violations(bill: DataFrame, sess: DataFrame, cust: DataFrame, buckets: DataFrame) -> DataFrame:
    """Key, NOT NULL and allowed-value violations of the staged tables."""
    return (
        Q.constraint_violations(bill, "stg_billing", "transaction_id",
                                ["transaction_id", "customer_id", "amount", "transaction_ts"])
        .unionByName(Q.constraint_violations(
            sess, "stg_sessions", "session_id",
            ["session_id", "customer_id", "start_ts", "end_ts", "data_used_mb", "session_duration_sec"]))
        .unionByName(Q.constraint_violations(cust, "stg_customers", "customer_id",
                                             ["customer_id", "customer_name", "country"]))
        .unionByName(Q.constraint_violations(buckets, "session_buckets", None, [],
                                             {"session_bucket": Q.ALLOWED_BUCKETS}))
    )


def staged_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seventeen constraint counts over the staged tables of the default window."""
    bill, sess, cust = W.staged(spark, source_dir)
    return staged_constraint_violations(bill, sess, cust, M.session_buckets(sess, DEFAULT_RUN_TS))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, surplus ids and time range of every raw column."""
    src = Sources.load(spark, source_dir)
    return (
        Q.source_profile(src.billing, "src_billing_transactions", ("transaction_date",))
        .unionByName(Q.source_profile(src.sessions, "src_network_sessions", ("start_time", "end_time")))
        .unionByName(Q.source_profile(src.customers, "src_customers", ("created_at",)))
    )


def freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the newest billing and session events are recent enough."""
    src = Sources.load(spark, source_dir)
    return Q.freshness(src.billing, "billing", "transaction_date", AS_OF, FRESHNESS_MAX_LAG_SECONDS).unionByName(
        Q.freshness(src.sessions, "sessions", "start_time", AS_OF, FRESHNESS_MAX_LAG_SECONDS)
    )


def require_fresh(status: DataFrame) -> None:
    """Block publishing when any source is stale; ``status`` has one row per source."""
    stale = status.where(F.col("status") == "FAIL").collect()
    if stale:
        raise Q.QualityGateError(", ".join(f"{r['source_name']} stale ({r['lag_seconds']} s)" for r in stale))


# ---------------------------------------------------------------------------
# Portable SQL of the same checks.

_LO = DEFAULT_WINDOW.lo_text
_HI = DEFAULT_WINDOW.hi_text
_RUN = DEFAULT_RUN_TS


def _in_window(col: str) -> str:
    return f"CAST({col} AS TIMESTAMP) >= TIMESTAMP '{_LO}' AND CAST({col} AS TIMESTAMP) < TIMESTAMP '{_HI}'"


_BILL_JSON = ("to_json({'transaction_id': transaction_id, 'customer_id': customer_id, 'amount': amount, "
              "'currency': currency, 'transaction_date': transaction_date})")
_SESS_JSON = ("to_json({'session_id': session_id, 'customer_id': customer_id, 'start_time': start_time, "
              "'end_time': end_time, 'data_used_mb': data_used_mb})")
_CUST_JSON = ("to_json({'customer_id': customer_id, 'name': name, 'email': email, 'country': country, "
              "'created_at': created_at})")

def null_id_rows_sql(lo: str, hi: str) -> str:
    """Raw rows a window's identifier check quarantines (facts in the window, all customers)."""
    def inside(c):
        return f"CAST({c} AS TIMESTAMP) >= TIMESTAMP '{lo}' AND CAST({c} AS TIMESTAMP) < TIMESTAMP '{hi}'"
    return f"""
SELECT 1 AS x FROM src_billing_transactions
WHERE {inside('transaction_date')} AND (transaction_id IS NULL OR customer_id IS NULL)
UNION ALL SELECT 1 FROM src_network_sessions
WHERE {inside('start_time')} AND (session_id IS NULL OR customer_id IS NULL)
UNION ALL SELECT 1 FROM src_customers WHERE customer_id IS NULL
"""


QUARANTINE_NULL_IDS_SQL = f"""
SELECT {_BILL_JSON}::VARCHAR AS record_json, 'billing_transactions' AS source, TIMESTAMP '{_RUN}' AS detected_at
FROM src_billing_transactions
WHERE {_in_window('transaction_date')} AND (transaction_id IS NULL OR customer_id IS NULL)
UNION ALL
SELECT {_SESS_JSON}::VARCHAR, 'network_sessions', TIMESTAMP '{_RUN}'
FROM src_network_sessions
WHERE {_in_window('start_time')} AND (session_id IS NULL OR customer_id IS NULL)
UNION ALL
SELECT {_CUST_JSON}::VARCHAR, 'customers', TIMESTAMP '{_RUN}' FROM src_customers WHERE customer_id IS NULL
"""

_DUP_TX_IDS = f"""
SELECT transaction_id FROM src_billing_transactions
WHERE transaction_id IS NOT NULL AND {_in_window('transaction_date')}
GROUP BY transaction_id HAVING count(*) > 1
"""

_DUP_SESSION_IDS = f"""
SELECT session_id FROM src_network_sessions
WHERE session_id IS NOT NULL AND {_in_window('start_time')}
GROUP BY session_id HAVING count(*) > 1
"""

QUARANTINE_DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT {_BILL_JSON}::VARCHAR AS record_json, 'billing_transactions' AS source, TIMESTAMP '{_RUN}' AS detected_at
FROM src_billing_transactions WHERE transaction_id IN ({_DUP_TX_IDS})
"""

QUARANTINE_DUPLICATE_SESSIONS_SQL = f"""
SELECT {_SESS_JSON}::VARCHAR AS record_json, 'network_sessions' AS source, TIMESTAMP '{_RUN}' AS detected_at
FROM src_network_sessions WHERE session_id IN ({_DUP_SESSION_IDS})
"""

_INVALID_TIMES_WHERE = f"{_in_window('start_time')} AND CAST(end_time AS TIMESTAMP) < CAST(start_time AS TIMESTAMP)"

QUARANTINE_INVALID_SESSION_TIMES_SQL = f"""
SELECT {_SESS_JSON}::VARCHAR AS record_json, 'network_sessions' AS source, TIMESTAMP '{_RUN}' AS detected_at
FROM src_network_sessions WHERE {_INVALID_TIMES_WHERE}
"""

WINDOW_CHECK_COUNTS_SQL = f"""
SELECT 'null_primary_identifiers' AS check_name, (SELECT count(*) FROM ({QUARANTINE_NULL_IDS_SQL}) q)::BIGINT AS issue_count
UNION ALL SELECT 'duplicate_transaction_ids', (SELECT count(*) FROM ({_DUP_TX_IDS}) d)::BIGINT
UNION ALL SELECT 'duplicate_session_ids', (SELECT count(*) FROM ({_DUP_SESSION_IDS}) d)::BIGINT
UNION ALL SELECT 'invalid_session_times',
  (SELECT count(*) FROM src_network_sessions WHERE {_INVALID_TIMES_WHERE})::BIGINT
"""

_LEDGER_COUNTS = """
SELECT 'null_primary_ids_billing' AS check_name, 'src_billing_transactions' AS source_table,
       count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL) AS n FROM src_billing_transactions
UNION ALL
SELECT 'duplicate_transaction_ids', 'src_billing_transactions',
       count(transaction_id) - count(DISTINCT transaction_id) FROM src_billing_transactions
UNION ALL
SELECT 'null_primary_ids_sessions', 'src_network_sessions',
       count(*) FILTER (WHERE session_id IS NULL OR customer_id IS NULL) FROM src_network_sessions
UNION ALL
SELECT 'duplicate_session_ids', 'src_network_sessions',
       count(session_id) - count(DISTINCT session_id) FROM src_network_sessions
"""

VALIDATION_LEDGER_SQL = f"""
SELECT check_name, source_table, CAST(n AS INTEGER) AS issue_count, DATE '{LEDGER_RUN_DATE}' AS check_date,
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_LEDGER_COUNTS}) c
"""

QUALITY_GATE_SQL = f"""
SELECT check_name, issue_count FROM ({VALIDATION_LEDGER_SQL}) l
WHERE check_date = DATE '{LEDGER_RUN_DATE}' AND status = 'FAIL' AND starts_with(source_table, '{GATE_PREFIX}')
"""

QUARANTINE_ALL_FAULTS_SQL = f"""
SELECT {_BILL_JSON}::VARCHAR AS record_json, 'billing_transactions' AS source, TIMESTAMP '{_RUN}' AS detected_at
FROM src_billing_transactions WHERE transaction_id IS NULL OR customer_id IS NULL
UNION ALL
SELECT {_BILL_JSON}::VARCHAR, 'billing_transactions', TIMESTAMP '{_RUN}' FROM src_billing_transactions
WHERE transaction_id IN (SELECT transaction_id FROM src_billing_transactions WHERE transaction_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT {_SESS_JSON}::VARCHAR, 'network_sessions', TIMESTAMP '{_RUN}' FROM src_network_sessions
WHERE session_id IS NULL OR customer_id IS NULL
UNION ALL
SELECT {_SESS_JSON}::VARCHAR, 'network_sessions', TIMESTAMP '{_RUN}' FROM src_network_sessions
WHERE session_id IN (SELECT session_id FROM src_network_sessions WHERE session_id IS NOT NULL
                     GROUP BY 1 HAVING count(*) > 1)
"""


def _constraint_sql() -> str:
    parts = []
    tables = {
        "stg_billing": (W.STG_BILLING_SQL, "transaction_id", ["transaction_id", "customer_id", "amount", "transaction_ts"]),
        "stg_sessions": (W.STG_SESSIONS_SQL, "session_id",
                         ["session_id", "customer_id", "start_ts", "end_ts", "data_used_mb", "session_duration_sec"]),
        "stg_customers": (W.STG_CUSTOMERS_SQL, "customer_id", ["customer_id", "customer_name", "country"]),
    }
    for name, (sql, key, cols) in tables.items():
        parts.append(f"SELECT '{name}' AS table_name, '{key}' AS column_name, 'unique' AS rule, "
                     f"(count(*) - count(DISTINCT {key}))::BIGINT AS violations FROM ({sql}) t")
        for c in cols:
            parts.append(f"SELECT '{name}', '{c}', 'not_null', "
                         f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT FROM ({sql}) t")
    parts.append("SELECT 'session_buckets', 'session_bucket', 'allowed', (count(*) FILTER (WHERE session_bucket IS NULL "
                 f"OR session_bucket NOT IN ('short', 'medium', 'long')))::BIGINT FROM ({W.SESSION_BUCKETS_SQL}) t")
    return "\nUNION ALL\n".join(parts)


STAGED_CONSTRAINT_CHECK_SQL = _constraint_sql()


def _profile_sql() -> str:
    parts = []
    tables = {
        "src_billing_transactions": (["transaction_id", "customer_id", "amount", "currency", "transaction_date"],
                                     ["transaction_date"]),
        "src_network_sessions": (["session_id", "customer_id", "start_time", "end_time", "data_used_mb"],
                                 ["start_time", "end_time"]),
        "src_customers": (["customer_id", "name", "email", "country", "created_at"], ["created_at"]),
    }
    for table, (cols, times) in tables.items():
        for i, c in enumerate(cols):
            dup = f"(count({c}) - count(DISTINCT {c}))::BIGINT" if i == 0 else "NULL::BIGINT"
            tmin = f"min(CAST({c} AS TIMESTAMP))" if c in times else "NULL::TIMESTAMP"
            tmax = f"max(CAST({c} AS TIMESTAMP))" if c in times else "NULL::TIMESTAMP"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
                f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count, "
                f"{dup} AS duplicate_ids, {tmin} AS min_time, {tmax} AS max_time FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = _profile_sql()

FRESHNESS_CHECK_SQL = f"""
WITH n AS (
  SELECT 'billing' AS source_name, max(CAST(transaction_date AS TIMESTAMP)) AS newest_event_ts FROM src_billing_transactions
  UNION ALL
  SELECT 'sessions', max(CAST(start_time AS TIMESTAMP)) FROM src_network_sessions
)
SELECT source_name, newest_event_ts,
       (epoch(TIMESTAMP '{AS_OF}') - epoch(newest_event_ts))::BIGINT AS lag_seconds,
       CASE WHEN newest_event_ts IS NULL
              OR epoch(TIMESTAMP '{AS_OF}') - epoch(newest_event_ts) > {FRESHNESS_MAX_LAG_SECONDS}
            THEN 'FAIL' ELSE 'PASS' END AS status
FROM n
"""
