"""Reports on how customers, load and revenue develop, and on what became of every row; each with the SQL
that states its result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from telemart.functions.time import Window
from telemart.operators import history as H
from telemart.operators import lifecycle as L
from telemart.operators import metrics as M
from telemart.operators import reconciliation as R
from telemart.plans import daily as D
from telemart.plans import jobs as J
from telemart.plans import warehouse as W
from telemart.plans.analytics import customer_value_segments
from telemart.plans.defaults import DEFAULT_RUN_TS, DEFAULT_WINDOW, PRIOR_WINDOW, RUN_WINDOW
from telemart.plans.sources import Sources
from telemart.sources import tables

#: Warehouse totals whose changes are reported, and the names of these changes.
MEASURES = {
    "total_revenue": "revenue_change", "total_transactions": "transactions_change",
    "total_data_used_mb": "data_mb_change", "total_sessions": "sessions_change",
}

#: The first and last day for which customers' metrics are kept; there is one such day in each month.
FIRST_SNAPSHOT, LAST_SNAPSHOT = date(2024, 4, 1), date(2025, 3, 1)


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most sessions open at once on each day, for capacity planning."""
    return L.peak_concurrent_sessions(W.stg_sessions(spark, source_dir))


def monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of each starting month's customers still active in later months."""
    bill, sess, _ = W.staged(spark, source_dir)
    return L.monthly_retention(bill, sess)


def customer_tenure_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and ARPU by months since signup."""
    bill, _, cust = W.staged(spark, source_dir)
    return L.tenure_revenue(bill, cust)


def revenue_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in revenue by new, returned, grown, shrunk and lost customers."""
    return L.revenue_changes(M.monthly_revenue(W.stg_billing(spark, source_dir), DEFAULT_RUN_TS))


def segment_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observed churn rate of each customer value segment."""
    segments = customer_value_segments(spark, source_dir)
    return L.segment_churn(segments, W.stg_customers(spark, source_dir), tables.read_churn_labels(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw billing row and its amount."""
    src = Sources.load(spark, source_dir)
    return R.revenue_reconciliation(src.billing, W.stg_customers(spark, source_dir), DEFAULT_WINDOW)


def currency_spelling_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw currency spellings by day, to catch new ones before they reach staging."""
    return R.currency_spellings(Sources.load(spark, source_dir).billing)


def daily_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers whose warehouse row a daily run changed, and by how much."""
    src = Sources.load(spark, source_dir)
    store = J.new_store(spark, "changes")
    D.build_state(store, src, PRIOR_WINDOW)
    before = D.warehouse(store)
    J.run_or_stop(store, src, RUN_WINDOW)
    return R.changed_rows(before, D.warehouse(store), "customer_id", MEASURES, ignore=("refreshed_at",))


def usage_between_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data each customer used between one charge and the next, to show where usage outruns what is paid."""
    bill, sess, _ = W.staged(spark, source_dir)
    return H.usage_between_charges(bill, sess)


def customer_month_end_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's metrics at every month's end, as known then: for trends, and to train models without hindsight."""
    src = Sources.load(spark, source_dir)
    people = W.stg_customers(spark, source_dir)
    return H.month_end_history(src.billing, src.sessions, people, DEFAULT_WINDOW.lo, FIRST_SNAPSHOT, LAST_SNAPSHOT)


# ---------------------------------------------------------------------------
# SQL of the same results

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT * FROM ({W.STG_SESSIONS_SQL}) q WHERE end_ts > start_ts),
instants AS (
  SELECT start_ts AS moment FROM s UNION SELECT end_ts FROM s UNION SELECT session_date::TIMESTAMP FROM s
),
changes AS (SELECT start_ts AS moment, 1 AS change FROM s UNION ALL SELECT end_ts, -1 FROM s UNION ALL SELECT moment, 0 FROM instants),
levels AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS open FROM changes GROUP BY moment
)
SELECT moment::DATE AS session_date, max(open)::BIGINT AS peak_sessions, arg_max(moment, (open, -epoch_us(moment))) AS peak_at
FROM levels WHERE moment::DATE IN (SELECT session_date FROM s) GROUP BY moment::DATE
"""

MONTHLY_RETENTION_SQL = f"""
WITH active AS (
  SELECT customer_id, date_trunc('month', transaction_ts)::DATE AS m FROM ({W.STG_BILLING_SQL}) b
  UNION SELECT customer_id, date_trunc('month', start_ts)::DATE FROM ({W.STG_SESSIONS_SQL}) s
),
firsts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, n, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(m) FROM active)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m FROM sizes
),
found AS (SELECT cohort, m, count(*) AS k FROM active JOIN firsts USING (customer_id) GROUP BY cohort, m)
SELECT g.cohort AS cohort_month, g.m AS activity_month, g.n AS cohort_customers, coalesce(k, 0) AS active_customers,
       (floor((20000 * coalesce(k, 0) + g.n) / (2 * g.n))::BIGINT / 10000.0)::DECIMAL(5,4) AS retention_rate
FROM grid g LEFT JOIN found f ON f.cohort = g.cohort AND f.m = g.m
"""

CUSTOMER_TENURE_REVENUE_SQL = f"""
WITH t AS (
  SELECT b.customer_id, date_trunc('month', transaction_ts) AS m, amount,
         date_diff('month', date_trunc('month', customer_since), date_trunc('month', transaction_ts)) AS tenure
  FROM ({W.STG_BILLING_SQL}) b JOIN ({W.STG_CUSTOMERS_SQL}) c ON b.customer_id = c.customer_id
)
SELECT tenure::INT AS tenure_months, sum(amount)::DECIMAL(18,2) AS total_revenue, count(DISTINCT (customer_id, m)) AS active_months,
       {W.cents_mean_sql('(sum(amount) * 100)::HUGEINT', 'count(DISTINCT (customer_id, m))')} AS arpu
FROM t GROUP BY tenure
"""

REVENUE_CHANGE_BRIDGE_SQL = f"""
WITH r AS (SELECT customer_id, revenue_month AS m, total_revenue AS v FROM ({W.AGG_MONTHLY_REVENUE_SQL}) q),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM r)::TIMESTAMP, (SELECT max(m) FROM r)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m),
filled AS (
  SELECT c.customer_id, months.m, coalesce(r.v, 0) AS v
  FROM (SELECT DISTINCT customer_id FROM r) c CROSS JOIN months LEFT JOIN r ON r.customer_id = c.customer_id AND r.m = months.m
),
steps AS (
  SELECT m, v, lag(v) OVER w AS p, max(abs(v)) OVER (PARTITION BY customer_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ever
  FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY m)
),
kinds AS (
  SELECT m, v - p AS change, CASE WHEN p = 0 AND ever = 0 THEN 'new' WHEN p = 0 THEN 'returned' WHEN v = 0 THEN 'lost'
                                  WHEN v > p THEN 'grown' ELSE 'shrunk' END AS kind
  FROM steps WHERE p IS NOT NULL AND v <> p
)
SELECT months.m AS revenue_month, k.kind AS change_type, count(kinds.m) AS customers, coalesce(sum(kinds.change), 0)::DECIMAL(18,2) AS revenue_change
FROM months CROSS JOIN (SELECT unnest({list(L.CHANGES)}) AS kind) k LEFT JOIN kinds ON kinds.m = months.m AND kinds.kind = k.kind
WHERE months.m > (SELECT min(m) FROM r) GROUP BY ALL
"""

_ROW_OUTCOMES = f"""
SELECT coalesce(b.amount, 0) AS amount, CASE
  WHEN transaction_id IS NULL OR customer_id IS NULL THEN 'missing_id'
  WHEN transaction_date IS NULL OR transaction_date::TIMESTAMP < TIMESTAMP '{DEFAULT_WINDOW.lo_text}'
    OR transaction_date::TIMESTAMP >= TIMESTAMP '{DEFAULT_WINDOW.hi_text}' THEN 'outside_window' END AS out,
  transaction_id, customer_id, transaction_date::TIMESTAMP AS moment
FROM src_billing_transactions b
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH raw AS ({_ROW_OUTCOMES}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY transaction_id ORDER BY moment DESC) AS version,
         row_number() OVER (PARTITION BY transaction_id ORDER BY moment DESC) AS place
  FROM raw WHERE out IS NULL
),
outcomes AS (
  SELECT out AS outcome, amount FROM raw WHERE out IS NOT NULL
  UNION ALL
  SELECT CASE WHEN version > 1 THEN 'superseded' WHEN place > 1 THEN 'repeated'
              WHEN customer_id IN (SELECT customer_id FROM ({W.STG_CUSTOMERS_SQL}) c) THEN 'reported' ELSE 'no_profile' END, amount
  FROM ranked
)
SELECT e.outcome, count(o.outcome) AS source_rows, coalesce(sum(o.amount), 0)::DECIMAL(18,2) AS amount
FROM (SELECT unnest({list(R.OUTCOMES)}) AS outcome) e LEFT JOIN outcomes o ON o.outcome = e.outcome GROUP BY e.outcome
"""

CURRENCY_SPELLING_AUDIT_SQL = """
SELECT transaction_date::TIMESTAMP::DATE AS transaction_day, currency, count(*) AS transactions,
       min(min(transaction_date::TIMESTAMP::DATE)) OVER (PARTITION BY currency) AS first_seen
FROM src_billing_transactions GROUP BY transaction_date::TIMESTAMP::DATE, currency
"""

_COMPARED = [c for c in D.S.DW_COLUMNS if c != "refreshed_at"]
DAILY_CHANGE_FEED_SQL = f"""
WITH before AS ({J.PRIOR_WAREHOUSE_SQL}), after AS ({J.DAILY_INCREMENTAL_RUN_SQL})
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       {', '.join(f'coalesce(a.{c}, 0) - coalesce(b.{c}, 0) AS {name}' for c, name in MEASURES.items())}
FROM before b FULL JOIN after a ON a.customer_id = b.customer_id
WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _COMPARED)}
"""

USAGE_BETWEEN_CHARGES_SQL = f"""
WITH c AS (SELECT customer_id, transaction_ts AS charged_at, sum(amount) AS amount FROM ({W.STG_BILLING_SQL}) b GROUP BY ALL),
u AS (
  SELECT s.customer_id, c.charged_at, count(*) AS sessions, sum(data_used_mb) AS mb
  FROM ({W.STG_SESSIONS_SQL}) s ASOF LEFT JOIN c ON s.customer_id = c.customer_id AND s.start_ts >= c.charged_at GROUP BY ALL
)
SELECT coalesce(c.customer_id, u.customer_id) AS customer_id, c.charged_at, coalesce(amount, 0)::DECIMAL(18,2) AS amount,
       coalesce(sessions, 0) AS sessions, coalesce(mb, 0)::DECIMAL(18,2) AS data_used_mb
FROM c FULL JOIN u ON c.customer_id = u.customer_id AND c.charged_at = u.charged_at
"""


def _snapshot_sql(day: date) -> str:
    """The analytics table of the facts known on ``day``."""
    known = Window.of(DEFAULT_WINDOW.lo, day)
    bill, sess = W.stg_billing_sql(known, day), W.stg_sessions_sql(known, day)
    rows = W.warehouse_sql(
        W.stg_customers_sql(day), W.user_revenue_sql(bill, day), W.user_usage_sql(sess, day), W.billed_arpu_sql(bill),
        W.session_distribution_sql(W.session_buckets_sql(sess, day), day), day,
    )
    return f"""
SELECT DATE '{day}' AS snapshot_date, customer_id, total_revenue, total_transactions, total_data_used_mb,
       avg_session_duration_sec, total_sessions, arpu
FROM ({rows}) w WHERE customer_since IS NULL OR customer_since < TIMESTAMP '{day} 00:00:00'
"""


CUSTOMER_MONTH_END_HISTORY_SQL = "UNION ALL".join(
    _snapshot_sql(date(2024 + month // 12, month % 12 + 1, 1)) for month in range(3, 15)
)
