"""Incremental jobs: keyed upserts of a run window into earlier staged tables,
affected-key metric refreshes, the earlier watermark-driven window reloads and
the progress marks themselves.

The scenario is fixed by :mod:`telemart.plans.defaults`: history staged for the
prior window, then one daily run over the run window.  Stamps are the logical
end of each window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.functions.time import Window, as_date_literal, as_ts_literal, ts_text
from telemart.operators import incremental as I
from telemart.operators import metrics as M
from telemart.operators import staging as T
from telemart.operators import watermarks as WM
from telemart.operators.merge import replace_window, upsert
from telemart.plans import warehouse as W
from telemart.plans.defaults import DEFAULT_RUN_TS, DEFAULT_WINDOW, PIPELINE_NAME, PRIOR_WINDOW, RUN_WINDOW
from telemart.plans.sources import Sources
from telemart.sources import tables

HISTORY_START = DEFAULT_WINDOW.lo
V1_RUN_DATE = "2025-02-26"
V1_LOOKBACK_DAYS = 3
SET_MARK_SOURCE = "billing"
SET_MARK_DATE = "2025-01-15"
ADVANCE_WINDOW_END = "2025-01-16 00:00:00"

_P, _R = PRIOR_WINDOW.hi, RUN_WINDOW.hi


def _billing_pair(src: Sources):
    prior = T.stage_billing(src.billing, PRIOR_WINDOW, _P)
    incoming = T.stage_billing(src.billing, RUN_WINDOW, _R)
    return prior, incoming


def _session_pair(src: Sources):
    prior = T.stage_sessions(src.sessions, PRIOR_WINDOW, _P)
    incoming = T.stage_sessions(src.sessions, RUN_WINDOW, _R)
    return prior, incoming


def stg_billing_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged billing of the prior window with the run window upserted by id."""
    prior, incoming = _billing_pair(Sources.load(spark, source_dir))
    return upsert(prior, incoming, "transaction_id")


def stg_sessions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sessions of the prior window with the run window upserted by id."""
    prior, incoming = _session_pair(Sources.load(spark, source_dir))
    return upsert(prior, incoming, "session_id")


def incr_user_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue totals refreshed for customers billed in the run window."""
    src = Sources.load(spark, source_dir)
    prior, incoming = _billing_pair(src)
    after = upsert(prior, incoming, "transaction_id")
    affected = I.touched_customers(after, "transaction_ts", RUN_WINDOW)
    return I.refresh_user_revenue(M.user_revenue(prior, _P), after, affected, _R)


def incr_user_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage metrics refreshed for customers with a session in the run window."""
    src = Sources.load(spark, source_dir)
    prior, incoming = _session_pair(src)
    after = upsert(prior, incoming, "session_id")
    affected = I.touched_customers(after, "start_ts", RUN_WINDOW)
    return I.refresh_user_usage(M.user_usage(prior, _P), after, affected, _R)


def _monthly_after(src: Sources):
    prior, incoming = _billing_pair(src)
    after = upsert(prior, incoming, "transaction_id")
    pairs = I.touched_months(after, RUN_WINDOW)
    monthly = I.refresh_monthly_revenue(M.monthly_revenue(prior, _P), after, pairs, _R)
    return prior, after, monthly


def incr_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue refreshed for customer-months touched by the run window."""
    return _monthly_after(Sources.load(spark, source_dir))[2]


def incr_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARPU refreshed for customers billed in the run window from their monthly rows."""
    prior, after, monthly = _monthly_after(Sources.load(spark, source_dir))
    prior_arpu = M.arpu_from_rollup(M.billing_rollup(prior)).withColumn("updated_at", as_ts_literal(_P))
    affected = I.touched_customers(after, "transaction_ts", RUN_WINDOW)
    return I.refresh_arpu(prior_arpu, monthly, affected, _R)


def _buckets_after(src: Sources):
    prior, incoming = _session_pair(src)
    prior_buckets = M.session_buckets(prior, _P)
    return prior_buckets, incoming, I.refresh_session_buckets(prior_buckets, incoming, _R)


def incr_session_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-window sessions bucketed and upserted into the prior buckets."""
    return _buckets_after(Sources.load(spark, source_dir))[2]


def incr_session_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket counts refreshed for customers with a session in the run window."""
    prior_buckets, incoming, after = _buckets_after(Sources.load(spark, source_dir))
    affected = incoming.select("customer_id").distinct()
    return I.refresh_session_distribution(M.session_distribution(prior_buckets, _P), after, affected, _R)


def _v1_window(spark: SparkSession, source_dir: str, source: str) -> Window:
    marks = tables.read_pipeline_watermarks(spark, source_dir)
    return WM.window_from_bounds(WM.watermark_window_bounds(marks, V1_RUN_DATE, V1_LOOKBACK_DAYS), source)


def stg_billing_window_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier variant: the billing catch-up window replaced in staged billing."""
    src = Sources.load(spark, source_dir)
    window = _v1_window(spark, source_dir, "billing")
    prior = T.stage_billing(src.billing, Window(HISTORY_START, window.lo), window.lo)
    incoming = T.stage_billing(src.billing, window, window.hi)
    return replace_window(prior, incoming, window.contains(F.col("transaction_ts")), "transaction_id")


def stg_sessions_window_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier variant: the sessions catch-up window replaced in staged sessions,
    windowed by session date."""
    src = Sources.load(spark, source_dir)
    window = _v1_window(spark, source_dir, "sessions")
    prior = T.stage_sessions(src.sessions, Window(HISTORY_START, window.lo), window.lo)
    incoming = T.stage_sessions(src.sessions, window, window.hi)
    in_window = (F.col("session_date") >= as_date_literal(window.lo)) & (F.col("session_date") < as_date_literal(window.hi))
    return replace_window(prior, incoming, in_window, "session_id")


def stg_customers_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier variant: every customer row with an id, untrimmed and undeduplicated."""
    src = Sources.load(spark, source_dir)
    return T.stage_customers_full_refresh(src.customers, DEFAULT_RUN_TS)


def seed_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source marks with a 1970-01-01 mark inserted for every missing source."""
    Sources.load(spark, source_dir)
    return WM.seed_watermarks(tables.read_pipeline_watermarks(spark, source_dir), DEFAULT_RUN_TS)


def watermark_window_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact source's catch-up window from its stored mark."""
    Sources.load(spark, source_dir)
    return WM.watermark_window_bounds(tables.read_pipeline_watermarks(spark, source_dir), V1_RUN_DATE, V1_LOOKBACK_DAYS)


def advance_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The job mark moved to the window end, never back."""
    Sources.load(spark, source_dir)
    marks = tables.read_etl_watermarks(spark, source_dir)
    return WM.advance_watermark(marks, PIPELINE_NAME, ADVANCE_WINDOW_END, ADVANCE_WINDOW_END)


def set_source_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier variant: the billing mark overwritten with the run date."""
    Sources.load(spark, source_dir)
    marks = tables.read_pipeline_watermarks(spark, source_dir)
    stamp = WM.day_start(SET_MARK_DATE) + dt.timedelta(days=1)
    return WM.set_source_watermark(marks, SET_MARK_SOURCE, SET_MARK_DATE, stamp)


# ---------------------------------------------------------------------------
# Portable SQL of the same jobs.

def incremental_sql(prior_window: Window, run_window: Window) -> dict[str, str]:
    """SQL of the staged tables and metric tables after one daily run over
    ``run_window`` on state staged for ``prior_window``; stamps are the window ends."""
    p, r = prior_window.hi, run_window.hi
    prior_b, run_b = W.stg_billing_sql(prior_window, p), W.stg_billing_sql(run_window, r)
    prior_s, run_s = W.stg_sessions_sql(prior_window, p), W.stg_sessions_sql(run_window, r)
    up_b = upsert_sql(prior_b, run_b, ["transaction_id"])
    up_s = upsert_sql(prior_s, run_s, ["session_id"])
    aff_b = f"SELECT DISTINCT customer_id FROM ({up_b}) a WHERE {_in('transaction_ts', run_window)}"
    aff_s = f"SELECT DISTINCT customer_id FROM ({up_s}) a WHERE {_in('start_ts', run_window)}"
    touched = f"""
SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS revenue_month
FROM ({up_b}) a WHERE {_in('transaction_ts', run_window)}
"""
    monthly = f"""
SELECT * FROM ({W.monthly_revenue_sql(prior_b, p)}) p
WHERE (customer_id, revenue_month) NOT IN (SELECT (customer_id, revenue_month) FROM ({touched}) t)
UNION ALL
SELECT * FROM ({W.monthly_revenue_sql(up_b, r)}) f
WHERE (customer_id, revenue_month) IN (SELECT (customer_id, revenue_month) FROM ({touched}) t)
"""
    arpu = f"""
SELECT customer_id, arpu, active_revenue_months, TIMESTAMP '{ts_text(p)}' AS updated_at
FROM ({W.billed_arpu_sql(prior_b)}) p WHERE customer_id NOT IN ({aff_b})
UNION ALL
SELECT a.customer_id,
       CASE WHEN count(m.customer_id) = 0 THEN 0::DECIMAL(18,2)
            ELSE {W.cents_mean_sql("CAST(sum(m.total_revenue) * 100 AS HUGEINT)", "count(m.customer_id)")} END,
       CAST(count(m.customer_id) AS INTEGER), TIMESTAMP '{ts_text(r)}'
FROM ({aff_b}) a LEFT JOIN ({monthly}) m USING (customer_id)
GROUP BY a.customer_id
"""
    buckets = upsert_sql(W.session_buckets_sql(prior_s, p), W.session_buckets_sql(run_s, r), ["session_id"])
    aff_run_s = f"SELECT DISTINCT customer_id FROM ({run_s}) r"
    return {
        "stg_billing": up_b,
        "stg_sessions": up_s,
        "agg_user_revenue": _refresh_sql(
            W.user_revenue_sql(prior_b, p),
            W.user_revenue_sql(f"SELECT * FROM ({up_b}) s WHERE customer_id IN ({aff_b})", r), aff_b),
        "agg_user_usage": _refresh_sql(
            W.user_usage_sql(prior_s, p),
            W.user_usage_sql(f"SELECT * FROM ({up_s}) s WHERE customer_id IN ({aff_s})", r), aff_s),
        "agg_monthly_revenue": monthly,
        "agg_arpu": arpu,
        "session_buckets": buckets,
        "agg_session_distribution": _refresh_sql(
            W.session_distribution_sql(W.session_buckets_sql(prior_s, p), p),
            W.session_distribution_sql(f"SELECT * FROM ({buckets}) b WHERE customer_id IN ({aff_run_s})", r),
            aff_run_s),
    }


def _in(col: str, w: Window) -> str:
    return f"{col} >= TIMESTAMP '{w.lo_text}' AND {col} < TIMESTAMP '{w.hi_text}'"


def upsert_sql(prior: str, incoming: str, keys: list[str]) -> str:
    on = " AND ".join(f"p.{k} = i.{k}" for k in keys)
    return f"""
SELECT p.* FROM ({prior}) p WHERE NOT EXISTS (SELECT 1 FROM ({incoming}) i WHERE {on})
UNION ALL SELECT * FROM ({incoming}) i2
"""


def _refresh_sql(prior: str, fresh: str, affected: str) -> str:
    return f"""
SELECT * FROM ({prior}) p WHERE customer_id NOT IN ({affected})
UNION ALL SELECT * FROM ({fresh}) f
"""


def after_run_warehouse_sql(prior_window: Window, run_window: Window) -> str:
    """The analytics table formed from the tables after the run."""
    q = incremental_sql(prior_window, run_window)
    r = run_window.hi
    return W.warehouse_sql(
        W.stg_customers_sql(r), q["agg_user_revenue"], q["agg_user_usage"], q["agg_arpu"],
        q["agg_session_distribution"], r,
    )


_Q = incremental_sql(PRIOR_WINDOW, RUN_WINDOW)
STG_BILLING_UPSERT_SQL = _Q["stg_billing"]
STG_SESSIONS_UPSERT_SQL = _Q["stg_sessions"]
INCR_USER_REVENUE_SQL = _Q["agg_user_revenue"]
INCR_USER_USAGE_SQL = _Q["agg_user_usage"]
INCR_MONTHLY_REVENUE_SQL = _Q["agg_monthly_revenue"]
INCR_ARPU_SQL = _Q["agg_arpu"]
INCR_SESSION_BUCKETS_SQL = _Q["session_buckets"]
INCR_SESSION_DISTRIBUTION_SQL = _Q["agg_session_distribution"]

STG_CUSTOMERS_FULL_REFRESH_SQL = f"""
SELECT customer_id,
       CASE WHEN name IS NULL THEN NULL ELSE {W.INITCAP_SQL.format(x="name")} END AS customer_name,
       lower(email) AS email, coalesce(country, 'Nigeria') AS country,
       CAST(created_at AS TIMESTAMP) AS customer_since, TIMESTAMP '{DEFAULT_RUN_TS}' AS loaded_at
FROM src_customers WHERE customer_id IS NOT NULL
"""

SEED_WATERMARKS_SQL = f"""
SELECT source_name, last_processed_date, updated_at::TIMESTAMP AS updated_at FROM pipeline_watermarks
UNION ALL
SELECT s, DATE '1970-01-01', TIMESTAMP '{DEFAULT_RUN_TS}'
FROM (VALUES ('billing'), ('sessions'), ('customers')) v(s)
WHERE s NOT IN (SELECT source_name FROM pipeline_watermarks)
"""

WATERMARK_WINDOW_BOUNDS_SQL = f"""
SELECT v.s AS source_name,
       CAST(coalesce(m.last_processed_date, DATE '1970-01-01') - INTERVAL {V1_LOOKBACK_DAYS} DAY AS TIMESTAMP)
         AS window_start,
       CAST(DATE '{V1_RUN_DATE}' + INTERVAL 1 DAY AS TIMESTAMP) AS window_end
FROM (VALUES ('billing'), ('sessions')) v(s) LEFT JOIN pipeline_watermarks m ON m.source_name = v.s
"""

ADVANCE_WATERMARK_SQL = f"""
SELECT pipeline_name, loaded_until::TIMESTAMP AS loaded_until, updated_at::TIMESTAMP AS updated_at
FROM etl_watermarks WHERE pipeline_name <> '{PIPELINE_NAME}'
UNION ALL
SELECT '{PIPELINE_NAME}',
       greatest(coalesce((SELECT max(loaded_until::TIMESTAMP) FROM etl_watermarks WHERE pipeline_name = '{PIPELINE_NAME}'),
                         TIMESTAMP '{ADVANCE_WINDOW_END}'), TIMESTAMP '{ADVANCE_WINDOW_END}'),
       TIMESTAMP '{ADVANCE_WINDOW_END}'
"""

SET_SOURCE_WATERMARK_SQL = f"""
SELECT source_name, last_processed_date, updated_at::TIMESTAMP AS updated_at FROM pipeline_watermarks
WHERE source_name <> '{SET_MARK_SOURCE}'
UNION ALL
SELECT '{SET_MARK_SOURCE}', DATE '{SET_MARK_DATE}', CAST(DATE '{SET_MARK_DATE}' + INTERVAL 1 DAY AS TIMESTAMP)
"""


def _v1_bounds_sql(source: str) -> tuple[str, str]:
    mark = (f"coalesce((SELECT max(last_processed_date) FROM pipeline_watermarks WHERE source_name = '{source}'), "
            "DATE '1970-01-01')")
    lo = f"CAST({mark} - INTERVAL {V1_LOOKBACK_DAYS} DAY AS TIMESTAMP)"
    hi = f"CAST(DATE '{V1_RUN_DATE}' + INTERVAL 1 DAY AS TIMESTAMP)"
    return lo, hi


def _reload_billing_sql() -> str:
    lo, hi = _v1_bounds_sql("billing")
    start = f"TIMESTAMP '{ts_text(HISTORY_START)}'"
    prior = W.stg_billing_sql(lo_expr=start, hi_expr=lo, run_expr=lo)
    incoming = W.stg_billing_sql(lo_expr=lo, hi_expr=hi, run_expr=hi)
    return f"""
SELECT p.* FROM ({prior}) p
WHERE NOT (p.transaction_ts >= {lo} AND p.transaction_ts < {hi})
  AND p.transaction_id NOT IN (SELECT transaction_id FROM ({incoming}) i)
UNION ALL SELECT * FROM ({incoming}) i2
"""


def _reload_sessions_sql() -> str:
    lo, hi = _v1_bounds_sql("sessions")
    start = f"TIMESTAMP '{ts_text(HISTORY_START)}'"
    prior = W.stg_sessions_sql(lo_expr=start, hi_expr=lo, run_expr=lo)
    incoming = W.stg_sessions_sql(lo_expr=lo, hi_expr=hi, run_expr=hi)
    return f"""
SELECT p.* FROM ({prior}) p
WHERE NOT (p.session_date >= CAST({lo} AS DATE) AND p.session_date < CAST({hi} AS DATE))
  AND p.session_id NOT IN (SELECT session_id FROM ({incoming}) i)
UNION ALL SELECT * FROM ({incoming}) i2
"""


STG_BILLING_WINDOW_RELOAD_SQL = _reload_billing_sql()
STG_SESSIONS_WINDOW_RELOAD_SQL = _reload_sessions_sql()
