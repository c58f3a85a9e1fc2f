"""Streaming jobs: each reads the raw tables of a folder as file streams,
processes them to the end in checkpointed micro-batches and returns the table
the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart import schemas as S
from telemart.plans.defaults import DEFAULT_RUN_TS, DEFAULT_WINDOW
from telemart.plans.store import TableStore
from telemart.session import configure, scratch_path
from telemart.sources import tables
from telemart.streaming import ingest as G

BILLING_TABLE = "src_billing_transactions"
SESSIONS_TABLE = "src_network_sessions"


class StreamRun:
    """A state store and a checkpoint folder for one streaming job."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        configure(spark)
        self.root = root or scratch_path(spark, label)
        self.store = TableStore(spark, f"{self.root}/state", new=root is None)
        self.spark = spark

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def billing_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return G.file_stream(spark, source_dir, BILLING_TABLE, S.SRC_BILLING, files_per_batch)


def sessions_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return G.file_stream(spark, source_dir, SESSIONS_TABLE, S.SRC_SESSIONS, files_per_batch)


def run_stage_billing(run: StreamRun, source_dir: str) -> DataFrame:
    G.run_to_end(billing_stream(run.spark, source_dir), G.staging_handler(run.store, G.BILLING, DEFAULT_WINDOW),
                 run.checkpoint("stage_billing"))
    return G.staged_billing_view(run.store, DEFAULT_RUN_TS)


def run_stage_sessions(run: StreamRun, source_dir: str) -> DataFrame:
    G.run_to_end(sessions_stream(run.spark, source_dir), G.staging_handler(run.store, G.SESSIONS, DEFAULT_WINDOW),
                 run.checkpoint("stage_sessions"))
    return G.staged_sessions_view(run.store, DEFAULT_RUN_TS)


def run_quarantine_duplicates(run: StreamRun, source_dir: str) -> DataFrame:
    G.run_to_end(
        billing_stream(run.spark, source_dir),
        G.duplicates_handler(run.store, "transaction_id", "billing_transactions", S.SRC_BILLING.fieldNames(), DEFAULT_RUN_TS),
        run.checkpoint("dup_billing"),
    )
    G.run_to_end(
        sessions_stream(run.spark, source_dir),
        G.duplicates_handler(run.store, "session_id", "network_sessions", S.SRC_SESSIONS.fieldNames(), DEFAULT_RUN_TS),
        run.checkpoint("dup_sessions"),
    )
    return run.store.read("quarantine", S.QUARANTINE)


def run_daily_usage(run: StreamRun, source_dir: str) -> DataFrame:
    G.run_to_end(sessions_stream(run.spark, source_dir), G.daily_usage_handler(run.store, DEFAULT_WINDOW),
                 run.checkpoint("daily_usage"))
    return run.store.read("daily_usage", G._schema(run.store, "session_date date, sessions long, active_customers long, "
                          "total_data_mb decimal(18,2), short_sessions long, medium_sessions long, long_sessions long"))


def run_customer_revenue(run: StreamRun, source_dir: str) -> DataFrame:
    G.run_to_end(billing_stream(run.spark, source_dir),
                 G.customer_revenue_handler(run.store, DEFAULT_WINDOW, DEFAULT_RUN_TS),
                 run.checkpoint("customer_revenue"))
    return run.store.read("agg_user_revenue", S.AGG_USER_REVENUE)


def run_continuous_ingest(run: StreamRun, source_dir: str) -> DataFrame:
    feed = G.tag_billing(billing_stream(run.spark, source_dir)).unionByName(
        G.tag_sessions(sessions_stream(run.spark, source_dir))
    )
    customers = tables.read_customers(run.spark, source_dir)
    G.run_to_end(feed, G.analytics_handler(run.store, customers, DEFAULT_WINDOW, DEFAULT_RUN_TS),
                 run.checkpoint("analytics"))
    return run.store.read("dw_user_analytics", S.DW_USER_ANALYTICS)


def stream_stage_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing staged from the raw billing stream."""
    return run_stage_billing(StreamRun(spark, "stream-billing"), source_dir)


def stream_stage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions staged from the raw session stream."""
    return run_stage_sessions(StreamRun(spark, "stream-sessions"), source_dir)


def stream_quarantine_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every copy of repeated transaction and session ids, quarantined as repeats arrive."""
    return run_quarantine_duplicates(StreamRun(spark, "stream-duplicates"), source_dir)


def stream_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day usage maintained from the session stream."""
    return run_daily_usage(StreamRun(spark, "stream-daily"), source_dir)


def stream_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer maintained from the billing stream."""
    return run_customer_revenue(StreamRun(spark, "stream-revenue"), source_dir)


def continuous_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analytics table kept current from both fact streams."""
    return run_continuous_ingest(StreamRun(spark, "stream-analytics"), source_dir)


# ---------------------------------------------------------------------------
# What the streams must end with, in portable SQL: the batch results.

def _sql():
    from telemart.plans import checks as C
    from telemart.plans import reports as R
    from telemart.plans import warehouse as W

    dup = f"""
SELECT {C._BILL_JSON}::VARCHAR AS record_json, 'billing_transactions' AS source, TIMESTAMP '{DEFAULT_RUN_TS}' AS detected_at
FROM src_billing_transactions
WHERE transaction_id IN (SELECT transaction_id FROM src_billing_transactions WHERE transaction_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT {C._SESS_JSON}::VARCHAR, 'network_sessions', TIMESTAMP '{DEFAULT_RUN_TS}' FROM src_network_sessions
WHERE session_id IN (SELECT session_id FROM src_network_sessions WHERE session_id IS NOT NULL
                     GROUP BY 1 HAVING count(*) > 1)
"""
    return (W.STG_BILLING_SQL, W.STG_SESSIONS_SQL, dup, R.DAILY_USAGE_SUMMARY_SQL, W.AGG_USER_REVENUE_SQL,
            W.DW_USER_ANALYTICS_SQL)


(STREAM_STAGE_BILLING_SQL, STREAM_STAGE_SESSIONS_SQL, STREAM_QUARANTINE_DUPLICATES_SQL, STREAM_DAILY_USAGE_SQL,
 STREAM_CUSTOMER_REVENUE_SQL, CONTINUOUS_INGEST_STREAM_SQL) = _sql()
