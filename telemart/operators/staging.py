"""Staging: raw extracts to one clean row per record id.

Retries and re-sends share the record id, so the latest version of each id wins
and exact copies count once; summing every copy would overstate revenue and
usage.  "Latest per key" is written as a grouped ``max`` over a struct that
leads with the event time.  That aggregate runs partially on the map side, so a
key with millions of copies collapses to one row per task before the shuffle,
where a ranking window would pull every copy of the key into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.text import DEFAULT_COUNTRY, clean_country, initcap_words, trim_spaces
from telemart.functions.time import Window, as_ts_literal, event_in_window, parse_ts

SHORT_MAX_SEC = 60   # below this a session is short
MEDIUM_MAX_SEC = 300  # below this (and from SHORT_MAX_SEC) a session is medium


def latest_per_key(df: DataFrame, keys: str | list[str], order_cols: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row whose ``order_cols`` (then payload) sort last."""
    keys = [keys] if isinstance(keys, str) else keys
    winner = F.max(F.struct(*[F.col(c) for c in order_cols + payload])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_cols + payload])


def billing_in_window(src: DataFrame, window: Window) -> DataFrame:
    """Raw billing rows with both ids whose event time lies in ``window``, with the
    parsed ``transaction_ts``."""
    return (
        src.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
        .where(event_in_window("transaction_date", window))
        .withColumn("transaction_ts", parse_ts("transaction_date"))
    )


def stage_billing(src: DataFrame, window: Window, run_ts) -> DataFrame:
    """Staged billing for ``window``.

    The window filter runs before deduplication, so a version outside the
    window never wins.  Per ``transaction_id`` the latest event time wins; rows
    tied on it are copies.  A NULL amount becomes 0.00 and the currency, whose
    spellings all mean the same currency, is dropped.
    """
    return latest_billing(billing_in_window(src, window).withColumn("loaded_at", as_ts_literal(run_ts)))


def latest_billing(rows: DataFrame) -> DataFrame:
    """The staged version of each transaction at each ``loaded_at`` among ``rows``."""
    latest = latest_per_key(rows, ["transaction_id", "loaded_at"], ["transaction_ts"], ["customer_id", "amount"])
    return latest.select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("amount"),
        "transaction_ts",
        "loaded_at",
    )


def sessions_in_window(src: DataFrame, window: Window) -> DataFrame:
    return (
        src.where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
        .where(event_in_window("start_time", window))
        .withColumn("start_ts", parse_ts("start_time"))
        .withColumn("end_ts", parse_ts("end_time"))
    )


def session_duration_sec(start_ts: str = "start_ts", end_ts: str = "end_ts"):
    """Whole seconds from start to end, rounded half away from zero, when the end
    is later than the start; 0 otherwise (reversed or open sessions)."""
    micros = F.unix_micros(F.col(end_ts)) - F.unix_micros(F.col(start_ts))
    rounded = F.call_function("div", micros + F.lit(500_000), F.lit(1_000_000))
    return F.when(F.col(end_ts) > F.col(start_ts), rounded).otherwise(F.lit(0)).cast("int")


def stage_sessions(src: DataFrame, window: Window, run_ts) -> DataFrame:
    """Staged sessions for ``window``: latest start per ``session_id``, the UTC
    calendar date of the start, zero-filled usage and a rounded duration."""
    return latest_sessions(sessions_in_window(src, window).withColumn("loaded_at", as_ts_literal(run_ts)))


def latest_sessions(rows: DataFrame) -> DataFrame:
    """The staged version of each session at each ``loaded_at`` among ``rows``."""
    latest = latest_per_key(rows, ["session_id", "loaded_at"], ["start_ts"], ["end_ts", "customer_id", "data_used_mb"])
    return latest.select(
        "session_id",
        "customer_id",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("session_date"),
        F.coalesce(F.col("data_used_mb"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("data_used_mb"),
        session_duration_sec().alias("session_duration_sec"),
        "loaded_at",
    )


def stage_customers(src: DataFrame, run_ts, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The customer master: the latest profile per id, a NULL ``created_at``
    counting as later than any time, with cleaned name, email and country."""
    rows = src.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("created_at").isNull().alias("_undated"),
        parse_ts("created_at").alias("customer_since"),
        "name",
        "email",
        "country",
    )
    latest = latest_per_key(rows, "customer_id", ["_undated", "customer_since"], ["name", "email", "country"])
    return latest.select(
        "customer_id",
        initcap_words(trim_spaces("name")).alias("customer_name"),
        F.lower(trim_spaces("email")).alias("email"),
        clean_country("country", default_country).alias("country"),
        "customer_since",
        as_ts_literal(run_ts).alias("loaded_at"),
    )


def stage_customers_full_refresh(src: DataFrame, run_ts, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The earlier customer load: every source row with an id, copies and repeated
    ids kept, no trimming; only a NULL country gets the default."""
    return src.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        initcap_words("name").alias("customer_name"),
        F.lower("email").alias("email"),
        F.coalesce(F.col("country"), F.lit(default_country)).alias("country"),
        parse_ts("created_at").alias("customer_since"),
        as_ts_literal(run_ts).alias("loaded_at"),
    )


def bucket_of(duration_col: str = "session_duration_sec"):
    """short below 60 s, medium from 60 to 299 s, long from 300 s."""
    d = F.col(duration_col)
    return (
        F.when(d < SHORT_MAX_SEC, F.lit("short"))
        .when(d < MEDIUM_MAX_SEC, F.lit("medium"))
        .otherwise(F.lit("long"))
    )
