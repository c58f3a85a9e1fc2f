"""Affected-key refreshes: recompute the metrics of the keys a run touched
from all staged history, then upsert them into the previous metric tables.

Recomputing instead of adding deltas makes reruns and overlapping windows
safe.  History is aggregated per key before the affected keys are selected, so a
customer with very many rows is collapsed before any shuffle by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.time import Window, as_ts_literal
from telemart.operators import metrics as M
from telemart.operators.merge import upsert


def touched_customers(staged: DataFrame, ts_col: str, window: Window, replaced: DataFrame | None = None) -> DataFrame:
    """Customers with a staged row dated in ``window``.  With ``replaced`` (the
    previous versions of incoming records) their former owners are included
    too, so a record that moved to another customer leaves no stale total."""
    ids = staged.where(window.contains(F.col(ts_col))).select("customer_id")
    if replaced is not None:
        ids = ids.unionByName(replaced.select("customer_id"))
    return ids.distinct()


def _for(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    return metrics.join(customers, "customer_id", "left_semi")


def _drop_emptied(prior: DataFrame, refreshed: DataFrame, affected: DataFrame, keys: list[str]) -> DataFrame:
    """Affected keys that no longer have any staged rows lose their old row."""
    gone = affected.join(refreshed.select("customer_id").distinct(), "customer_id", "left_anti")
    return prior.join(gone, "customer_id", "left_anti")


def refresh_user_revenue(prior: DataFrame, staged: DataFrame, affected: DataFrame, run_ts, drop_emptied=False) -> DataFrame:
    fresh = _for(M.user_revenue(staged, run_ts), affected)
    base = _drop_emptied(prior, fresh, affected, ["customer_id"]) if drop_emptied else prior
    return upsert(base, fresh, "customer_id")


def refresh_user_usage(prior: DataFrame, staged: DataFrame, affected: DataFrame, run_ts, drop_emptied=False) -> DataFrame:
    fresh = _for(M.user_usage(staged, run_ts), affected)
    base = _drop_emptied(prior, fresh, affected, ["customer_id"]) if drop_emptied else prior
    return upsert(base, fresh, "customer_id")


def touched_months(staged: DataFrame, window: Window, replaced: DataFrame | None = None) -> DataFrame:
    """Customer-months holding a staged transaction dated in ``window`` (and,
    with ``replaced``, the customer-months of replaced versions)."""
    pairs = staged.where(window.contains(F.col("transaction_ts"))).select(
        "customer_id", F.trunc("transaction_ts", "month").alias("revenue_month")
    )
    if replaced is not None:
        pairs = pairs.unionByName(
            replaced.select("customer_id", F.trunc("transaction_ts", "month").alias("revenue_month"))
        )
    return pairs.distinct()


def refresh_monthly_revenue(prior: DataFrame, staged: DataFrame, pairs: DataFrame, run_ts, drop_emptied=False) -> DataFrame:
    fresh = M.monthly_revenue(staged, run_ts).join(pairs, ["customer_id", "revenue_month"], "left_semi")
    base = prior
    if drop_emptied:
        gone = pairs.join(fresh.select("customer_id", "revenue_month"), ["customer_id", "revenue_month"], "left_anti")
        base = prior.join(gone, ["customer_id", "revenue_month"], "left_anti")
    return upsert(base, fresh, ["customer_id", "revenue_month"])


def refresh_arpu(prior: DataFrame, monthly: DataFrame, affected: DataFrame, run_ts) -> DataFrame:
    """ARPU of affected customers from their monthly rows: summed revenue over
    the number of monthly rows, 0.00 and 0 months when none are left."""
    rolled = M.arpu_from_monthly(monthly.join(affected, "customer_id", "left_semi"))
    fresh = affected.join(rolled, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("arpu"), F.lit(0).cast("decimal(18,2)")).alias("arpu"),
        F.coalesce(F.col("active_revenue_months"), F.lit(0)).cast("int").alias("active_revenue_months"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    return upsert(prior, fresh, "customer_id")


def refresh_session_buckets(prior: DataFrame, incoming_sessions: DataFrame, run_ts) -> DataFrame:
    return upsert(prior, M.session_buckets(incoming_sessions, run_ts), "session_id")


def refresh_session_distribution(prior: DataFrame, buckets: DataFrame, affected: DataFrame, run_ts, drop_emptied=False) -> DataFrame:
    fresh = _for(M.session_distribution(buckets, run_ts), affected)
    base = _drop_emptied(prior, fresh, affected, ["customer_id"]) if drop_emptied else prior
    return upsert(base, fresh, "customer_id")
