"""The daily job and its backfill.

One call processes one window ``[lo, hi)``: it checks the window and appends
quarantine rows, stops when identifiers are missing, upserts the window's
staged facts and the fully restaged customers, recomputes the metrics of the
customers and customer-months the window touched from all staged history,
publishes the analytics table and finally advances the job's watermark.  A
backfill is the same call with a wide window over empty state.

Every step writes its table to the store and continues from the written copy,
so no step's lineage reaches back into an earlier step: a lost executor costs
at most the step it was running, and a failed run leaves the previous tables
and watermark in place.  Because metrics are recomputed rather than
incremented, rerunning a window is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from telemart import schemas as S
from telemart.functions.time import Window, as_ts_literal
from telemart.operators import incremental as I
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.operators import staging as T
from telemart.operators import watermarks as WM
from telemart.operators.merge import upsert
from telemart.plans.defaults import PIPELINE_NAME
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore, in_parallel

STATE_SCHEMAS = {
    "stg_billing": S.STG_BILLING,
    "stg_sessions": S.STG_SESSIONS,
    "stg_customers": S.STG_CUSTOMERS,
    "agg_user_revenue": S.AGG_USER_REVENUE,
    "agg_user_usage": S.AGG_USER_USAGE,
    "agg_monthly_revenue": S.AGG_MONTHLY_REVENUE,
    "agg_arpu": S.AGG_ARPU,
    "session_buckets": S.SESSION_BUCKETS,
    "agg_session_distribution": S.AGG_SESSION_DISTRIBUTION,
    "dw_user_analytics": S.DW_USER_ANALYTICS,
    "quarantine": S.QUARANTINE,
    "etl_watermarks": S.ETL_WATERMARKS,
}


@dataclass
class RunReport:
    """What one run did: the four check counts and whether it published."""

    window: Window
    checks: dict
    published: bool


def read_state(store: TableStore, name: str, partitions=None) -> DataFrame:
    return store.read(name, STATE_SCHEMAS[name], partitions)


def warehouse(store: TableStore) -> DataFrame:
    return read_state(store, "dw_user_analytics")


def check_window(store: TableStore, src: Sources, window: Window, run_ts) -> dict:
    """Append the quarantine rows of the four window checks and return their
    counts (one small aggregate job over the window's rows)."""
    near = src.within(window)
    counts = {
        r["check_name"]: r["issue_count"]
        for r in Q.window_check_counts(near.billing, near.sessions, near.customers, window).collect()
    }
    rows = (
        Q.quarantine_null_ids(near.billing, near.sessions, near.customers, window, run_ts)
        .unionByName(Q.quarantine_invalid_session_times(near.sessions, window, run_ts))
    )
    # copies outside the window are quarantined too, so whole tables are read, but only if an id is repeated
    if n := counts["duplicate_transaction_ids"]:
        rows = rows.unionByName(Q.quarantine_duplicate_transactions(src.billing, window, run_ts, near.billing, n))
    if n := counts["duplicate_session_ids"]:
        rows = rows.unionByName(Q.quarantine_duplicate_sessions(src.sessions, window, run_ts, near.sessions, n))
    store.append("quarantine", rows)
    return counts


def run_daily(
    store: TableStore,
    src: Sources,
    window: Window,
    run_ts=None,
    pipeline_name: str = PIPELINE_NAME,
    include_previous_owners: bool = False,
    freshness_max_lag_seconds: int | None = None,
) -> RunReport:
    """Run the daily job for ``window``.

    Raises :class:`QualityGateError` after committing quarantine rows when a
    fact row dated in the window, or any customer row, lacks an identifier;
    nothing else changes then.  All other tables, the warehouse and the
    watermark become current together at the end of a successful run.  With
    ``include_previous_owners`` the customers and months that lost a record to
    another customer are recomputed as well, so incremental results equal a
    rebuild even when records move.  With ``freshness_max_lag_seconds`` the run
    also refuses to publish when the newest billing or session event lags the
    window end by more than that (the run's writes are then dropped).
    """
    run_ts = run_ts if run_ts is not None else window.hi
    try:
        counts = check_window(store, src, window, run_ts)
        if counts["null_primary_identifiers"] > 0:
            store.flush(only=["quarantine"])
            Q.null_id_gate(counts["null_primary_identifiers"])
        if freshness_max_lag_seconds is not None:
            status = Q.freshness(src.billing, "billing", "transaction_date", window.hi, freshness_max_lag_seconds).unionByName(
                Q.freshness(src.sessions, "sessions", "start_time", window.hi, freshness_max_lag_seconds))
            stale = status.where(F.col("status") == "FAIL").collect()
            if stale:
                store.flush(only=["quarantine"])
                raise Q.QualityGateError(", ".join(f"{r['source_name']} stale ({r['lag_seconds']} s)" for r in stale))
        staged = _stage(store, src, window, run_ts, include_previous_owners)
        _refresh(store, staged, window, run_ts, pipeline_name, include_previous_owners)
    except Q.QualityGateError:
        raise
    except BaseException:
        # keep the quarantine evidence, drop the half-written run
        store.flush(only=["quarantine"])
        raise
    store.flush()
    return RunReport(window, counts, True)


def backfill(store: TableStore, src: Sources, window: Window, **kwargs) -> list[RunReport]:
    """Run the daily job over a long ``window`` and past rows without identifiers: if they stop the run, they
    stay in quarantine and the window is run again without them.  Returns the report of each run."""
    try:
        return [run_daily(store, src, window, **kwargs)]
    except Q.MissingIdentifiers as blocked:
        stopped = RunReport(window, {"null_primary_identifiers": blocked.rows}, False)
        return [stopped, run_daily(store, src.identified(window), window, **kwargs)]


def billing_day():
    """Partition of a staged transaction: the UTC day of its event time."""
    return F.date_format(F.col("transaction_ts"), "yyyy-MM-dd")


def session_day():
    return F.col("session_date").cast("string")


def upsert_days(store: TableStore, name: str, incoming: DataFrame, key: str, day):
    """Upsert ``incoming`` into the day-partitioned table ``name``, rewriting
    only the days that hold an incoming row or a version it replaces.  Returns
    the whole table after the write, the replaced versions, the rewritten days
    and the days holding incoming rows (short lists, collected to plan the
    partition write).  The first rows of a table have nothing to replace and
    are written straight to their days."""
    prior = read_state(store, name)
    if not store.exists(name):
        table = store.replace_partitioned(name, incoming, day)
        days = store.current_partitions(name)
        return table, prior, days, days
    incoming = store.replace(f"_incoming_{name}", incoming)
    replaced = prior.join(incoming.select(key), key, "left_semi")
    days = (incoming.select(day.alias("d"), F.lit(True).alias("inc"))
            .unionByName(replaced.select(day.alias("d"), F.lit(False).alias("inc")))
            .groupBy("d").agg(F.max("inc").alias("inc")).collect())
    touched = {r["d"] for r in days}
    with_incoming = {r["d"] for r in days if r["inc"]}
    kept = read_state(store, name, partitions=touched)
    table = store.replace_partitions(name, upsert(kept, incoming, key), day, touched, non_empty=with_incoming)
    return table, replaced, touched, with_incoming


# Bucket rows are stored with their session's day, the folder they live in;
# readers of the table see the four declared columns.
STORED_BUCKETS = T_.StructType(S.SESSION_BUCKETS.fields + [T_.StructField("session_date", T_.DateType())])


def buckets_with_day(stg_sessions: DataFrame) -> DataFrame:
    """The bucket of each staged session, which is as old as the session's staged version."""
    return stg_sessions.select(
        "session_id", "customer_id", T.bucket_of("session_duration_sec").alias("session_bucket"),
        F.col("loaded_at").alias("updated_at"), "session_date",
    )


def _other_partitions(store: TableStore, name: str, touched) -> DataFrame:
    """The rows of every partition not in ``touched``, in the declared columns."""
    every = read_state(store, name)
    keep = store.current_partitions(name) - {str(v) for v in touched}
    return read_state(store, name, partitions=keep) if keep else every.where(F.lit(False))


def _stage(store: TableStore, src: Sources, window: Window, run_ts, moved: bool) -> dict:
    """The staging writes in one wave.  Window facts are upserted
    by record id into their event-day partitions; customers are restaged in
    full.  Old versions are never removed, so DataFrames over them stay valid
    after the next version is written."""
    prior_c = read_state(store, "stg_customers")
    near = src.within(window)

    def billing_lane():
        inc = T.stage_billing(near.billing, window, run_ts)
        table, replaced, _, _ = upsert_days(store, "stg_billing", inc, "transaction_id", billing_day())
        return table, replaced

    def sessions_lane():
        inc = T.stage_sessions(near.sessions, window, run_ts)
        return upsert_days(store, "stg_sessions", inc, "session_id", session_day())

    (bill, replaced_b), (sess, replaced_s, days_s, inc_days_s), cust = in_parallel(
        billing_lane,
        sessions_lane,
        lambda: store.replace("stg_customers", upsert(prior_c, T.stage_customers(src.customers, run_ts), "customer_id")),
    )
    return {
        "bill": bill,
        "sess": sess,
        "cust": cust,
        "session_days": days_s,
        "incoming_session_days": inc_days_s,
        "replaced_b": replaced_b if moved else None,
        "replaced_s": replaced_s if moved else None,
    }


def _refresh(store: TableStore, staged: dict, window: Window, run_ts, pipeline_name: str, moved: bool) -> None:
    bill, sess, cust = staged["bill"], staged["sess"], staged["cust"]
    replaced_b, replaced_s = staged["replaced_b"], staged["replaced_s"]
    affected_b = I.touched_customers(bill, "transaction_ts", window, replaced_b)
    affected_s = I.touched_customers(sess, "start_ts", window, replaced_s)

    # Metrics of touched keys.  ARPU reads the refreshed monthly rows and the
    # bucket counts the refreshed buckets; both are computed from those plans
    # so all six tables are written in one wave of concurrent jobs.
    pairs = I.touched_months(bill, window, replaced_b)
    monthly = I.refresh_monthly_revenue(read_state(store, "agg_monthly_revenue"), bill, pairs, run_ts, moved)
    arpu = I.refresh_arpu(read_state(store, "agg_arpu"), monthly, affected_b, run_ts)
    if moved:
        arpu = arpu.where(F.col("active_revenue_months") > 0)
    # Buckets live in the same day partitions as their sessions: only the days
    # the session upsert touched are rewritten, each from its sessions.
    days = staged["session_days"]
    new_days = buckets_with_day(read_state(store, "stg_sessions", partitions=days))
    other_days = _other_partitions(store, "session_buckets", days)
    buckets = other_days.unionByName(new_days.select(*other_days.columns))
    dist = I.refresh_session_distribution(read_state(store, "agg_session_distribution"), buckets, affected_s, run_ts, moved)
    prior_rev = read_state(store, "agg_user_revenue")
    prior_use = read_state(store, "agg_user_usage")
    revenue, usage, _, arpu, _, dist = in_parallel(
        lambda: store.replace("agg_user_revenue", I.refresh_user_revenue(prior_rev, bill, affected_b, run_ts, moved)),
        lambda: store.replace("agg_user_usage", I.refresh_user_usage(prior_use, sess, affected_s, run_ts, moved)),
        lambda: store.replace("agg_monthly_revenue", monthly),
        lambda: store.replace("agg_arpu", arpu),
        lambda: store.replace_partitions("session_buckets", new_days, session_day(), days,
                                         non_empty=staged["incoming_session_days"], arranged=True),
        lambda: store.replace("agg_session_distribution", dist),
    )
    publish(store, M.warehouse_rows(cust, revenue, usage, arpu, dist, run_ts), pipeline_name, window.hi, run_ts)


def publish(store: TableStore, dw: DataFrame, pipeline_name: str, window_end, run_ts) -> None:
    """Write the warehouse table and the advanced watermark.  Both become
    current at the run's final flush, so the watermark never moves unless the
    warehouse was published with it."""
    marks = read_state(store, "etl_watermarks")
    in_parallel(
        lambda: publish_overwrite(store, dw),
        lambda: store.replace("etl_watermarks", WM.advance_watermark(marks, pipeline_name, window_end, run_ts)),
    )


def publish_overwrite(store: TableStore, dw: DataFrame) -> DataFrame:
    """Replace the warehouse table with exactly the 16 declared columns; the
    old version stays readable until the new one is committed."""
    return store.replace("dw_user_analytics", dw.select(*S.DW_COLUMNS))


def advance(store: TableStore, pipeline_name: str, window_end, run_ts) -> DataFrame:
    marks = read_state(store, "etl_watermarks")
    return store.replace("etl_watermarks", WM.advance_watermark(marks, pipeline_name, window_end, run_ts))


def write_metrics(store: TableStore, bill: DataFrame, sess: DataFrame, run_ts, write_buckets) -> tuple[DataFrame, ...]:
    """Write the metric tables of all staged facts, and return revenue, ARPU, usage and session mix per customer.
    The facts are summed up once, and the tables that share the sums are made from these.  ``write_buckets``
    writes the bucket of each session meanwhile."""
    months, totals, _ = in_parallel(
        lambda: store.replace("_billing_months", M.billing_months(bill)),
        lambda: store.replace("_usage_totals", M.usage_totals(sess)),
        write_buckets,
    )
    rollup = store.replace("_billing_rollup", M.billing_rollup(bill, months))
    arpu = M.arpu_from_rollup(rollup).withColumn("updated_at", as_ts_literal(run_ts))
    revenue, _, arpu, usage, dist = in_parallel(
        lambda: store.replace("agg_user_revenue", M.user_revenue(bill, run_ts, rollup)),
        lambda: store.replace("agg_monthly_revenue", M.monthly_revenue(bill, run_ts, months)),
        lambda: store.replace("agg_arpu", arpu),
        lambda: store.replace("agg_user_usage", M.user_usage(sess, run_ts, totals)),
        lambda: store.replace("agg_session_distribution", M.session_distribution(M.session_buckets(sess, run_ts), run_ts, totals)),
    )
    return revenue, arpu, usage, dist


def build_state(store: TableStore, src: Sources, window: Window, run_ts=None, pipeline_name: str = PIPELINE_NAME) -> None:
    """Write every staged and metric table for ``window`` from scratch, without
    checks: the starting state of an incremental scenario.  ARPU holds billed
    customers only, as incremental refreshes maintain it."""
    run_ts = run_ts if run_ts is not None else window.hi
    bill, sess, cust = in_parallel(
        lambda: store.replace_partitioned("stg_billing", T.stage_billing(src.billing, window, run_ts), billing_day()),
        lambda: store.replace_partitioned("stg_sessions", T.stage_sessions(src.sessions, window, run_ts), session_day()),
        lambda: store.replace("stg_customers", T.stage_customers(src.customers, run_ts)),
    )

    # stored sessions lie by day already, and so do their buckets
    revenue, arpu, usage, dist = write_metrics(
        store, bill, sess, run_ts,
        lambda: store.replace_partitioned("session_buckets", buckets_with_day(sess), session_day(), arranged=True),
    )
    publish(store, M.warehouse_rows(cust, revenue, usage, arpu, dist, run_ts), pipeline_name, window.hi, run_ts)
    store.flush()


def run_days(store: TableStore, src: Sources, first_day, last_day, lookback_days: int = 2, **kwargs) -> list[RunReport]:
    """Run the daily job for every day from ``first_day`` to ``last_day`` in
    ascending order, each with its lookback window."""
    import datetime as dt

    day = WM.day_start(first_day)
    end = WM.day_start(last_day)
    reports = []
    while day <= end:
        reports.append(run_daily(store, src, Window.lookback(day, lookback_days), **kwargs))
        day += dt.timedelta(days=1)
    return reports
