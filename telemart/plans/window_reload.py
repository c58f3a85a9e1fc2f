"""The daily job that reloads each fact source from its stored mark.

Checks run over whole source tables and leave ledger and quarantine rows.  Each fact source has its own
gate: one that fails a check is not staged, and keeps its mark.  The warehouse is rebuilt only from facts
that are both up to date.  Customers have no gate and are reloaded in full each time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from telemart import schemas as S
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.operators import staging as T
from telemart.operators import watermarks as WM
from telemart.operators.merge import merge_into, replace_window
from telemart.plans.daily import write_metrics
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore, in_parallel
from telemart.session import materialize

LOOKBACK_DAYS = 3


class Fact(NamedTuple):
    """How one fact source is staged: the name of its mark, its table as the ledger names it, and its target."""

    mark: str
    checked_as: str
    table: str
    schema: T_.StructType
    key: str
    event_time: str
    stage: Callable[..., DataFrame]


BILLING = Fact("billing", "src_billing", "stg_billing", S.STG_BILLING, "transaction_id", "transaction_ts", T.stage_billing)
SESSIONS = Fact("sessions", "src_network_sessions", "stg_sessions", S.STG_SESSIONS, "session_id", "start_ts", T.stage_sessions)


def run(store: TableStore, src: Sources, run_date: str, lookback_days: int = LOOKBACK_DAYS) -> dict[str, str]:
    """Run the job for ``run_date`` and return the failed checks of each fact source that was not staged.

    An empty result means that everything was staged and the warehouse rebuilt.  All tables that the run
    wrote become current together at its end.
    """
    run_ts = WM.day_start(run_date) + dt.timedelta(days=1)
    ledger = materialize(Q.validation_ledger(src.billing, src.sessions, run_date))
    surplus = {r["check_name"]: r["issue_count"] for r in ledger.collect()}
    faults = Q.quarantine_all_faults(
        src.billing, src.sessions, run_ts, surplus["duplicate_transaction_ids"], surplus["duplicate_session_ids"])
    in_parallel(
        lambda: store.append("validation_results", ledger),
        lambda: store.append("quarantine", faults),
        lambda: store.replace("stg_customers", T.stage_customers_full_refresh(src.customers, run_ts)),
    )
    marks = WM.seed_watermarks(store.read("pipeline_watermarks", S.PIPELINE_WATERMARKS), run_ts)
    bounds = WM.watermark_window_bounds(marks, run_date, lookback_days)
    blocked = {}
    for fact, rows in ((BILLING, src.billing), (SESSIONS, src.sessions)):
        try:  # only this run's ledger rows count: an earlier run of the same date may have failed
            Q.raise_on_failures(Q.quality_gate_failures(ledger, run_date, fact.checked_as))
        except Q.QualityGateError as failed:
            blocked[fact.mark] = str(failed)
            continue
        window = WM.window_from_bounds(bounds, fact.mark)
        fresh = materialize(fact.stage(rows, window, run_ts))
        inside = window.contains(F.col(fact.event_time))
        store.replace(fact.table, replace_window(store.read(fact.table, fact.schema), fresh, inside, fact.key))
        marks = WM.set_source_watermark(marks, fact.mark, run_date, run_ts)
    store.replace("pipeline_watermarks", marks)
    if not blocked:
        _rebuild(store, run_ts)
    store.flush()
    return blocked


def _rebuild(store: TableStore, run_ts: dt.datetime) -> None:
    """All metric tables from all staged rows, and their merge into the warehouse."""
    bill, sess = store.read("stg_billing", S.STG_BILLING), store.read("stg_sessions", S.STG_SESSIONS)

    revenue, arpu, usage, lengths = write_metrics(
        store, bill, sess, run_ts, lambda: store.replace("session_buckets", M.session_buckets(sess, run_ts)))
    customers = latest_profiles(store.read("stg_customers", S.STG_CUSTOMERS))
    fresh = M.warehouse_rows(customers, revenue, usage, arpu, lengths, run_ts).select(*S.DW_COLUMNS)
    current = store.read("dw_user_analytics", S.DW_USER_ANALYTICS)
    store.replace("dw_user_analytics", merge_into(current, fresh, "customer_id"))


def latest_profiles(customers: DataFrame) -> DataFrame:
    """One row for each customer id: the latest profile, where an undated one counts as the latest."""
    profile = ["customer_since", "customer_name", "email", "country"]
    latest = F.max(F.struct(F.col("customer_since").isNull().alias("undated"), *profile)).alias("latest")
    return customers.groupBy("customer_id").agg(latest).select("customer_id", *[f"latest.{c}" for c in profile])
