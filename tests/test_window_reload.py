"""The window-reload job on hand-made rows: gates, marks and the warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from telemart import schemas as S
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.plans import daily as D
from telemart.plans import window_reload
from telemart.plans.defaults import DEFAULT_WINDOW
from telemart.plans.store import TableStore
from tests.test_golden import BILLING, SESSIONS, sources


def _store(spark, path) -> TableStore:
    store = TableStore(spark, path, new=True)
    marks = [("billing", dt.date(2024, 1, 4), None), ("sessions", dt.date(2024, 1, 4), None)]
    store.replace("pipeline_watermarks", spark.createDataFrame(marks, S.PIPELINE_WATERMARKS))
    store.flush()
    return store


def _marks(store) -> dict:
    rows = store.read("pipeline_watermarks", S.PIPELINE_WATERMARKS).collect()
    return {r.source_name: r.last_processed_date for r in rows}


def test_faulty_facts_are_not_staged_and_a_repaired_run_of_the_same_day_is(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/reload")
    clean_billing = [r for r in BILLING if r[:2] != ("t1", "1") or r[2] == "120.00"]
    clean_sessions = SESSIONS[:2] + SESSIONS[3:]

    blocked = window_reload.run(store, sources(spark, billing=BILLING, sessions=clean_sessions), "2024-02-29")
    assert list(blocked) == ["billing"]
    assert store.read("stg_billing", S.STG_BILLING).count() == 0
    assert store.read("stg_sessions", S.STG_SESSIONS).count() > 0
    assert D.warehouse(store).count() == 0
    assert (_marks(store)["billing"], _marks(store)["sessions"]) == (dt.date(2024, 1, 4), dt.date(2024, 2, 29))

    assert not window_reload.run(store, sources(spark, billing=clean_billing, sessions=clean_sessions), "2024-02-29")
    found = {r.customer_id: r for r in D.warehouse(store).collect()}
    assert found["1"].total_revenue == Decimal("120.00") and found["2"].total_revenue == Decimal("0.29")
    assert found["2"].customer_name == "Ada Obi" and found["2"].country == " "
    assert _marks(store)["billing"] == dt.date(2024, 2, 29)
    assert store.read("validation_results", S.VALIDATION_RESULTS).count() == 8


def test_facts_without_repeated_ids_are_not_searched_for_copies(spark):
    src = sources(spark, billing=BILLING, sessions=SESSIONS)
    found = Q.quarantine_all_faults(src.billing, src.sessions, "2024-03-01", 0, 0)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    every = Q.quarantine_all_faults(src.billing, src.sessions, "2024-03-01")
    known = Q.quarantine_all_faults(src.billing, src.sessions, "2024-03-01", 9, 9)
    assert sorted(known.collect()) == sorted(every.collect())


def test_metric_tables_share_the_sums_of_the_facts(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/state", new=True)
    src = sources(spark, billing=BILLING, sessions=SESSIONS)
    D.build_state(store, src, DEFAULT_WINDOW)
    assert store.exists("_billing_months") and store.exists("_usage_totals")
    bill, sess = D.read_state(store, "stg_billing"), D.read_state(store, "stg_sessions")
    for name, table in {
        "agg_user_revenue": M.user_revenue(bill, DEFAULT_WINDOW.hi),
        "agg_monthly_revenue": M.monthly_revenue(bill, DEFAULT_WINDOW.hi),
        "agg_user_usage": M.user_usage(sess, DEFAULT_WINDOW.hi),
        "agg_session_distribution": M.session_distribution(D.read_state(store, "session_buckets"), DEFAULT_WINDOW.hi),
    }.items():
        assert sorted(D.read_state(store, name).collect()) == sorted(table.select(*D.STATE_SCHEMAS[name].names).collect())
