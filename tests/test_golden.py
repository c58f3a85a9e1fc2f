"""Hand-made edge cases with results worked out by hand.

All rows below are made up for the tests.  The window is [2024-01-01,
2024-03-01); quotes in names and countries carry significant spaces.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telemart import schemas as S
from telemart.functions.time import Window
from telemart.operators import incremental as I
from telemart.operators import merge as MG
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.operators import staging as T
from telemart.operators import watermarks as WM
from telemart.plans import daily as D
from telemart.plans.checks import staged_constraint_violations
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore

W = Window.of("2024-01-01", "2024-03-01")
RUN = "2024-03-01 00:00:00"

CUSTOMERS = [
    ("1", " mary-jane o'neil ", " MJ@Example.COM ", None, "2023-01-01 00:00:00"),
    ("2", "old name", "old@example.com", "Ghana", "2023-01-01 00:00:00"),
    ("2", "ADA OBI", "ada@example.com", " ", "2023-06-01 00:00:00"),
    ("3", "new user", None, "Kenya", "2024-02-25 00:00:00"),
]

BILLING = [
    ("t1", "1", "100.00", "NGN", "2024-01-10 08:00:00"),
    ("t1", "1", "120.00", "ngn", "2024-01-10 09:00:00"),
    ("t2", "1", None, "Naira", "2024-02-05 10:00:00"),
    ("t3", "2", "0.28", None, "2024-01-01 00:00:00"),
    ("t4", "2", "0.01", "NGN", "2024-02-29 23:59:59"),
    ("t5", "2", "999.00", "NGN", "2024-03-01 00:00:00"),
    ("t6", "9", "50.00", "NGN", "2024-01-15 12:00:00"),
]

SESSIONS = [
    ("s1", "1", "2024-01-20 10:00:00", "2024-01-20 10:00:59", "10.00"),
    ("s2", "1", "2024-01-20 11:00:00", "2024-01-20 11:01:00", "20.00"),
    ("s2", "1", "2024-01-20 11:00:00", "2024-01-20 11:01:00", "20.00"),
    ("s3", "1", "2024-01-20 12:00:00", "2024-01-20 12:04:59", None),
    ("s4", "1", "2024-01-20 13:00:00", "2024-01-20 13:05:00", "5.01"),
    ("s5", "2", "2024-01-20 10:00:00", "2024-01-20 09:58:00", "0.57"),
    ("s6", "2", "2024-01-20 11:00:00", "2024-01-20 11:00:00", "0.00"),
]


def _dec(rows, pos):
    return [tuple(Decimal(v) if (i == pos and v is not None) else v for i, v in enumerate(r)) for r in rows]


def sources(spark, billing=BILLING, sessions=SESSIONS, customers=CUSTOMERS) -> Sources:
    return Sources(
        spark.createDataFrame(_dec(billing, 2), S.SRC_BILLING),
        spark.createDataFrame(_dec(sessions, 4), S.SRC_SESSIONS),
        spark.createDataFrame(customers, S.SRC_CUSTOMERS),
    )


def warehouse_of(src: Sources):
    bill = T.stage_billing(src.billing, W, RUN)
    sess = T.stage_sessions(src.sessions, W, RUN)
    cust = T.stage_customers(src.customers, RUN)
    return {r["customer_id"]: r for r in M.build_warehouse(cust, bill, sess, RUN).collect()}


def test_warehouse_rows_by_hand(spark):
    dw = warehouse_of(sources(spark))
    assert set(dw) == {"1", "2", "3"}
    one, two, three = dw["1"], dw["2"], dw["3"]
    assert (one.customer_name, one.email, one.country) == ("Mary-Jane O'Neil", "mj@example.com", "Nigeria")
    assert (one.total_revenue, one.total_transactions) == (Decimal("120.00"), 2)
    assert (one.total_data_used_mb, one.avg_session_duration_sec, one.total_sessions) == (
        Decimal("35.01"), Decimal("179.50"), 4)
    assert one.arpu == Decimal("60.00")
    assert (one.short_sessions, one.medium_sessions, one.long_sessions) == (1, 2, 1)
    assert one.avg_data_per_session_mb == Decimal("8.75")
    assert (two.customer_name, two.email, two.country) == ("Ada Obi", "ada@example.com", "Nigeria")
    assert (two.total_revenue, two.total_transactions, two.arpu) == (Decimal("0.29"), 2, Decimal("0.15"))
    assert (two.total_data_used_mb, two.avg_session_duration_sec, two.total_sessions) == (
        Decimal("0.57"), Decimal("0.00"), 2)
    assert (two.short_sessions, two.medium_sessions, two.long_sessions) == (2, 0, 0)
    assert two.avg_data_per_session_mb == Decimal("0.29")
    assert (three.customer_name, three.email, three.country) == ("New User", None, "Kenya")
    assert (three.total_revenue, three.total_sessions, three.arpu, three.avg_data_per_session_mb) == (
        Decimal("0.00"), 0, Decimal("0.00"), Decimal("0.00"))


def test_warehouse_matches_metric_tables(spark):
    src = sources(spark)
    bill, sess, cust = T.stage_billing(src.billing, W, RUN), T.stage_sessions(src.sessions, W, RUN), \
        T.stage_customers(src.customers, RUN)
    buckets = M.session_buckets(sess, RUN)
    slow = M.warehouse_rows(cust, M.user_revenue(bill, RUN), M.user_usage(sess, RUN), M.arpu(bill, cust, RUN),
                            M.session_distribution(buckets, RUN), RUN)
    fast = M.build_warehouse(cust, bill, sess, RUN)
    assert sorted(slow.collect()) == sorted(fast.collect())


def test_orphan_in_revenue_not_in_warehouse(spark):
    src = sources(spark)
    rev = {r.customer_id for r in M.user_revenue(T.stage_billing(src.billing, W, RUN), RUN).collect()}
    assert "9" in rev and "9" not in warehouse_of(src)


def quarantine_rows(spark, src):
    return (
        Q.quarantine_null_ids(src.billing, src.sessions, src.customers, W, RUN)
        .unionByName(Q.quarantine_duplicate_transactions(src.billing, W, RUN))
        .unionByName(Q.quarantine_duplicate_sessions(src.sessions, W, RUN))
        .unionByName(Q.quarantine_invalid_session_times(src.sessions, W, RUN))
        .collect()
    )


def test_quarantine_holds_five_rows(spark):
    rows = quarantine_rows(spark, sources(spark))
    ids = sorted(r.record_json.split('"')[3] for r in rows)
    assert ids == ["s2", "s2", "s5", "t1", "t1"]
    assert all('"amount":null' not in r.record_json or "t2" in r.record_json for r in rows)


def test_null_fields_stay_in_record_json(spark):
    src = sources(spark, billing=BILLING + [("t7", None, None, None, "2024-01-05 00:00:00")])
    rows = Q.quarantine_null_ids(src.billing, src.sessions, src.customers, W, RUN).collect()
    assert rows[0].record_json == (
        '{"transaction_id":"t7","customer_id":null,"amount":null,"currency":null,'
        '"transaction_date":"2024-01-05 00:00:00"}'
    )


def test_third_copy_outside_window_is_quarantined_and_latest_wins(spark):
    src = sources(spark, billing=BILLING + [("t1", "1", "80.00", "NGN", "2023-12-01 00:00:00")])
    rows = [r for r in quarantine_rows(spark, src) if '"t1"' in r.record_json]
    assert len(rows) == 3
    assert warehouse_of(src)["1"].total_revenue == Decimal("120.00")


def test_undated_profile_wins(spark):
    src = sources(spark, customers=CUSTOMERS + [("2", "undated one", "u@x.org", "Ghana", None)])
    assert warehouse_of(src)["2"].customer_name == "Undated One"


def test_duration_rounds_half_away(spark):
    extra = [("s7", "3", "2024-01-21 10:00:00.000", "2024-01-21 10:00:59.600", "1.00"),
             ("s8", "3", "2024-01-21 11:00:00", "2024-01-21 11:00:59.400", "1.00")]
    src = sources(spark, sessions=SESSIONS + extra)
    staged = {r.session_id: r for r in T.stage_sessions(src.sessions, W, RUN).collect()}
    assert staged["s7"].session_duration_sec == 60
    assert staged["s8"].session_duration_sec == 59
    buckets = {r.session_id: r.session_bucket for r in M.session_buckets(T.stage_sessions(src.sessions, W, RUN), RUN).collect()}
    assert buckets["s7"] == "medium" and buckets["s8"] == "short"


def test_null_end_time_fails_constraint_check(spark):
    src = sources(spark, sessions=SESSIONS + [("s9", "1", "2024-01-22 10:00:00", None, "1.00")])
    bill, sess, cust = T.stage_billing(src.billing, W, RUN), T.stage_sessions(src.sessions, W, RUN), \
        T.stage_customers(src.customers, RUN)
    v = staged_constraint_violations(bill, sess, cust, M.session_buckets(sess, RUN))
    bad = {(r.table_name, r.column_name, r.rule): r.violations for r in v.collect() if r.violations}
    assert bad == {("stg_sessions", "end_ts", "not_null"): 1}
    with pytest.raises(Q.QualityGateError, match="stg_sessions.end_ts"):
        Q.raise_on_violations(v)


def _store(spark, tmp_dir) -> TableStore:
    return TableStore(spark, f"{tmp_dir}/store", new=True)


def test_gate_blocks_run_and_keeps_watermark(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    src = sources(spark)
    D.run_daily(store, src, W, run_ts=RUN)
    bad = sources(spark, billing=BILLING + [("t8", None, "5.00", "NGN", "2024-02-10 00:00:00")])
    before = sorted(D.warehouse(store).collect())
    with pytest.raises(Q.QualityGateError):
        D.run_daily(store, bad, W, run_ts=RUN)
    assert sorted(D.warehouse(store).collect()) == before
    marks = D.read_state(store, "etl_watermarks").collect()
    assert [(m.pipeline_name, m.loaded_until) for m in marks] == [("subscriber_daily", dt.datetime(2024, 3, 1))]
    # the failed run's quarantine rows are kept: 5 from the first run, 6 from the second
    assert D.read_state(store, "quarantine").count() == 11


def test_rerun_changes_only_stamps_and_doubles_quarantine(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    src = sources(spark)
    D.run_daily(store, src, W, run_ts=RUN)
    first = sorted(r[:-1] for r in D.warehouse(store).collect())
    D.run_daily(store, src, W, run_ts="2024-03-02 00:00:00")
    second = sorted(r[:-1] for r in D.warehouse(store).collect())
    assert first == second
    assert D.read_state(store, "quarantine").count() == 10


def test_late_rows_wait_for_backfill(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    D.run_daily(store, sources(spark), W, run_ts=RUN)
    late = BILLING + [("t10", "1", "7.00", "NGN", "2024-02-28 10:00:00"), ("t11", "1", "9.00", "NGN", "2024-02-20 10:00:00")]
    D.run_daily(store, sources(spark, billing=late), Window.lookback("2024-03-01", 2))
    staged = {r.transaction_id for r in D.read_state(store, "stg_billing").collect()}
    assert {"t10", "t5"} <= staged and "t11" not in staged


def test_moved_transaction_with_previous_owners(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    D.run_daily(store, sources(spark), W, run_ts=RUN)
    moved = [r if r[0] != "t6" else ("t6", "3", "50.00", "NGN", "2024-01-15 12:00:00") for r in BILLING]
    D.run_daily(store, sources(spark, billing=moved), W, run_ts=RUN, include_previous_owners=True)
    rev = {r.customer_id: r.total_revenue for r in D.read_state(store, "agg_user_revenue").collect()}
    assert rev.get("3") == Decimal("50.00") and "9" not in rev
    assert warehouse_of(sources(spark, billing=moved))["3"].total_revenue == Decimal("50.00")


def test_upsert_keeps_deleted_and_replace_window_removes(spark):
    src = sources(spark)
    prior = T.stage_billing(src.billing, W, RUN)
    without_t3 = sources(spark, billing=[r for r in BILLING if r[0] != "t3"])
    fresh = T.stage_billing(without_t3.billing, W, RUN)
    kept = {r.transaction_id for r in MG.upsert(prior, fresh, "transaction_id").collect()}
    gone = {r.transaction_id for r in MG.replace_window(prior, fresh, W.contains(F.col("transaction_ts")),
                                                        "transaction_id").collect()}
    assert "t3" in kept and "t3" not in gone


def test_watermarks_forward_only_and_earlier_variant_moves_back(spark):
    etl = spark.createDataFrame([("subscriber_daily", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1))], S.ETL_WATERMARKS)
    adv = WM.advance_watermark(etl, "subscriber_daily", "2024-02-01", RUN).collect()
    assert adv[0].loaded_until == dt.datetime(2024, 3, 1)
    new = WM.advance_watermark(etl, "other_job", "2024-02-01", RUN).collect()
    assert sorted((r.pipeline_name, r.loaded_until) for r in new) == [
        ("other_job", dt.datetime(2024, 2, 1)), ("subscriber_daily", dt.datetime(2024, 3, 1))]
    marks = spark.createDataFrame([("billing", dt.date(2024, 3, 1), None)], S.PIPELINE_WATERMARKS)
    back = WM.set_source_watermark(marks, "billing", "2024-01-31", RUN).collect()
    assert back[0].last_processed_date == dt.date(2024, 1, 31)
    seeded = WM.seed_watermarks(marks, RUN)
    assert sorted(r.source_name for r in seeded.collect()) == ["billing", "customers", "sessions"]
    assert sorted(WM.seed_watermarks(seeded, RUN).collect()) == sorted(seeded.collect())


def test_empty_sources_give_empty_tables_and_zero_checks(spark, tmp_dir):
    src = sources(spark, billing=[], sessions=[], customers=[])
    counts = {r.check_name: r.issue_count for r in Q.window_check_counts(src.billing, src.sessions, src.customers, W).collect()}
    assert counts == {"null_primary_identifiers": 0, "duplicate_transaction_ids": 0, "duplicate_session_ids": 0,
                      "invalid_session_times": 0}
    store = _store(spark, tmp_dir)
    D.run_daily(store, src, W, run_ts=RUN)
    dw = D.warehouse(store)
    assert dw.count() == 0 and dw.schema == S.DW_USER_ANALYTICS


def test_incremental_refresh_equals_rebuild_when_nothing_moves(spark):
    src = sources(spark)
    early, late = Window.of("2024-01-01", "2024-02-01"), Window.of("2024-02-01", "2024-03-01")
    prior = T.stage_billing(src.billing, early, RUN)
    after = MG.upsert(prior, T.stage_billing(src.billing, late, RUN), "transaction_id")
    affected = I.touched_customers(after, "transaction_ts", late)
    inc = I.refresh_user_revenue(M.user_revenue(prior, RUN), after, affected, RUN)
    full = M.user_revenue(T.stage_billing(src.billing, W, RUN), RUN)
    assert sorted(inc.collect()) == sorted(full.collect())


def test_day_by_day_equals_one_run(spark, tmp_dir):
    src = sources(spark)
    daily_store = TableStore(spark, f"{tmp_dir}/days", new=True)
    D.run_days(daily_store, src, "2024-01-09", "2024-01-21", lookback_days=2)
    one = TableStore(spark, f"{tmp_dir}/one", new=True)
    D.run_daily(one, src, Window.of("2024-01-07", "2024-01-22"))

    def without_stamp(store, name):
        df = D.read_state(store, name)
        return sorted(tuple(r)[:-1] for r in df.collect())

    for name in ["stg_billing", "stg_sessions", "session_buckets", "agg_session_distribution", "dw_user_analytics"]:
        assert without_stamp(daily_store, name) == without_stamp(one, name)
    marks = D.read_state(daily_store, "etl_watermarks").collect()
    assert marks[0].loaded_until == dt.datetime(2024, 1, 22)


def test_stale_sources_block_publishing(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    src = sources(spark)
    # newest billing event is 2024-03-01 00:00, newest session 2024-01-20 13:00
    with pytest.raises(Q.QualityGateError, match="sessions stale"):
        D.run_daily(store, src, Window.of("2024-02-01", "2024-03-02"), freshness_max_lag_seconds=86400)
    assert D.warehouse(store).count() == 0
    assert D.read_state(store, "etl_watermarks").count() == 0
    D.run_daily(store, src, Window.of("2024-01-19", "2024-01-21"), freshness_max_lag_seconds=86400 * 30)
    assert D.warehouse(store).count() == 3
