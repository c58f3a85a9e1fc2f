"""Streaming jobs end where the batch jobs are, however the input is cut into
micro-batches, in whatever order the pieces arrive, across restarts and when
a batch is delivered twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemart import schemas as S
from telemart.plans import reports as R
from telemart.plans import streams as ST
from telemart.plans import warehouse as W
from telemart.streaming import ingest as G

from tests.helpers import assert_same, duckdb_over

FACTS = ["src_billing_transactions", "src_network_sessions"]


def split(src: str, dst: str, pieces: int, order=None) -> list[list[str]]:
    """Cut each fact table into ``pieces`` row-order files; returns, per piece
    index, the file names, so a test can drop them in stages."""
    os.makedirs(dst, exist_ok=True)
    staged = [[] for _ in range(pieces)]
    for t in FACTS:
        tab = pq.read_table(f"{src}/{t}.parquet")
        n = tab.num_rows
        for i in range(pieces):
            piece = tab.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
            os.makedirs(f"{dst}/{t}.parquet", exist_ok=True)
            name = f"{t}.parquet/part-{(order or list(range(pieces))).index(i):04d}.parquet"
            staged[i].append((piece, name))
    pq.write_table(pq.read_table(f"{src}/src_customers.parquet"), f"{dst}/src_customers.parquet")
    return staged


def drop(staged, dst, indexes):
    for i in indexes:
        for piece, name in staged[i]:
            pq.write_table(piece, f"{dst}/{name}")


def test_stage_billing_across_restart(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    staged = split(src, inbox, 4)
    drop(staged, inbox, [0, 1])
    run = ST.StreamRun(spark, "t", root=f"{tmp_dir}/run")
    ST.run_stage_billing(run, inbox)
    drop(staged, inbox, [2, 3])
    resumed = ST.StreamRun(spark, "t", root=f"{tmp_dir}/run")
    out = ST.run_stage_billing(resumed, inbox)
    assert_same(out, duckdb_over(src), W.STG_BILLING_SQL)


def test_sessions_and_daily_usage_out_of_order(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    staged = split(src, inbox, 3, order=[2, 0, 1])
    drop(staged, inbox, range(3))
    con = duckdb_over(src)
    assert_same(ST.run_stage_sessions(ST.StreamRun(spark, "s", root=f"{tmp_dir}/a"), inbox), con, W.STG_SESSIONS_SQL)
    assert_same(ST.run_daily_usage(ST.StreamRun(spark, "d", root=f"{tmp_dir}/b"), inbox), con, R.DAILY_USAGE_SUMMARY_SQL)


def test_revenue_and_duplicates_in_batches(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    drop(split(src, inbox, 3), inbox, range(3))
    con = duckdb_over(src)
    assert_same(ST.run_customer_revenue(ST.StreamRun(spark, "r", root=f"{tmp_dir}/a"), inbox), con,
                W.AGG_USER_REVENUE_SQL)
    assert_same(ST.run_quarantine_duplicates(ST.StreamRun(spark, "q", root=f"{tmp_dir}/b"), inbox), con,
                ST.STREAM_QUARANTINE_DUPLICATES_SQL, json_cols=True)


def test_continuous_ingest_in_batches(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    drop(split(src, inbox, 2, order=[1, 0]), inbox, range(2))
    out = ST.run_continuous_ingest(ST.StreamRun(spark, "c", root=f"{tmp_dir}/a"), inbox)
    assert_same(out, duckdb_over(src), W.DW_USER_ANALYTICS_SQL)


def test_replayed_batch_is_skipped(spark, tmp_dir):
    run = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x")
    # made-up billing rows: a retry later in time, under another customer
    batch = spark.createDataFrame(
        [("t1", "1", None, "NGN", "2024-05-01 10:00:00"), ("t1", "2", None, "NGN", "2024-05-01 11:00:00")],
        S.SRC_BILLING,
    ).withColumn("amount", F.lit("10.00").cast("decimal(18,2)"))
    handler = G.customer_revenue_handler(run.store, ST.DEFAULT_WINDOW, ST.DEFAULT_RUN_TS)
    handler(batch, 0)
    handler(batch, 0)
    rows = run.store.read("agg_user_revenue", S.AGG_USER_REVENUE).collect()
    assert [(r.customer_id, r.total_revenue, r.total_transactions) for r in rows] == [("2", 10, 1)]
    older = spark.createDataFrame([("t1", "1", None, "NGN", "2024-05-01 09:00:00")], S.SRC_BILLING)
    handler(older, 1)
    rows = run.store.read("agg_user_revenue", S.AGG_USER_REVENUE).collect()
    assert [(r.customer_id, r.total_transactions) for r in rows] == [("2", 1)]


def test_compaction_mid_stream_changes_nothing(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    staged = split(src, inbox, 4)
    drop(staged, inbox, [0, 1])
    root = f"{tmp_dir}/run"
    ST.run_customer_revenue(ST.StreamRun(spark, "c", root=root), inbox)
    ST.run_quarantine_duplicates(ST.StreamRun(spark, "c", root=root), inbox)
    G.compact(ST.StreamRun(spark, "c", root=root).store)
    drop(staged, inbox, [2, 3])
    revenue = ST.run_customer_revenue(ST.StreamRun(spark, "c", root=root), inbox)
    dups = ST.run_quarantine_duplicates(ST.StreamRun(spark, "c", root=root), inbox)
    con = duckdb_over(src)
    assert_same(revenue, con, W.AGG_USER_REVENUE_SQL)
    assert_same(dups, con, ST.STREAM_QUARANTINE_DUPLICATES_SQL, json_cols=True)


def test_streams_that_share_a_store_keep_apart(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    con = duckdb_over(src)
    root = f"{tmp_dir}/shared"
    assert_same(ST.run_stage_billing(ST.StreamRun(spark, "a", root=root), src), con, W.STG_BILLING_SQL)
    assert_same(ST.run_customer_revenue(ST.StreamRun(spark, "a", root=root), src), con, W.AGG_USER_REVENUE_SQL)
    assert_same(ST.run_daily_usage(ST.StreamRun(spark, "a", root=root), src), con, R.DAILY_USAGE_SUMMARY_SQL)
    assert_same(G.staged_billing_view(ST.StreamRun(spark, "a", root=root).store, ST.DEFAULT_RUN_TS), con, W.STG_BILLING_SQL)


@pytest.mark.parametrize("job, sql", [
    (ST.run_daily_usage, R.DAILY_USAGE_SUMMARY_SQL),
    (ST.run_quarantine_duplicates, ST.STREAM_QUARANTINE_DUPLICATES_SQL),
    (ST.run_stage_sessions, W.STG_SESSIONS_SQL),
    (ST.run_customer_revenue, W.AGG_USER_REVENUE_SQL),
    (ST.run_stage_billing, W.STG_BILLING_SQL),
    (ST.run_continuous_ingest, W.DW_USER_ANALYTICS_SQL),
])
def test_a_backlog_of_many_files_takes_few_batches(spark, data_root, tmp_dir, job, sql):
    src = os.path.join(data_root, "sf0.001")
    inbox = f"{tmp_dir}/inbox"
    drop(split(src, inbox, 7), inbox, range(7))
    run = ST.StreamRun(spark, "b", root=f"{tmp_dir}/run")
    assert_same(job(run, inbox), duckdb_over(src), sql, json_cols=True)
    batches = run.store.read("_stream_batches", G._schema(run.store, G._BATCH_SCHEMA)).groupBy("stream").count().collect()
    assert {r["count"] for r in batches} == {G.BACKLOG_BATCHES}


def charges(spark, *rows):
    """Made-up billing rows of the given id, customer and hour."""
    return spark.createDataFrame(
        [(i, customer, None, "NGN", f"2024-05-01 {hour}:00:00") for i, customer, hour in rows], S.SRC_BILLING)


def test_only_rows_of_repeated_ids_are_looked_at_again(spark, tmp_dir):
    store = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x").store
    handle = G.duplicates_handler(store, "transaction_id", "billing_transactions", S.SRC_BILLING.fieldNames(), ST.DEFAULT_RUN_TS)
    handle(charges(spark, ("a", "1", 10), ("b", "1", 10), ("c", "1", 10), ("c", "1", 11)), 0)
    handle(charges(spark, ("a", "2", 12), ("d", "2", 12), ("c", "2", 12)), 1)
    handle(charges(spark, ("a", "3", 13), ("e", "3", 13)), 2)
    assert [r[0] for r in store.read("_repeated_ids", S.SRC_BILLING).select("transaction_id").collect()] == ["a"]
    found = store.read("quarantine", S.QUARANTINE).select(F.get_json_object("record_json", "$.transaction_id")).collect()
    assert sorted(r[0] for r in found) == ["a", "a", "a", "c", "c", "c"]


def test_staging_a_batch_does_not_search_earlier_ones(spark, tmp_dir, monkeypatch):
    store = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x").store
    handle = G.staging_handler(store, G.BILLING, ST.DEFAULT_WINDOW)
    with monkeypatch.context() as patched:
        patched.setattr(G, "versions", None)
        handle(charges(spark, ("a", "1", 10), ("b", "1", 12)), 0)
        handle(charges(spark, ("a", "2", 11), ("b", "2", 11)), 1)
    staged = G.staged_billing_view(store, ST.DEFAULT_RUN_TS).collect()
    assert sorted((r.transaction_id, r.customer_id) for r in staged) == [("a", "2"), ("b", "1")]


def test_a_first_batch_is_compared_with_nothing(spark, tmp_dir):
    store = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x").store
    new = G.newer(store, "x", G.BILLING, charges(spark, ("a", "1", 10)), ST.DEFAULT_WINDOW)
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert [(r._new.customer_id, r._prev) for r in new.collect()] == [("1", None)]


def test_staging_sessions_does_not_search_earlier_ones(spark, tmp_dir, monkeypatch):
    store = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x").store
    handle = G.staging_handler(store, G.SESSIONS, ST.DEFAULT_WINDOW)
    # made-up sessions: the second batch brings a later version of the first
    batches = [spark.createDataFrame([("a", c, f"2024-05-01 {h}:00:00", None, None)], S.SRC_SESSIONS) for c, h in (("1", 10), ("2", 11))]
    with monkeypatch.context() as patched:
        patched.setattr(G, "versions", None)
        for number, batch in enumerate(batches):
            handle(batch, number)
    assert [r.customer_id for r in G.staged_sessions_view(store, ST.DEFAULT_RUN_TS).collect()] == ["2"]


def test_the_feeds_are_not_copied_for_each_batch(spark, tmp_dir):
    store = ST.StreamRun(spark, "x", root=f"{tmp_dir}/x").store
    people = spark.createDataFrame([("1", "a", None, None, None), ("2", "b", None, None, None)], S.SRC_CUSTOMERS)
    handle = G.analytics_handler(store, people, ST.DEFAULT_WINDOW, ST.DEFAULT_RUN_TS)
    for number, rows in enumerate([(("a", "1", 10), ("b", "1", 10), (None, "1", 10)), (("a", "2", 11),)]):
        sessions = spark.createDataFrame([], S.SRC_SESSIONS)
        handle(G.tag_billing(charges(spark, *rows)).unionByName(G.tag_sessions(sessions)), number)
    found = store.read("dw_user_analytics", S.DW_USER_ANALYTICS).collect()
    assert sorted((r.customer_id, r.total_transactions) for r in found) == [("1", 1), ("2", 1)]
    assert store.read("quarantine", S.QUARANTINE).count() == 1
    assert not store.exists("_batch_rows")
