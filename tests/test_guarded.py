"""Checked writes: one breach refuses the whole write.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from telemart import schemas as S
from telemart.plans import warehouse
from telemart.plans.guarded import RefusedWrite, guarded_table_writes, replace_checked
from telemart.plans.store import TableStore

NOW = dt.datetime(2025, 1, 1)


def test_a_refused_write_names_its_columns_and_leaves_the_table(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/s", new=True)
    rows = lambda *buckets: spark.createDataFrame([(f"s{i}", "1", b, NOW) for i, b in enumerate(buckets)], S.SESSION_BUCKETS)
    replace_checked(store, "session_buckets", rows("short", "long"))
    with pytest.raises(RefusedWrite, match="session_buckets: session_bucket") as breach:
        replace_checked(store, "session_buckets", rows("short", "medium", "huge"))
    assert (breach.value.offered, breach.value.columns) == (3, ["session_bucket"])
    with pytest.raises(RefusedWrite, match="session_id, session_bucket"):
        replace_checked(store, "session_buckets", rows("short").union(rows("short")).union(rows(None)))
    reopened = TableStore(spark, f"{tmp_dir}/s").read("session_buckets", S.SESSION_BUCKETS)
    assert sorted(r["session_bucket"] for r in reopened.collect()) == ["long", "short"]


def test_keys_of_two_columns_and_columns_that_may_be_empty(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/s", new=True)
    months = spark.createDataFrame([("1", dt.date(2024, m, 1), Decimal(1), NOW) for m in (1, 2)], S.AGG_MONTHLY_REVENUE)
    assert replace_checked(store, "agg_monthly_revenue", months).count() == 2
    with pytest.raises(RefusedWrite, match="customer_id"):
        replace_checked(store, "agg_monthly_revenue", months.union(months))
    customer = spark.createDataFrame([("1", "Ada", None, "Nigeria", None, NOW)], S.STG_CUSTOMERS)
    assert replace_checked(store, "stg_customers", customer).count() == 1


def test_facts_are_staged_once_for_all_tables(spark, data_root, monkeypatch):
    calls = []
    staged = warehouse.staged
    monkeypatch.setattr(warehouse, "staged", lambda *args: calls.append(args) or staged(*args))
    report = guarded_table_writes(spark, f"{data_root}/sf0.001").collect()
    assert len(report) == len(S.TABLE_RULES) + 1
    assert len(calls) == 3  # for billing, sessions and customers
