"""Catching up on many days at once leaves what one run after another leaves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from telemart import schemas as S
from telemart.plans import daily as D
from telemart.plans.catchup import catch_up
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore

# Rows made up for these tests: t2 is sent again for another customer, whose former owner is never seen again; t3
# moves to the next month; t5 moves while its former owner is still active; t7 lacks its customer.
BILLING = [
    ("t1", "1", Decimal("10.00"), "NGN", "2024-01-29 10:00:00"),
    ("t1", "1", Decimal("10.00"), "NGN", "2024-01-29 10:00:00"),
    ("t2", "2", Decimal("20.00"), "NGN", "2024-01-28 09:00:00"),
    ("t2", "1", Decimal("21.00"), "NGN", "2024-01-31 09:00:00"),
    ("t3", "3", Decimal("30.00"), "NGN", "2024-01-31 23:00:00"),
    ("t3", "3", None, "NGN", "2024-02-01 01:00:00"),
    ("t4", "3", Decimal("5.00"), "NGN", "2024-01-30 00:00:00"),
    ("t5", "4", Decimal("7.00"), "NGN", "2024-01-28 00:00:00"),
    ("t5", "9", Decimal("8.00"), "NGN", "2024-01-30 00:00:00"),
    ("t6", "4", Decimal("6.00"), "NGN", "2024-01-31 12:00:00"),
    ("t7", None, Decimal("6.00"), "NGN", "2024-02-03 12:00:00"),
    ("t8", "1", Decimal("1.00"), "NGN", None),
    ("t1", "1", Decimal("99.00"), "NGN", "2024-06-01 00:00:00"),
]
SESSIONS = [
    ("s1", "1", "2024-01-29 10:00:00", "2024-01-29 10:00:30", Decimal("1.00")),
    ("s2", "2", "2024-01-28 10:00:00", "2024-01-28 10:03:00", Decimal("2.00")),
    ("s2", "3", "2024-01-30 10:00:00", "2024-01-30 10:09:00", Decimal("3.00")),
    ("s3", "2", "2024-01-27 10:00:00", "2024-01-27 09:00:00", None),
    ("s4", "1", "2024-02-02 23:59:59", None, Decimal("4.00")),
]
CUSTOMERS = [(str(i), f"name {i}", None, None, "2024-01-01 00:00:00") for i in range(1, 6)]


def made_up(spark, customers=CUSTOMERS) -> Sources:
    return Sources(*[spark.createDataFrame(rows, schema) for rows, schema in
                     zip((BILLING, SESSIONS, customers), S.SOURCE_TABLES.values(), strict=True)])


def state(store: TableStore) -> dict:
    return {name: sorted((tuple(row) for row in D.read_state(store, name).collect()), key=repr) for name in D.STATE_SCHEMAS}


def test_customers_without_id_stop_every_run(spark, tmp_dir):
    store = TableStore(spark, tmp_dir, new=True)
    reports = catch_up(store, made_up(spark, [*CUSTOMERS, (None,) * 5]), "2024-01-29", "2024-01-30")
    assert not any(r.published for r in reports)
    assert D.warehouse(store).count() == 0
    assert D.read_state(store, "quarantine").where("source = 'customers'").count() == 2


def test_runs_that_share_a_day_stage_its_facts_once(spark, tmp_dir):
    store = TableStore(spark, tmp_dir, new=True)
    catch_up(store, made_up(spark), "2024-01-29", "2024-02-02")
    versions = store.read("_versions_sessions", S.STG_SESSIONS).select("session_id", "session_date").collect()
    assert sorted((row[0], str(row[1])) for row in versions) == [
        ("s1", "2024-01-29"), ("s2", "2024-01-28"), ("s2", "2024-01-30"), ("s3", "2024-01-27"), ("s4", "2024-02-02")]
