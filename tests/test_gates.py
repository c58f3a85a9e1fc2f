"""Gate helpers raise with the failures listed as ``name (count)``; made-up
ledger and freshness rows."""

from __future__ import annotations

import datetime as dt

import pytest

from telemart import schemas as S
from telemart.operators import quality as Q
from telemart.plans.checks import require_fresh


def test_quality_gate_lists_failures(spark):
    ledger = spark.createDataFrame([
        ("null_primary_ids_billing", "src_billing_transactions", 3, dt.date(2025, 1, 15), "FAIL"),
        ("duplicate_transaction_ids", "src_billing_transactions", 0, dt.date(2025, 1, 15), "PASS"),
        ("null_primary_ids_sessions", "src_network_sessions", 2, dt.date(2025, 1, 15), "FAIL"),
        ("null_primary_ids_billing", "src_billing_transactions", 9, dt.date(2025, 1, 14), "FAIL"),
    ], S.VALIDATION_RESULTS)
    fails = Q.quality_gate_failures(ledger, "2025-01-15", "src_billing")
    assert [tuple(r) for r in fails.collect()] == [("null_primary_ids_billing", 3)]
    with pytest.raises(Q.QualityGateError, match=r"null_primary_ids_billing \(3\)"):
        Q.raise_on_failures(fails)
    Q.raise_on_failures(Q.quality_gate_failures(ledger, "2025-01-15", "SRC_billing"))


def test_freshness_and_block(spark):
    billing = spark.createDataFrame([("t1", "1", None, None, "2025-02-28 12:00:00"), ("t2", None, None, None, None)],
                                    S.SRC_BILLING)
    sessions = spark.createDataFrame([], S.SRC_SESSIONS)
    status = Q.freshness(billing, "billing", "transaction_date", "2025-03-01 00:00:00", 86400).unionByName(
        Q.freshness(sessions, "sessions", "start_time", "2025-03-01 00:00:00", 86400))
    rows = {r.source_name: (r.lag_seconds, r.status) for r in status.collect()}
    assert rows == {"billing": (43200, "PASS"), "sessions": (None, "FAIL")}
    with pytest.raises(Q.QualityGateError, match="sessions stale"):
        require_fresh(status)
