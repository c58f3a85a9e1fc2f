"""Trend reports on hand-made rows: ties, midnights, empty months and both sides of a limit."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from telemart.operators import insights, lifecycle


def _sessions(spark, spans):
    return spark.createDataFrame(spans, "start_ts timestamp, end_ts timestamp").withColumn("session_date", F.to_date("start_ts"))


def test_open_sessions_equal_a_count_at_every_instant(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 5, 1)
    spans = [(start + dt.timedelta(seconds=a), start + dt.timedelta(seconds=a + rng.choice([-50, 0, 60, 3600, 90_000, 200_000])))
             for a in (rng.randrange(0, 4 * 86_400, 1800) for _ in range(200))]
    spans.append((start + dt.timedelta(days=9), start + dt.timedelta(days=9, seconds=1)))
    live = [(a, b) for a, b in spans if b > a]
    expected = {}
    for day in {a.date() for a, _ in live}:
        midnight = dt.datetime.combine(day, dt.time())
        moments = sorted({midnight} | {t for span in live for t in span if t.date() == day})
        counts = [sum(a <= t < b for a, b in live) for t in moments]
        expected[day] = (max(counts), moments[counts.index(max(counts))])
    found = lifecycle.peak_concurrent_sessions(_sessions(spark, spans)).withColumn("peak_at", F.col("peak_at").cast("string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {day: (n, str(t)) for day, (n, t) in expected.items()}


def test_retention_keeps_months_without_anyone(spark):
    day = lambda month: dt.datetime(2024, month, 15)
    bill = spark.createDataFrame([("a", day(1)), ("a", day(4)), ("b", day(1)), ("c", day(2))], "customer_id string, transaction_ts timestamp")
    sess = spark.createDataFrame([("b", day(4)), ("d", day(4)), ("d", day(4))], "customer_id string, start_ts timestamp")
    found = sorted((r[0].month, r[1].month, r[2], r[3], str(r[4])) for r in lifecycle.monthly_retention(bill, sess).collect())
    assert found == [
        (1, 1, 2, 2, "1.0000"), (1, 2, 2, 0, "0.0000"), (1, 3, 2, 0, "0.0000"), (1, 4, 2, 2, "1.0000"),
        (2, 2, 1, 1, "1.0000"), (2, 3, 1, 0, "0.0000"), (2, 4, 1, 0, "0.0000"), (4, 4, 1, 1, "1.0000"),
    ]
    assert lifecycle.monthly_retention(bill.where("false"), sess.where("false")).count() == 0


def test_churn_risk_starts_at_midnight(spark):
    since = {"before": "2025-01-29 23:59:59", "at": "2025-01-30 00:00:00", "after": "2025-01-30 00:00:01", "never": None}
    rows = spark.createDataFrame(list(since.items()), "customer_id string, since string").withColumn("customer_since", F.col("since").cast("timestamp"))
    dw = rows.withColumns({"total_sessions": F.lit(0), "total_revenue": F.lit(0).cast("decimal(18,2)")})
    assert {r["customer_id"] for r in insights.churn_risk(dw).collect()} == {"before", "at"}
