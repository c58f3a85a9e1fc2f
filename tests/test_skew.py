"""Heavy skew: one transaction id copied thousands of times and one customer
holding a third of all rows.  Results must stay whole and exact; checked
against a plain pandas computation of the same rules.  All rows are made up
for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from telemart import schemas as S
from telemart.functions.time import Window
from telemart.operators import metrics as M
from telemart.operators import staging as T

W = Window.of("2024-01-01", "2024-03-01")
RUN = "2024-03-01 00:00:00"


def _rows():
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(3000):  # one id, many copies and retries
        ts = base + dt.timedelta(minutes=i % 7)
        rows.append(("hot", "1", Decimal("5.00") + (i % 7), "NGN", ts.strftime("%Y-%m-%d %H:%M:%S")))
    for i in range(6000):
        cust = "1" if i % 3 == 0 else str(2 + i % 50)
        ts = base + dt.timedelta(hours=i % 1400)
        amount = None if i % 97 == 0 else Decimal(i % 500) / 4
        rows.append((f"t{i}", cust, amount, None, ts.strftime("%Y-%m-%d %H:%M:%S")))
    return rows


def test_skewed_ids_and_customers(spark):
    rows = _rows()
    src = spark.createDataFrame(rows, S.SRC_BILLING).repartition(8)
    staged = T.stage_billing(src, W, RUN)
    rev = {r.customer_id: (r.total_revenue, r.total_transactions) for r in M.user_revenue(staged, RUN).collect()}

    pdf = pd.DataFrame(rows, columns=[f.name for f in S.SRC_BILLING.fields])
    pdf["ts"] = pd.to_datetime(pdf.transaction_date)
    pdf = pdf[(pdf.ts >= "2024-01-01") & (pdf.ts < "2024-03-01")]
    latest = pdf.sort_values(["ts", "customer_id"]).groupby("transaction_id").tail(1)
    latest = latest.assign(amount=latest.amount.map(lambda v: Decimal("0.00") if v is None else v))
    want = latest.groupby("customer_id").agg(total=("amount", lambda s: sum(s, Decimal("0"))), n=("amount", "size"))
    assert rev == {k: (v.total.quantize(Decimal("0.01")), v.n) for k, v in want.iterrows()}
    assert staged.where("transaction_id = 'hot'").first().amount == Decimal("11.00")
