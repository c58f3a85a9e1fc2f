"""Usage between charges on hand-made rows: months without a charge, ties, and the size of the plan."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from telemart.operators.history import usage_between_charges


def _facts(spark):
    at = lambda month, day, hour=0: dt.datetime(2024, month, day, hour)
    charges = [("a", at(2, 10), Decimal(5)), ("a", at(2, 10), Decimal(1)), ("a", at(5, 1), Decimal(7))]
    starts = [("a", at(1, 3)), ("a", at(2, 1)), ("a", at(2, 10)), ("a", at(4, 9)), ("a", at(5, 1, 1)), ("b", at(3, 3))]
    bill = spark.createDataFrame(charges, "customer_id string, transaction_ts timestamp, amount decimal(18,2)")
    sess = spark.createDataFrame([(*row, Decimal(2)) for row in starts], "customer_id string, start_ts timestamp, data_used_mb decimal(18,2)")
    return bill, sess


def test_a_charge_counts_until_the_next_one_however_many_months_later(spark):
    found = usage_between_charges(*_facts(spark)).selectExpr("customer_id", "date_format(charged_at, 'MM-dd')", "int(amount)", "sessions", "int(data_used_mb)")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", "02-10", 6, 2, 4), ("a", "05-01", 7, 1, 2), ("a", None, 0, 2, 4), ("b", None, 0, 1, 2),
    ]


def test_facts_are_shuffled_once_to_be_put_in_order(spark):
    plan = usage_between_charges(*_facts(spark))._jdf.queryExecution().executedPlan().toString()
    # by month for the facts and for each month's last charge, then by customer, by month again, and by charge
    assert plan.count("Exchange hashpartitioning") <= 5
