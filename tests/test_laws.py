"""Laws the tables obey on the samples: bucket counts add up to sessions,
monthly revenue adds up to totals, one warehouse row per staged customer, and
results do not depend on the order of the input rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from telemart.operators import metrics as M
from telemart.operators import staging as T
from telemart.plans import warehouse as W
from telemart.plans.defaults import DEFAULT_RUN_TS, DEFAULT_WINDOW
from telemart.plans.sources import Sources


def test_totals_add_up(spark, data_root):
    d = os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")
    bill, sess, cust = W.staged(spark, d)
    dw = M.build_warehouse(cust, bill, sess, DEFAULT_RUN_TS)
    assert dw.where(F.col("short_sessions") + F.col("medium_sessions") + F.col("long_sessions")
                    != F.col("total_sessions")).count() == 0
    monthly = M.monthly_revenue(bill, DEFAULT_RUN_TS).groupBy("customer_id").agg(F.sum("total_revenue").alias("m"))
    revenue = M.user_revenue(bill, DEFAULT_RUN_TS)
    assert revenue.join(monthly, "customer_id", "full_outer").where(
        F.col("m").isNull() | F.col("total_revenue").isNull() | (F.col("m") != F.col("total_revenue"))).count() == 0
    assert revenue.agg(F.sum("total_revenue")).first()[0] == bill.agg(F.sum("amount")).first()[0]
    assert dw.count() == cust.count() == dw.select("customer_id").distinct().count()


def test_input_order_does_not_matter(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    src = Sources.load(spark, d)
    shuffled = Sources(
        src.billing.orderBy(F.rand(7)).repartition(5),
        src.sessions.orderBy(F.rand(8)).repartition(3),
        src.customers.orderBy(F.rand(9)).repartition(2),
    )

    def dw(s: Sources):
        return sorted(M.build_warehouse(
            T.stage_customers(s.customers, DEFAULT_RUN_TS), T.stage_billing(s.billing, DEFAULT_WINDOW, DEFAULT_RUN_TS),
            T.stage_sessions(s.sessions, DEFAULT_WINDOW, DEFAULT_RUN_TS), DEFAULT_RUN_TS).collect())

    assert dw(src) == dw(shuffled)
