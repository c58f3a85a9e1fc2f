"""Physical plan checks: scans read only
the columns they need, grouping aggregates partially before the shuffle, and
no Python UDF runs in the core jobs."""

from __future__ import annotations

import os

from telemart.plans import reports, warehouse


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns(spark, data_root):
    plan = _plan(warehouse.agg_user_revenue(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("currency" not in line for line in read)


def test_partial_aggregation_and_no_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in [warehouse.dw_user_analytics(spark, d), reports.daily_usage_summary(spark, d)]:
        plan = _plan(df)
        assert "partial_" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_no_unpartitioned_window_in_flagship(spark, data_root):
    plan = _plan(warehouse.dw_user_analytics(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
