"""Rows of a few repeated ids are found without shuffling the table they are in."""

from __future__ import annotations

import pytest

from telemart import schemas as S
from telemart.functions.time import Window
from telemart.operators import quality as Q


@pytest.mark.parametrize("repeated, shuffled", [(1, False), (Q.FEW_IDS + 1, True)])
def test_few_repeated_ids_go_to_the_rows(spark, repeated, shuffled):
    # made-up rows: t1 is repeated in the window and has a copy outside it
    rows = [("t1", "1", None, None, "2024-05-01 10:00:00"), ("t1", "1", None, None, "2024-05-01 11:00:00"),
            ("t1", "1", None, None, None), ("t2", "1", None, None, "2024-05-01 10:00:00")]
    window = Window.of("2024-05-01", "2024-05-02")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = Q.quarantine_duplicate_transactions(spark.createDataFrame(rows, S.SRC_BILLING), window, window.hi, repeated=repeated)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("SortMergeJoin" in plan or "ShuffledHashJoin" in plan) == shuffled
        assert found.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_not_sorted_to_find_copies(spark):
    # made-up rows: t1 is there twice
    rows = [("t1", "1", None, None, "2024-05-01 10:00:00")] * 2 + [("t2", "1", None, None, "2024-05-01 10:00:00")]
    window = Window.of("2024-05-01", "2024-05-02")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = Q.quarantine_duplicate_transactions(spark.createDataFrame(rows, S.SRC_BILLING), window, window.hi)
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
