"""Malformed times raise, failed runs leave nothing behind, and empty tables have profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemart.functions.time import Window
from telemart.operators import quality, staging
from telemart.plans.store import TableStore, in_parallel


def _billing(spark, times):
    rows = [(str(i), "7", t) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date string")
    return table.select("*", F.lit(1).cast("decimal(18,2)").alias("amount"), F.lit("NGN").alias("currency"))


def test_padded_time_is_staged_and_malformed_time_raises(spark):
    window = Window.of("2024-01-01", "2025-01-01")
    good = _billing(spark, ["2024-05-01 10:00:00", " 2024-05-01 10:00:00", None])
    assert staging.stage_billing(good, window, window.hi).count() == 2
    for text in ("n/a", "01/05/2024 10:00"):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            staging.stage_billing(_billing(spark, [text]), window, window.hi).collect()


def test_a_failed_lane_commits_nothing_later(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/store")

    def fail():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        in_parallel(fail, lambda: store.replace("a", spark.range(3)))
    store.discard()
    store.replace("b", spark.range(2))
    store.flush()
    fresh = TableStore(spark, f"{tmp_dir}/store")
    assert not fresh.exists("a")
    assert fresh.exists("b")


def test_profile_of_an_empty_table_has_every_column(spark):
    empty = spark.createDataFrame([], "id string, at string")
    rows = {r["column_name"]: r for r in quality.source_profile(empty, "t", ("at",)).collect()}
    assert set(rows) == {"id", "at"}
    assert (rows["id"]["row_count"], rows["id"]["duplicate_ids"], rows["at"]["duplicate_ids"]) == (0, 0, None)
