"""Keyed write semantics and the versioned store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemart.operators.merge import insert_if_absent, merge_into, replace_window, upsert
from telemart.plans.store import TableStore, in_parallel


def test_upsert_insert_if_absent_merge(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    r = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(upsert(t, r, "k").collect()) == [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(merge_into(t, r, "k").collect()) == [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(insert_if_absent(t, r, "k").collect()) == [("a", 1), ("b", 2), ("c", 30)]


def test_replace_window_drops_window_and_moved_keys(spark):
    t = spark.createDataFrame([("a", 1), ("b", 5), ("c", 9), ("d", None)], "k string, day int")
    r = spark.createDataFrame([("c", 5), ("e", 6)], "k string, day int")
    out = replace_window(t, r, (F.col("day") >= 4) & (F.col("day") < 8), "k")
    assert sorted(out.collect(), key=str) == sorted([("a", 1), ("d", None), ("c", 5), ("e", 6)], key=str)


def test_store_versions_and_atomic_flush(spark, tmp_dir):
    root = f"{tmp_dir}/s"
    store = TableStore(spark, root, new=True)
    df1 = spark.createDataFrame([("a", 1)], "k string, v int")
    store.replace("t", df1)
    assert store.read("t", df1.schema).count() == 1
    store.flush()
    store.replace("t", spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    store.discard()
    reopened = TableStore(spark, root)
    assert reopened.read("t", df1.schema).count() == 1
    reopened.append("q", df1)
    reopened.append("q", df1)
    reopened.flush()
    assert TableStore(spark, root).read("q", df1.schema).count() == 2
    assert TableStore(spark, root).read("missing", df1.schema).count() == 0


def test_flush_only_keeps_named_tables(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/s2", new=True)
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    store.append("quarantine", df)
    store.replace("other", df)
    store.flush(only=["quarantine"])
    again = TableStore(spark, f"{tmp_dir}/s2")
    assert again.read("quarantine", df.schema).count() == 1
    assert again.read("other", df.schema).count() == 0


def test_in_parallel_returns_in_order():
    assert in_parallel(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]
    with pytest.raises(ZeroDivisionError):
        in_parallel(lambda: 1, lambda: 1 / 0)


def test_partitioned_table_rewrites_only_touched_days(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/p", new=True)
    day = F.col("d")
    base = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "2"), ("e", "3")], "k string, d string")
    store.replace_partitioned("t", base, day)
    # day 1 loses b and gains x; day 3 is emptied; day 2 is untouched
    new_rows = spark.createDataFrame([("a", "1"), ("x", "1")], "k string, d string")
    out = store.replace_partitions("t", new_rows, day, {"1", "3"})
    assert sorted(tuple(r) for r in out.collect()) == [("a", "1"), ("c", "2"), ("x", "1")]
    assert sorted(r.k for r in store.read("t", base.schema, partitions={"2"}).collect()) == ["c"]
    store.flush()
    again = TableStore(spark, f"{tmp_dir}/p")
    assert sorted(tuple(r) for r in again.read("t", base.schema).collect()) == [("a", "1"), ("c", "2"), ("x", "1")]
    with pytest.raises(ValueError):
        again.replace_partitions("t", spark.createDataFrame([("z", "9")], "k string, d string"), day, {"1"})
