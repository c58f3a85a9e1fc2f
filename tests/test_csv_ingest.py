"""CSV exports round-trip exactly: NULL and '' stay apart, quotes, commas,
tabs, spaces, line breaks and non-ASCII text survive."""

from __future__ import annotations

from decimal import Decimal

import pytest

from telemart import schemas as S
from telemart.plans.sources import load_files
from telemart.plans.store import TableStore
from telemart.sources import csv_ingest


def test_round_trip(spark, tmp_dir):
    # made-up customer rows chosen to stress the CSV dialect
    rows = [
        ("1", None, "a@x.org", "Nigeria", "2024-01-01 00:00:00"),
        ("2", "", "", " ", None),
        ("3", 'say "hi", ok', "b@x.org", "Côte d'Ivoire", "2024-01-02 00:00:00"),
        ("4", "\tTab  ", " c@x.org ", "  ", "2024-01-03 00:00:00"),
        ("5", "line1\nline2", None, "ọ", "2024-01-04 00:00:00.123"),
        (None, "no id", None, None, None),
    ]
    df = spark.createDataFrame(rows, S.SRC_CUSTOMERS)
    csv_ingest.write_csv(df.coalesce(1), f"{tmp_dir}/customers")
    bill = spark.createDataFrame([("t1", "1", Decimal("12.30"), None, "2024-01-01 00:00:00"),
                                  ("t2", None, None, "", "2024-01-02 00:00:00")], S.SRC_BILLING)
    csv_ingest.write_csv(bill, f"{tmp_dir}/billing")
    store = TableStore(spark, f"{tmp_dir}/store", new=True)
    counts = load_files(store, {"src_customers": f"{tmp_dir}/customers", "src_billing_transactions": f"{tmp_dir}/billing"})
    assert sorted(tuple(r) for r in counts.collect()) == [("src_billing_transactions", 2), ("src_customers", 6)]
    back = store.read("src_customers", S.SRC_CUSTOMERS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert sorted(store.read("src_billing_transactions", S.SRC_BILLING).collect(), key=str) == sorted(bill.collect(), key=str)


def test_malformed_line_fails(spark, tmp_dir):
    path = f"{tmp_dir}/bad.csv"
    with open(path, "w") as f:
        f.write("transaction_id,customer_id,amount,currency,transaction_date\n")
        f.write("t1,1,not-a-number,NGN,2024-01-01 00:00:00\n")
    with pytest.raises(Exception):
        csv_ingest.read_csv(spark, path, S.SRC_BILLING).collect()


def test_a_large_file_is_split_among_tasks_unless_a_field_holds_a_line_break(spark, tmp_dir):
    # made-up rows: quotes, commas and blanks, but each record on one line
    rows = [(f"t{i}", "1", Decimal("12.30"), 'a "b", c' if i % 2 else "", None) for i in range(2000)]
    df = spark.createDataFrame(rows, S.SRC_BILLING)
    broken = spark.createDataFrame([("t\nx", None, None, "", None), ("t\ry", "2", None, None, "")], S.SRC_BILLING)
    csv_ingest.write_csv(df.coalesce(1), f"{tmp_dir}/lines")
    csv_ingest.write_csv(df.union(broken).coalesce(1), f"{tmp_dir}/breaks")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        split = csv_ingest.read_csv(spark, f"{tmp_dir}/lines", S.SRC_BILLING)
        whole = csv_ingest.read_csv(spark, f"{tmp_dir}/breaks", S.SRC_BILLING)
        assert split.rdd.getNumPartitions() > 3
        assert whole.rdd.getNumPartitions() == 1
        assert sorted(split.collect(), key=str) == sorted(df.collect(), key=str)
        assert whole.where("transaction_id = 't\nx'").count() == 1
        assert whole.count() == 2002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_line_of_blanks_fails(spark, tmp_dir):
    path = f"{tmp_dir}/blanks.csv"
    with open(path, "w") as f:
        f.write("transaction_id,customer_id,amount,currency,transaction_date\n   \nt1,1,2.00,NGN,2024-01-01 00:00:00\n")
    with pytest.raises(Exception):
        csv_ingest.read_csv(spark, path, S.SRC_BILLING).collect()
