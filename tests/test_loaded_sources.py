"""Source tables loaded from CSV files: spread over files in any way, pruned to the days of a window, and
read by the daily job.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from telemart import schemas as S
from telemart.functions.time import Window
from telemart.plans import daily as D
from telemart.plans import warehouse as W
from telemart.plans.defaults import DEFAULT_WINDOW
from telemart.plans.sources import Sources, load_files, load_tables
from telemart.plans.store import TableStore
from telemart.sources import csv_ingest
from tests.helpers import assert_same, duckdb_over


def _export(spark, rows: Sources, root: str, files: int) -> dict[str, str]:
    tables = dict(zip(S.SOURCE_TABLES, (rows.billing, rows.sessions, rows.customers), strict=True))
    for name, df in tables.items():
        csv_ingest.write_csv(df.repartition(files), f"{root}/{name}")
    return {name: f"{root}/{name}" for name in tables}


def test_backfill_from_files_however_rows_are_spread_over_them(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    src = Sources.load(spark, folder)
    for files in (1, 5):
        store = TableStore(spark, f"{tmp_dir}/state-{files}", new=True)
        load_files(store, _export(spark, src, f"{tmp_dir}/csv-{files}", files))
        reports = D.backfill(store, Sources.loaded(store), DEFAULT_WINDOW)
        # rows without identifiers stop the first run; the second goes without them
        assert [r.published for r in reports] == [False, True]
        assert_same(D.warehouse(store), duckdb_over(folder), W.DW_USER_ANALYTICS_SQL)
        assert D.read_state(store, "quarantine").count() > 0


def test_a_window_reads_only_the_folders_of_its_days(spark, data_root, tmp_dir):
    src = Sources.load(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, f"{tmp_dir}/state", new=True)
    load_tables(store, {"src_billing_transactions": src.billing, "src_network_sessions": src.sessions, "src_customers": src.customers})
    window = Window.of("2024-11-12", "2024-11-15")
    near = Sources.loaded(store).within(window)
    for rows, time in ((near.billing, "transaction_date"), (near.sessions, "start_time")):
        days = {os.path.basename(os.path.dirname(path)).split("=")[1] for path in rows.inputFiles()}
        assert days == {"2024-11-12", "2024-11-13", "2024-11-14"}
        assert {r[0][:10] for r in rows.select(time).distinct().collect()} == days
    assert len(Sources.loaded(store).billing.inputFiles()) > 300


def test_a_malformed_time_fails_the_load_and_changes_nothing(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/state", new=True)
    good = spark.createDataFrame([("t1", "1", None, None, "2024-05-01 10:00:00"), ("t2", None, None, "", None)], S.SRC_BILLING)
    load_tables(store, {"src_billing_transactions": good})
    bad = spark.createDataFrame([("t3", "1", None, None, "yesterday")], S.SRC_BILLING)
    with pytest.raises(Exception, match="yesterday"):
        load_tables(store, {"src_billing_transactions": bad})
    assert sorted(r["transaction_id"] for r in Sources.loaded(store).billing.collect()) == ["t1", "t2"]
