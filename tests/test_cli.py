"""The command line runs a daily window into a state folder and exports the
analytics table."""

from __future__ import annotations

import os

from telemart import schemas as S
from telemart.__main__ import main
from telemart.plans import daily as D
from telemart.plans.store import TableStore


def test_daily_and_export(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001")
    assert main(["daily", "--source", source, "--state", f"{tmp_dir}/state", "--day", "2025-01-15"]) == 0
    dw = D.warehouse(TableStore(spark, f"{tmp_dir}/state"))
    assert dw.count() > 0
    assert main(["export", "--source", source, "--out", f"{tmp_dir}/dw"]) == 0
    exported = spark.read.parquet(f"{tmp_dir}/dw")
    assert exported.columns == S.DW_COLUMNS and exported.count() == dw.count()
