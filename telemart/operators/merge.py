"""Keyed writes expressed as DataFrames: the next state of a table is computed
from the current state and the incoming rows, then written as a whole.

Incoming keys must be unique (staging guarantees it).  Each operator is one
anti-join plus a union; the anti-join's build side is the incoming key set,
which AQE broadcasts when it is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def upsert(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Incoming rows replace target rows with the same key; other target rows stay."""
    k = _keys(keys)
    kept = target.join(rows.select(*k), k, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Only rows whose key the target lacks are added; existing rows never change."""
    k = _keys(keys)
    new = rows.join(target.select(*k), k, "left_anti")
    return target.unionByName(new.select(*target.columns))


def replace_window(target: DataFrame, rows: DataFrame, in_window: Column, keys) -> DataFrame:
    """Delete the window's rows and insert its new content, so a record removed
    from the source inside the window disappears.  Target rows outside the
    window whose key is incoming are dropped as well, so a key that moved into
    the window is not held twice."""
    k = _keys(keys)
    outside = target.where(~F.coalesce(in_window, F.lit(False)))
    kept = outside.join(rows.select(*k), k, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def merge_into(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """MERGE by key: matched target rows take every source column, unmatched
    source rows are inserted, unmatched target rows stay; nothing is deleted."""
    return upsert(target, source, keys)
