"""Progress marks of the daily loads.

Two kinds exist: per-source marks holding the last loaded day (the earlier
job's watermark, which a rerun may move back) and per-job marks holding the
exclusive end of the last published window (monotonic).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.time import Window, as_date_literal, as_ts_literal
from telemart.operators.merge import insert_if_absent, upsert

SOURCES = ("billing", "sessions", "customers")
FACT_SOURCES = ("billing", "sessions")
EPOCH_DAY = "1970-01-01"


def _names(spark, names, col: str) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{col} string")


def seed_watermarks(marks: DataFrame, run_ts, sources=SOURCES) -> DataFrame:
    """Give every source a mark: missing ones start at 1970-01-01; existing
    rows, NULL marks included, are never touched."""
    seeds = _names(marks.sparkSession, sources, "source_name").select(
        "source_name",
        as_date_literal(EPOCH_DAY).alias("last_processed_date"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    return insert_if_absent(marks, seeds, "source_name")


def watermark_window_bounds(marks: DataFrame, ds, lookback_days: int = 3, sources=FACT_SOURCES) -> DataFrame:
    """Each fact source's catch-up window ``[mark - lookback, ds + 1 day)``; a
    NULL or missing mark counts as 1970-01-01.  The start may pass the end,
    which gives an empty window."""
    names = _names(marks.sparkSession, sources, "source_name")
    m = names.join(marks.select("source_name", "last_processed_date"), "source_name", "left")
    mark = F.coalesce(F.col("last_processed_date"), as_date_literal(EPOCH_DAY))
    return m.select(
        "source_name",
        F.date_sub(mark, lookback_days).cast("timestamp").alias("window_start"),
        F.date_add(as_date_literal(ds), 1).cast("timestamp").alias("window_end"),
    )


def window_from_bounds(bounds: DataFrame, source: str) -> Window:
    """Read one source's bounds back as literal window limits (one small row)."""
    row = bounds.where(F.col("source_name") == source).first()
    return Window.of(row["window_start"], row["window_end"])


def set_source_watermark(marks: DataFrame, source: str, ds, run_ts) -> DataFrame:
    """Overwrite (or insert) a source's mark with ``ds``, even if that moves it back."""
    row = marks.sparkSession.range(1).select(
        F.lit(source).alias("source_name"),
        as_date_literal(ds).alias("last_processed_date"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    return upsert(marks, row, "source_name")


def advance_watermark(marks: DataFrame, pipeline_name: str, window_end, run_ts) -> DataFrame:
    """Move a job's mark to ``greatest(stored, window_end)``; never back.  An
    absent job is inserted with ``window_end``."""
    spark = marks.sparkSession
    incoming = spark.range(1).select(
        F.lit(pipeline_name).alias("pipeline_name"), as_ts_literal(window_end).alias("_end")
    )
    current = marks.where(F.col("pipeline_name") == pipeline_name).select("pipeline_name", "loaded_until")
    row = incoming.join(current, "pipeline_name", "left").select(
        "pipeline_name",
        F.greatest(F.col("loaded_until"), F.col("_end")).alias("loaded_until"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    return upsert(marks, row, "pipeline_name")


def day_start(value) -> dt.datetime:
    d = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])
    return dt.datetime(d.year, d.month, d.day)
