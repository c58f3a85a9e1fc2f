"""Whole-row JSON for the quarantine log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row as a JSON object with one member per column, NULLs written as
    ``null`` (Spark drops NULL fields unless told otherwise), decimals as numbers."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
