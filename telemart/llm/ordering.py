"""Running totals inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.session import materialize


def running_total(df: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``group`` that come before
    in ``order``.  With a value of 1 it numbers each group's rows from 0 without gaps.

    Rows are dealt out by range of group and order, so a large group spreads over many tasks.  Each
    task's share is summed by itself, and the shares before it (one row per task and group) are added.
    Rows that tie in ``order`` are put in some order that stays fixed.  A null group is a group too.
    """
    placed = materialize(
        df.withColumn("_rt_value", value)
        .repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_rt_at", F.monotonically_increasing_id())
    ).withColumn("_rt_task", F.shiftright("_rt_at", 33))
    earlier = Window.partitionBy(group).orderBy("_rt_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        placed.groupBy("_rt_task", group)
        .agg(F.sum("_rt_value").alias("_rt_share"))
        .select(F.col("_rt_task").alias("_rt_t"), F.col(group).alias("_rt_g"), F.coalesce(F.sum("_rt_share").over(earlier), F.lit(0)).alias("_rt_before"))
    )
    inside = Window.partitionBy("_rt_task", group).orderBy("_rt_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_rt_inside", F.coalesce(F.sum("_rt_value").over(inside), F.lit(0)))
        .join(shares, (F.col("_rt_task") == F.col("_rt_t")) & F.col(group).eqNullSafe(F.col("_rt_g")))
        .withColumn(name, F.col("_rt_before") + F.col("_rt_inside"))
        .drop("_rt_value", "_rt_at", "_rt_task", "_rt_inside", "_rt_t", "_rt_g", "_rt_before")
    )
