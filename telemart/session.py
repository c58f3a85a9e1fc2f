"""Session setup shared by every job: UTC session time zone and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings whose defaults would change results.

    Event times are UTC text, and month, day and hour boundaries must be UTC
    boundaries, so the session time zone is fixed to UTC.  ANSI mode stays on so
    malformed timestamps and decimal overflows raise instead of turning to NULL.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir`` for intermediate tables.

    It must be set when the session is built: a folder of one machine would be out of the executors' sight.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/telemart/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "telemart", master: str | None = None) -> SparkSession:
    """Session for command-line runs: AQE on, UI off, UTC."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from that copy.

    Used where a job makes several passes over an expensive input (a scalar
    first, then the rows), so the input is computed once, and its lineage is
    cut so a lost executor does not recompute it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
