"""Typed scans of the Parquet tables in a source folder.

Each table is read with its declared schema, so columns are pruned and filters
pushed into the scan, and no schema inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart import schemas as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "src_billing_transactions", S.SRC_BILLING)


def read_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "src_network_sessions", S.SRC_SESSIONS)


def read_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "src_customers", S.SRC_CUSTOMERS)


def read_churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "churn_labels", S.CHURN_LABELS)


def read_pipeline_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pipeline_watermarks", S.PIPELINE_WATERMARKS)


def read_etl_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "etl_watermarks", S.ETL_WATERMARKS)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with the declared columns, for state that does not exist yet.  The filter tells Spark
    that it has no rows, so joins with it cost nothing."""
    return spark.createDataFrame([], schema).where(F.lit(False))
