"""Reading query results from an operational database over JDBC.

The query runs inside the database (only its result crosses the network), and
a numeric ``partition_column`` with bounds splits the read into parallel
range queries so no single task pulls the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The rows of ``query`` evaluated by the database at ``url``.

    With ``partition_column`` the query is wrapped as a derived table and read
    in ``num_partitions`` ranges of that column; without it, Spark's ``query``
    option sends the statement as is (one task).
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )


def land(df: DataFrame, store, name: str) -> DataFrame:
    """Write a remote result into the store so later steps read a local copy."""
    out = store.replace(name, df)
    store.flush()
    return out
