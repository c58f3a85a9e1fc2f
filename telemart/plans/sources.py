"""The three raw extracts that the jobs read: from a folder of Parquet tables, or as loaded into a store.

A load keeps each fact table in one folder for every day of its event times.  Jobs that work on a window
then read the folders of its days and no others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart import schemas as S
from telemart.functions.time import Window, event_in_window
from telemart.plans.store import TableStore, in_parallel
from telemart.session import configure
from telemart.sources import csv_ingest, tables

BILLING, SESSIONS, CUSTOMERS = S.SOURCE_TABLES


@dataclass
class Sources:
    billing: DataFrame
    sessions: DataFrame
    customers: DataFrame
    #: Where the tables were loaded, if they were.
    store: TableStore | None = None

    @staticmethod
    def load(spark: SparkSession, source_dir: str) -> Sources:
        """The tables of a folder."""
        configure(spark)
        return Sources(
            tables.read_billing(spark, source_dir),
            tables.read_sessions(spark, source_dir),
            tables.read_customers(spark, source_dir),
        )

    @staticmethod
    def loaded(store: TableStore) -> Sources:
        """The tables that :func:`load_tables` or :func:`load_files` last put into ``store``."""
        configure(store.spark)
        return Sources(*[store.read(name, schema) for name, schema in S.SOURCE_TABLES.items()], store)

    def within(self, window: Window) -> Sources:
        """Sources that hold at least the facts of ``window``: of loaded tables, only the folders of its days."""
        if self.store is None:
            return self
        last = (window.hi - dt.timedelta(microseconds=1)).date()
        days = [str(window.lo.date() + dt.timedelta(days=i)) for i in range((last - window.lo.date()).days + 1)]
        facts = [self.store.read(name, S.SOURCE_TABLES[name], partitions=days) for name in (BILLING, SESSIONS)]
        return Sources(*facts, self.customers)

    def identified(self, window: Window) -> Sources:
        """The sources without what stops a run of ``window``: its facts that lack their own id or the
        customer's, and customers without an id."""

        def keep(rows: DataFrame, key: str, time: str) -> DataFrame:
            inside = F.coalesce(event_in_window(time, window), F.lit(False))
            return rows.where(~inside | (F.col(key).isNotNull() & F.col("customer_id").isNotNull()))

        return Sources(
            keep(self.billing, *csv_ingest.FACTS[BILLING]),
            keep(self.sessions, *csv_ingest.FACTS[SESSIONS]),
            self.customers.where(F.col("customer_id").isNotNull()),
        )


def event_day(name: str) -> Column:
    """The folder of a fact: the day of its event time.  Facts without a time share one; a malformed time raises."""
    _, time = csv_ingest.FACTS[name]
    return F.coalesce(F.to_date(F.col(time).cast("timestamp")).cast("string"), F.lit("none"))


def load_tables(store: TableStore, rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the source tables named in ``rows``, all at once, and return them as stored."""
    configure(store.spark)

    def write(name: str, df: DataFrame) -> DataFrame:
        return store.replace_partitioned(name, df, event_day(name)) if name in csv_ingest.FACTS else store.replace(name, df)

    try:
        stored = in_parallel(*[partial(write, name, df) for name, df in rows.items()])
    except BaseException:
        store.discard()
        raise
    store.flush()
    return dict(zip(rows, stored, strict=True))


def load_files(store: TableStore, exports: dict[str, str]) -> DataFrame:
    """Replace each source table named in ``exports`` (table -> path of its CSV files) with the rows of all
    its files, and return table_name and rows.

    Every file is one task or more, so many files load side by side; how rows are spread over them doesn't
    matter.  A malformed line or event time fails the load and leaves all tables as they were.
    """
    read = {name: csv_ingest.read_csv(store.spark, path, S.SOURCE_TABLES[name]) for name, path in exports.items()}
    counts = [(name, rows.count()) for name, rows in load_tables(store, read).items()]
    return store.spark.createDataFrame(counts, "table_name string, rows long")
