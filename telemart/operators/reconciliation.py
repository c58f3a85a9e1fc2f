"""Where rows and amounts go on their way from the raw tables to the warehouse, and what a run changed there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.functions.time import Window as TimeWindow
from telemart.functions.time import event_in_window, parse_ts

OUTCOMES = ("missing_id", "outside_window", "superseded", "repeated", "no_profile", "reported")


def revenue_reconciliation(billing: DataFrame, stg_customers: DataFrame, window: TimeWindow) -> DataFrame:
    """One outcome for every raw billing row: rows and their amounts, NULL as 0, for each of ``OUTCOMES``.

    Copies are counted up before anything is sent around, then versions, then customers, so that neither an
    id with many copies nor a customer with many charges gathers in one task.
    """
    lacks_id = F.col("transaction_id").isNull() | F.col("customer_id").isNull()
    inside = ~lacks_id & F.coalesce(event_in_window("transaction_date", window), F.lit(False))
    amount = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    rows = billing.select(
        F.when(lacks_id, "missing_id").when(~inside, "outside_window").alias("out"),
        F.when(inside, F.col("transaction_id")).alias("id"), F.when(inside, parse_ts("transaction_date")).alias("at"),
        "customer_id", amount.alias("amount"),
    )
    versions = rows.groupBy("out", "id", "at").agg(
        F.count("*").alias("n"), F.sum("amount").alias("sum"), F.max(F.struct("customer_id", "amount")).alias("one")
    )
    last = F.max(F.struct("at", "n", "sum", "one")).alias("last")
    ids = versions.groupBy("out", "id").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), last)
    customer = F.when(F.col("out").isNull(), F.col("last.one.customer_id")).alias("customer_id")
    customers = ids.groupBy("out", customer).agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.count("*").alias("ids"), F.sum("last.one.amount").alias("kept"),
        F.sum("last.n").alias("last_n"), F.sum("last.sum").alias("last_sum"),
    )
    found = customers.join(stg_customers.select("customer_id", F.lit(True).alias("known")), "customer_id", "left")
    part = lambda name, n, total: F.struct(name.alias("outcome"), n.alias("n"), total.cast("decimal(28,2)").alias("sum"))
    parts = F.when(F.col("out").isNotNull(), F.array(part(F.col("out"), F.col("n"), F.col("sum")))).otherwise(F.array(
        part(F.lit("superseded"), F.col("n") - F.col("last_n"), F.col("sum") - F.col("last_sum")),
        part(F.lit("repeated"), F.col("last_n") - F.col("ids"), F.col("last_sum") - F.col("kept")),
        part(F.when(F.col("known"), "reported").otherwise("no_profile"), F.col("ids"), F.col("kept")),
    ))
    totals = found.select(F.explode(parts).alias("p")).groupBy("p.outcome").agg(F.sum("p.n").alias("n"), F.sum("p.sum").alias("sum"))
    every = billing.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    return every.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("source_rows"), F.coalesce("sum", F.lit(0)).cast("decimal(18,2)").alias("amount")
    )


def changed_rows(before: DataFrame, after: DataFrame, key: str, measures: dict[str, str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """The keys whose rows differ between two versions of a table, NULL being equal to NULL, and by how much
    the ``measures`` (column -> name of its change) rose.  A row that is in one version only counts as 0 in
    the other.  Keys are unique in each version."""
    columns = [c for c in after.columns if c != key and c not in ignore]
    old, new = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    zero = F.lit(0)
    rise = lambda c: (F.coalesce(F.col(f"new.{c}"), zero) - F.coalesce(F.col(f"old.{c}"), zero)).cast(after.schema[c].dataType)
    return both.select(key, *[rise(c).alias(name) for c, name in measures.items()])


def currency_spellings(billing: DataFrame) -> DataFrame:
    """Rows for each day and currency as written, and the first day with that spelling; no row is left out."""
    days = billing.groupBy(F.to_date(parse_ts("transaction_date")).alias("transaction_day"), "currency").agg(F.count("*").alias("transactions"))
    return days.withColumn("first_seen", F.min("transaction_day").over(Window.partitionBy("currency")))
