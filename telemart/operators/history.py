"""How customers' metrics and charges follow one another in time.

Facts are put in order within a customer's month at most and summed there, so an account with a large share of all
rows is spread over as many tasks as it has months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from telemart.functions.numeric import exact_ratio
from telemart.functions.time import Window, as_date_literal
from telemart.operators import staging as T


def usage_between_charges(stg_billing: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """For each charge, the sessions that its customer started from then until the next one.

    Transactions of one instant are one charge.  Sessions before a customer's first charge have a NULL ``charged_at``.
    """
    none = F.lit(0).cast("decimal(18,2)")
    charges = stg_billing.select("customer_id", F.col("transaction_ts").alias("at"), F.col("transaction_ts").alias("charge"),
                                 "amount", F.lit(0).alias("sessions"), none.alias("data_used_mb"))
    starts = stg_sessions.select("customer_id", F.col("start_ts").alias("at"), F.lit(None).cast("timestamp").alias("charge"),
                                 none.alias("amount"), F.lit(1).alias("sessions"), "data_used_mb")
    sums = [F.sum(name).alias(name) for name in ("amount", "sessions", "data_used_mb")]

    # the latest charge is one of the same month, or the last of the months before
    events = charges.unionByName(starts).withColumn("month", F.trunc("at", "month"))
    latest = F.max("charge").over(Over.partitionBy("customer_id", "month").orderBy("at"))
    spans = events.withColumn("latest", latest).groupBy("customer_id", "month", "latest").agg(*sums)
    before = Over.partitionBy("customer_id").orderBy("month").rowsBetween(Over.unboundedPreceding, -1)
    months = events.groupBy("customer_id", "month").agg(F.max("charge").alias("last"))
    months = months.select("customer_id", "month", F.max("last").over(before).alias("earlier"))
    met = spans.join(months, ["customer_id", "month"])
    total = met.groupBy("customer_id", F.coalesce("latest", "earlier").alias("charged_at")).agg(*sums)
    return total.select("customer_id", "charged_at", F.col("amount").cast("decimal(18,2)").alias("amount"), "sessions",
                        F.col("data_used_mb").cast("decimal(18,2)").alias("data_used_mb"))


def month_end_history(
    billing: DataFrame, sessions: DataFrame, stg_customers: DataFrame, since, first: date, last: date
) -> DataFrame:
    """Each customer's metrics as they stood at the start of every month from ``first`` to ``last``.

    A snapshot knows the raw facts dated from ``since`` until then: of a record sent several times, the latest version
    before the snapshot.  So each version counts in the snapshots from its own month's end until a later version is
    known.  Customers appear once they exist, with zeros where they have no facts.
    """
    window = Window.of(since, last)
    start, end = as_date_literal(first), as_date_literal(last)

    def known(event: str) -> Column:
        return F.greatest(F.add_months(F.trunc(event, "month"), 1), start)

    def standing(versions: DataFrame, record: str, keys: list[Column], values: dict[str, Column]) -> DataFrame:
        """The sums of ``values`` over the versions that count, by keys and snapshot."""
        until = F.lead("loaded_at").over(Over.partitionBy(record).orderBy("loaded_at"))
        until = F.coalesce(F.date_sub(until, 1), end)
        rows = versions.select(*keys, F.col("loaded_at").alias("since"), until.alias("until"),
                               *[value.alias(name) for name, value in values.items()])
        names = [rows.columns[i] for i in range(len(keys))]
        sums = [F.sum(name).alias(name) for name in values]
        spans = rows.groupBy(*names, "since", "until").agg(*sums)
        months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date")
        return spans.select(*names, months, *values).groupBy(*names, "snapshot_date").agg(*sums)

    one, customer = F.lit(1), F.col("customer_id")
    bill = T.latest_billing(T.billing_in_window(billing, window).withColumn("loaded_at", known("transaction_ts")))
    months = standing(bill, "transaction_id", [customer, F.trunc("transaction_ts", "month").alias("month")],
                      {"revenue": F.col("amount"), "transactions": one})
    revenue = months.groupBy("customer_id", "snapshot_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"), F.count("*").alias("months"))
    sess = T.latest_sessions(T.sessions_in_window(sessions, window).withColumn("loaded_at", known("start_ts")))
    usage = standing(sess, "session_id", [customer], {
        "mb": F.col("data_used_mb"), "seconds": F.col("session_duration_sec").cast("long"), "sessions": one})

    snapshots = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date")
    people = stg_customers.select(snapshots, "customer_id", "customer_since")
    people = people.where("customer_since IS NULL OR customer_since < CAST(snapshot_date AS TIMESTAMP)")
    keys = ["customer_id", "snapshot_date"]
    money = lambda value: F.coalesce(value.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return people.join(revenue, keys, "left").join(usage, keys, "left").select(
        "snapshot_date", "customer_id",
        money(F.col("revenue")).alias("total_revenue"), count("transactions").alias("total_transactions"),
        money(F.col("mb")).alias("total_data_used_mb"),
        money(exact_ratio("seconds", "sessions", scale=2, num_scale=0)).alias("avg_session_duration_sec"),
        count("sessions").alias("total_sessions"), money(exact_ratio("revenue", "months")).alias("arpu"),
    )
