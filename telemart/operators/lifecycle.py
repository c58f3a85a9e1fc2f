"""How customers and load develop over time: open sessions, retention, tenure and changes in revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemart.functions.numeric import exact_ratio

CHANGES = ("new", "returned", "grown", "shrunk", "lost")


def peak_concurrent_sessions(stg_sessions: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each day on which any starts, and the first such instant.

    A session is open from its start until just before its end; one that doesn't end later than it starts
    never is.  Starts and ends are counted by instant and summed up in three steps: over days, over the
    minutes of a day, and over the instants of a minute.  No task sums more than one minute's instants, and
    sessions that run past midnight count on.
    """
    opened = stg_sessions.where("end_ts > start_ts").select("session_date", "start_ts", "end_ts")
    change = lambda at, by, starts: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"), F.lit(starts).alias("starts"))
    # midnight is an instant of each day too
    midnight = F.struct(F.col("session_date").cast("timestamp").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts"))
    events = opened.select(F.explode(F.array(change("start_ts", 1, 1), change("end_ts", -1, 0), midnight)).alias("e"))
    instants = events.groupBy("e.at").agg(F.sum("e.change").alias("change"), F.sum("e.starts").alias("starts"))
    instants = instants.withColumn("day", F.to_date("at")).withColumn("minute", F.date_trunc("minute", "at"))

    minutes = instants.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    before = lambda *keys: (Window.partitionBy(*keys[:-1]) if keys[1:] else Window).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("change").over(before("day")), F.lit(0)).alias("from_days"))
    minutes = minutes.select("day", "minute", F.coalesce(F.sum("change").over(before("day", "minute")), F.lit(0)).alias("from_minutes"))
    carried = minutes.join(days, "day").select("minute", (F.col("from_days") + F.col("from_minutes")).alias("carried"))

    running = F.sum("change").over(Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    open_now = instants.withColumn("running", running).join(carried, "minute").withColumn("open", F.col("carried") + F.col("running"))
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest"))).alias("peak")
    return open_now.groupBy("day").agg(peak, F.sum("starts").alias("starts")).where("starts > 0").select(
        F.col("day").alias("session_date"),
        F.col("peak.open").cast("long").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
    )


def monthly_retention(stg_billing: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """For each month in which customers were first active, how many of them were active in it and in every
    later month, up to the latest one with any activity; months without any of them have 0."""
    active = stg_billing.select("customer_id", F.trunc("transaction_ts", "month").alias("month")).unionByName(
        stg_sessions.select("customer_id", F.trunc("start_ts", "month").alias("month"))
    )
    months = active.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    counts = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month"))
    counts = counts.groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active"))
    # from here on there is at most one row for each pair of months
    latest = F.max("activity_month").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("latest", latest).where("activity_month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_customers"),
        F.explode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("activity_month"),
    )
    found = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    return cohorts.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", "cohort_customers", found.alias("active_customers"),
        exact_ratio(found, F.col("cohort_customers"), scale=4, num_scale=0).cast("decimal(5,4)").alias("retention_rate"),
    )


def tenure_revenue(stg_billing: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Revenue, active customer-months and ARPU by calendar months since signup; NULL where it has no date."""
    monthly = stg_billing.groupBy("customer_id", F.trunc("transaction_ts", "month").alias("month")).agg(F.sum("amount").alias("revenue"))
    number = lambda time: F.year(time) * 12 + F.month(time)
    tenure = (number("month") - number("customer_since")).alias("tenure_months")
    totals = monthly.join(stg_customers.select("customer_id", "customer_since"), "customer_id").groupBy(tenure).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"), F.count("*").alias("active_months")
    )
    return totals.withColumn("arpu", exact_ratio("total_revenue", "active_months"))


def revenue_changes(monthly_revenue: DataFrame) -> DataFrame:
    """For each month after the first: the customers whose revenue differs from the month before, by how it
    changed, and by how much.  Kinds without customers have 0.  A customer has a row for each month at most."""
    paid = monthly_revenue.where("total_revenue <> 0").select("customer_id", "revenue_month", "total_revenue")
    ordered = Window.partitionBy("customer_id").orderBy("revenue_month")
    last, previous = F.lag("revenue_month").over(ordered), F.lag("total_revenue").over(ordered)
    paid = paid.withColumns({"last": last, "previous": previous, "next": F.lead("revenue_month").over(ordered)})
    follows = F.col("last") == F.add_months("revenue_month", -1)
    kind = (
        F.when(F.col("last").isNull(), "new").when(~follows, "returned")
        .when(F.col("total_revenue") > F.col("previous"), "grown").when(F.col("total_revenue") < F.col("previous"), "shrunk")
    )
    after = F.add_months("revenue_month", 1)
    entry = lambda month, kind, change: F.struct(month.alias("revenue_month"), kind.alias("change_type"), change.cast("decimal(20,2)").alias("change"))
    gained = entry(F.col("revenue_month"), kind, F.col("total_revenue") - F.when(follows, F.col("previous")).otherwise(0))
    lost = entry(after, F.when(F.col("next").isNull() | (F.col("next") > after), F.lit("lost")), -F.col("total_revenue"))
    changes = paid.select(F.explode(F.array(gained, lost)).alias("e")).select("e.*").where("change_type IS NOT NULL")
    changes = changes.groupBy("revenue_month", "change_type").agg(F.count("*").alias("n"), F.sum("change").alias("change"))
    span = monthly_revenue.agg(F.add_months(F.min("revenue_month"), 1).alias("first"), F.max("revenue_month").alias("latest"))
    months = span.where("first <= latest").select(F.explode(F.sequence("first", "latest", F.expr("INTERVAL 1 MONTH"))).alias("revenue_month"))
    every = months.withColumn("change_type", F.explode(F.array(*map(F.lit, CHANGES))))
    return every.join(changes, ["revenue_month", "change_type"], "left").select(
        "revenue_month", "change_type", F.coalesce("n", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("change", F.lit(0)).cast("decimal(18,2)").alias("revenue_change"),
    )


def segment_churn(segments: DataFrame, stg_customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers, labelled ones and churned ones of each segment, with the rate among the labelled."""
    known = stg_customers.select("customer_id").join(segments.select("customer_id", F.col("segment").cast("string")), "customer_id", "left")
    totals = known.join(labels.select("customer_id", "churned"), "customer_id", "left").groupBy("segment").agg(
        F.count("*").alias("customers"), F.count("churned").alias("labelled_customers"), F.count_if("churned").alias("churned_customers")
    )
    rate = exact_ratio("churned_customers", "labelled_customers", scale=4, num_scale=0, default=None)
    return totals.withColumn("churn_rate", rate.cast("decimal(5,4)"))
