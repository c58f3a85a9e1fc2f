"""Many days of the daily job at once, for a store that holds no facts yet.

Day after day, each run would read its own window and rewrite the same tables.  Here the run is a column instead:
all runs stage and check their rows in one pass, and the tables keep what the last run to touch each key left there.
Windows are whole days, so the latest version of a record on a day stands for all its runs: no fact is staged twice.  The tables end as :func:`telemart.plans.daily.run_days`
leaves them, time stamps included, at the cost of one run over all the days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from telemart.functions.records import record_json
from telemart.functions.time import Window, as_date_literal
from telemart.operators import incremental as I
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.operators import staging as T
from telemart.operators.watermarks import day_start
from telemart.plans import daily as D
from telemart.plans.defaults import PIPELINE_NAME
from telemart.plans.sources import Sources
from telemart.plans.store import TableStore, in_parallel

CHECKS = ("null_primary_identifiers", "duplicate_transaction_ids", "duplicate_session_ids", "invalid_session_times")


@dataclass(frozen=True)
class Days:
    """One run for each day from ``first`` to ``last``; a run also reads the ``lookback`` days before its own."""

    first: dt.datetime
    last: dt.datetime
    lookback: int

    @property
    def window(self) -> Window:
        """The time that any run reads."""
        return Window.lookback(self.last, start=self.first - dt.timedelta(days=self.lookback))

    def windows(self) -> list[Window]:
        days = (self.last - self.first).days + 1
        return [Window.lookback(self.first + dt.timedelta(days=i), self.lookback) for i in range(days)]

    def ends(self, since: Column, until: Column) -> Column:
        """One row for each run of the days from ``since`` to ``until``: the end of its window, which is its stamp."""
        days = F.sequence(F.greatest(since, as_date_literal(self.first)), F.least(until, as_date_literal(self.last)))
        return F.explode(F.transform(days, lambda day: F.date_add(day, 1).cast("timestamp")))

    def reading(self, event: str) -> Column:
        """One row for each run that reads the fact of this time."""
        day = F.to_date(event)
        return self.ends(day, F.date_add(day, self.lookback))

    def staging(self, day: Column, until: Column, done: list[dt.datetime]) -> Column:
        """The ends of the runs in ``done`` that stage a version of this ``day``, if the record has a later one on
        the day ``until`` or, if that is null, none."""
        last = F.least(F.date_add(day, self.lookback), F.date_sub(until, 1))
        ends = F.transform(F.sequence(day, last), lambda run: F.date_add(run, 1))
        return F.filter(ends, lambda end: end.isin([stamp.date() for stamp in done])).cast("array<timestamp>")


def _faults(store: TableStore, src: Sources, near: Sources, days: Days) -> tuple[DataFrame, DataFrame]:
    """What the four checks of every run find: quarantine rows, and the number of issues by run and check.
    ``near`` holds at least the facts of the days; copies from any other time are quarantined too."""
    bill, sess = [
        rows.where(T.event_in_window(time, days.window)).withColumn("detected_at", days.reading(time))
        for rows, time in ((near.billing, "transaction_date"), (near.sessions, "start_time"))
    ]
    people = src.customers.where(F.col("customer_id").isNull()).withColumn(
        "detected_at", days.ends(as_date_literal(days.first), as_date_literal(days.last)))

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        found = rows.where(F.col(key).isNotNull()).groupBy(key, "detected_at").agg(F.count(F.lit(1)).alias("_n"))
        return store.replace(f"_repeated_{key}", found.where("_n > 1").select(key, "detected_at"))

    missing = [
        (bill.where("transaction_id IS NULL OR customer_id IS NULL"), src.billing, Q.BILLING_SOURCE),
        (sess.where("session_id IS NULL OR customer_id IS NULL"), src.sessions, Q.SESSIONS_SOURCE),
        (people, src.customers, Q.CUSTOMERS_SOURCE),
    ]
    twice_b, twice_s = in_parallel(lambda: repeated(bill, "transaction_id"), lambda: repeated(sess, "session_id"))
    reversed_ = sess.where(T.parse_ts("end_time") < T.parse_ts("start_time"))
    found = missing + [
        (src.billing.join(twice_b, "transaction_id"), src.billing, Q.BILLING_SOURCE),
        (src.sessions.join(twice_s, "session_id"), src.sessions, Q.SESSIONS_SOURCE),
        (reversed_, src.sessions, Q.SESSIONS_SOURCE),
    ]
    evidence = [
        rows.select(record_json(rows, table.columns).alias("record_json"), F.lit(name).alias("source"), "detected_at")
        for rows, table, name in found
    ]
    no_ids = reduce(DataFrame.unionByName, [rows.select("detected_at") for rows, _, _ in missing])
    issues = [
        rows.select(F.lit(check).alias("check_name"), "detected_at")
        for check, rows in zip(CHECKS, (no_ids, twice_b, twice_s, reversed_), strict=True)
    ]
    counts = reduce(DataFrame.unionByName, issues).groupBy("check_name", "detected_at").count()
    return reduce(DataFrame.unionByName, evidence), counts


def _versions(daily: DataFrame, record: str, event: str, days: Days, done: list[dt.datetime]) -> DataFrame:
    """The versions that the runs in ``done`` staged, out of the latest one of each record on each day (``daily``).

    ``loaded_at`` is the stamp of the last run that staged a version.  ``_next`` is the version that later took its
    place, with the first run that staged it as ``since``; the final version of a record has none.
    """
    order = Over.partitionBy(record).orderBy(event)
    runs = days.staging(F.to_date(event), F.to_date(F.lead(event).over(order)), done)
    staged = daily.withColumn("_runs", runs).where(F.size("_runs") > 0)
    later = F.lead(F.struct(F.array_min("_runs").alias("since"), "customer_id", event)).over(order)
    return staged.withColumn("_next", later).withColumn("loaded_at", F.array_max("_runs")).drop("_runs")


def _final(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("_next").isNull()).drop("_next")


def _left_by_runs(versions: DataFrame, touched: DataFrame, owner: dict[str, Column], later: dict[str, Column]) -> DataFrame:
    """The rows that each owner's last run counted.

    These are the final version of each record, and versions that have since gone to another owner, if no later
    run touched the former one.  ``owner`` and ``later`` are the columns that name the owner of a version and of the
    next one; ``touched`` has the last run of each owner.
    """
    moved = reduce(Column.__or__, [column != later[name] for name, column in owner.items()])
    left = versions.where(moved).withColumns({f"_{name}": column for name, column in owner.items()})
    runs = touched.select(F.col("updated_at").alias("_last"), *[F.col(name).alias(f"_{name}") for name in owner])
    left = left.join(runs, [f"_{name}" for name in owner]).where(F.col("_last") < F.col("_next.since"))
    final = _final(versions)
    return final.unionByName(left.select(*final.columns))


def _stamped(metric: DataFrame, touched: DataFrame) -> DataFrame:
    """``metric`` with the stamp of the last run that touched each owner."""
    keys = [name for name in touched.columns if name != "updated_at"]
    return metric.drop("updated_at").join(touched, keys).select(*metric.columns)


def catch_up(
    store: TableStore, src: Sources, first_day, last_day, lookback_days: int = 2, pipeline_name: str = PIPELINE_NAME
) -> list[D.RunReport]:
    """The daily job for every day from ``first_day`` to ``last_day``; returns the report of each day's run.

    A run whose window has rows without identifiers leaves nothing but quarantine rows, and the runs after it go
    on.  All tables and the watermark of the last successful run become current together.  Later days are for
    :func:`telemart.plans.daily.run_daily`; a store that holds staged facts is refused.
    """
    if store.exists("stg_billing") or store.exists("stg_sessions"):
        raise ValueError("The store holds staged facts already; run the missing days with run_days")
    days = Days(day_start(first_day), day_start(last_day), lookback_days)
    near = src.within(days.window)
    try:
        evidence, counts = _faults(store, src, near, days)
        reports = _check(store, days, evidence, counts)
        done = [report.window.hi for report in reports if report.published]
        if done:
            _build(store, near, days, done, pipeline_name)
    except BaseException:
        store.flush(only=["quarantine"])
        raise
    store.flush()
    return reports


def _check(store: TableStore, days: Days, evidence: DataFrame, counts: DataFrame) -> list[D.RunReport]:
    _, issues = in_parallel(lambda: store.append("quarantine", evidence), lambda: counts.select(
        "check_name", F.date_format("detected_at", "yyyy-MM-dd").alias("end"), "count").collect())
    found = {(row["end"], row["check_name"]): row["count"] for row in issues}
    reports = []
    for window in days.windows():
        checks = {check: found.get((str(window.hi.date()), check), 0) for check in CHECKS}
        reports.append(D.RunReport(window, checks, checks["null_primary_identifiers"] == 0))
    return reports


def _build(store: TableStore, near: Sources, days: Days, done: list[dt.datetime], pipeline_name: str) -> None:
    """All tables as the runs that end at ``done`` leave them."""
    end = done[-1]
    customer = {"customer_id": F.col("customer_id")}
    next_customer = {"customer_id": F.col("_next.customer_id")}
    month = customer | {"revenue_month": F.trunc("transaction_ts", "month")}
    next_month = next_customer | {"revenue_month": F.trunc("_next.transaction_ts", "month")}

    def last_runs(name: str, rows: DataFrame, owner: dict[str, Column]) -> DataFrame:
        keys = [column.alias(key) for key, column in owner.items()]
        return store.replace(f"_last_runs_{name}", rows.groupBy(*keys).agg(F.max("loaded_at").alias("updated_at")))

    def billing():
        rows = T.billing_in_window(near.billing, days.window).withColumn("loaded_at", F.to_date("transaction_ts"))
        rows = store.replace("_versions_billing", _versions(
            T.latest_billing(rows), "transaction_id", "transaction_ts", days, done))
        store.replace_partitioned("stg_billing", _final(rows), D.billing_day())
        by_month = last_runs("months", rows, month)
        by_customer = by_month.groupBy("customer_id").agg(F.max("updated_at").alias("updated_at"))
        revenue = M.user_revenue(_left_by_runs(rows, by_customer, customer, next_customer), end)
        revenue = store.replace("agg_user_revenue", _stamped(revenue, by_customer))
        monthly = M.monthly_revenue(_left_by_runs(rows, by_month, month, next_month), end)
        monthly = store.replace("agg_monthly_revenue", _stamped(monthly, by_month))
        arpu = I.refresh_arpu(D.read_state(store, "agg_arpu"), monthly, revenue.select("customer_id"), end)
        stamps = revenue.select("customer_id", "updated_at")
        return revenue, store.replace("agg_arpu", arpu.drop("updated_at").join(stamps, "customer_id"))

    def sessions():
        rows = T.sessions_in_window(near.sessions, days.window).withColumn("loaded_at", F.to_date("start_ts"))
        rows = store.replace("_versions_sessions", _versions(
            T.latest_sessions(rows), "session_id", "start_ts", days, done))
        staged = store.replace_partitioned("stg_sessions", _final(rows), D.session_day())
        store.replace_partitioned("session_buckets", D.buckets_with_day(staged), D.session_day(), arranged=True)
        touched = last_runs("usage", rows, customer)
        kept = _left_by_runs(rows, touched, customer, next_customer)
        totals = store.replace("_usage_totals", M.usage_totals(kept))
        usage = store.replace("agg_user_usage", _stamped(M.user_usage(kept, end, totals), touched))
        spread = M.session_distribution(M.session_buckets(kept, end), end, totals)
        return usage, store.replace("agg_session_distribution", _stamped(spread, touched))

    (revenue, arpu), (usage, spread), people = in_parallel(
        billing, sessions, lambda: store.replace("stg_customers", T.stage_customers(near.customers, end)))
    D.publish(store, M.warehouse_rows(people, revenue, usage, arpu, spread, end), pipeline_name, end, end)
