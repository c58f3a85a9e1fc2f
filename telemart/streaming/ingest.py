"""Structured Streaming ingestion of the raw billing and session feeds.

Each stream is read with a file source and handled in ``foreachBatch``.  A
micro-batch's work is written to a :class:`TableStore` and committed together
with the batch id, so a batch the engine replays after a restart is
recognised and skipped: nothing is lost or counted twice.

State is kept as append-only logs rather than rewritten tables:

* a *versions* log per fact holds the latest version of each record in each
  batch.  The staged table is the latest version per key over the log, a
  grouped ``max`` that is independent of arrival order, so late and
  out-of-order rows fold in no matter how batches are cut;
* *delta* logs hold additive changes (+new version, -replaced version) per
  customer, customer-month or day.  Any total is the sum of its deltas, so a
  retry that replaces a version, or moves it to another customer, corrects the
  totals of both the old and the new owner;
* a *seen* log per source holds its rows, to quarantine the first copy of an id
  when a repeat arrives.

Each stream keeps logs of its own, named after it, so several can share a store.

Batches are compared with the logs only where a replaced version or an earlier
copy matters, and every aggregate over them pre-aggregates on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from telemart import schemas as S
from telemart.functions.numeric import exact_ratio
from telemart.functions.time import Window, as_ts_literal
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.operators import staging as T
from telemart.plans.store import TableStore, in_parallel
from telemart.sources.tables import table_path


#: In how many micro-batches a stream takes the files that wait for it, at most.
BACKLOG_BATCHES = 2


def file_stream(spark: SparkSession, folder: str, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """``<table>.parquet`` in ``folder`` as a stream.  The table is one file or a folder of files of any names;
    files added to that folder later arrive as new batches.

    A batch looks its records up among all earlier ones, so batches of a fixed size would make the work grow with
    the square of the backlog.  Unless ``files_per_batch`` is given, batches grow with the number of files instead.
    Streams take a single file only by a pattern, so the name is given as one that matches just itself."""
    path = table_path(folder, table)
    if files_per_batch is None:
        files_per_batch = max(1, -(-len(spark.read.schema(schema).parquet(path).inputFiles()) // BACKLOG_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.  The
    checkpoint records progress, so a second call resumes where this one ended."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Batch bookkeeping

_BATCHES = "_stream_batches"
_BATCH_SCHEMA = "stream string, batch_id long"


def already_done(store: TableStore, stream: str, batch_id: int) -> bool:
    done = store.read(_BATCHES, _schema(store, _BATCH_SCHEMA))
    return done.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def mark_done(store: TableStore, stream: str, batch_id: int) -> None:
    store.append(_BATCHES, store.spark.createDataFrame([(stream, int(batch_id))], _BATCH_SCHEMA))


def _schema(store: TableStore, ddl: str):
    return store.spark.createDataFrame([], ddl).schema


# ---------------------------------------------------------------------------
# Record versions

@dataclass(frozen=True)
class Fact:
    """How one fact feed is keyed, ordered and cleaned."""

    name: str
    key: str
    order: tuple[str, ...]
    payload: tuple[str, ...]

    def candidates(self, batch: DataFrame, window: Window) -> DataFrame:
        """This batch's latest version of each record inside the window."""
        if self.name == "billing":
            rows = T.billing_in_window(batch, window)
        else:
            rows = T.sessions_in_window(batch, window)
        cols = list(self.order + self.payload)
        return T.latest_per_key(rows.select(self.key, *cols), self.key, list(self.order), list(self.payload))

    def latest(self, versions: DataFrame) -> DataFrame:
        return T.latest_per_key(versions, self.key, list(self.order), list(self.payload))

    def rank(self) -> F.Column:
        return F.struct(*[F.col(c) for c in self.order + self.payload])


BILLING = Fact("billing", "transaction_id", ("transaction_ts",), ("customer_id", "amount"))
SESSIONS = Fact("sessions", "session_id", ("start_ts",), ("end_ts", "customer_id", "data_used_mb"))

_VERSION_SCHEMAS = {
    "billing": "transaction_id string, transaction_ts timestamp, customer_id string, amount decimal(18,2)",
    "sessions": "session_id string, start_ts timestamp, end_ts timestamp, customer_id string, data_used_mb decimal(18,2)",
}


def versions_log(stream: str, fact: Fact) -> str:
    return f"{stream}_{fact.name}_versions"


def versions(store: TableStore, stream: str, fact: Fact) -> DataFrame:
    return store.read(versions_log(stream, fact), _schema(store, _VERSION_SCHEMAS[fact.name]))


def newer(store: TableStore, stream: str, fact: Fact, batch: DataFrame, window: Window) -> DataFrame:
    """The batch's versions that are newer than the stored latest of their record (``_new``), each with the
    stored version it replaces, if any (``_prev``)."""
    new = fact.candidates(batch, window).select(fact.key, fact.rank().alias("_new"))
    if not store.exists(versions_log(stream, fact)):
        return new.withColumn("_prev", F.lit(None).cast(new.schema["_new"].dataType))
    prev = fact.latest(versions(store, stream, fact)).select(fact.key, fact.rank().alias("_prev"))
    return new.join(prev, fact.key, "left").where(F.col("_prev").isNull() | (F.col("_new") > F.col("_prev")))


def changes(store: TableStore, stream: str, fact: Fact, batch: DataFrame, window: Window):
    """Adds the batch's new versions to the stream's log, each with the one it replaces.  Returns them and the
    replaced versions, both from the written rows, so the log is searched once."""
    won = newer(store, stream, fact, batch, window).select(fact.key, "_new.*", "_prev")
    won = store.append(versions_log(stream, fact), won)
    return won.drop("_prev"), won.where(F.col("_prev").isNotNull()).select(fact.key, "_prev.*")


def staged_billing_view(store: TableStore, run_ts) -> DataFrame:
    """Staged billing as it stands: latest version per transaction, cleaned."""
    v = BILLING.latest(versions(store, "stage_billing", BILLING))
    return v.select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("amount"),
        "transaction_ts",
        as_ts_literal(run_ts).alias("loaded_at"),
    )


def _clean_sessions(v: DataFrame, run_ts) -> DataFrame:
    return v.select(
        "session_id",
        "customer_id",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("session_date"),
        F.coalesce(F.col("data_used_mb"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("data_used_mb"),
        T.session_duration_sec().alias("session_duration_sec"),
        as_ts_literal(run_ts).alias("loaded_at"),
    )


def staged_sessions_view(store: TableStore, run_ts) -> DataFrame:
    """Staged sessions as they stand: latest version per session, cleaned."""
    return _clean_sessions(SESSIONS.latest(versions(store, "stage_sessions", SESSIONS)), run_ts)


def _process_once(store: TableStore, stream: str, batch_id: int, work) -> None:
    if already_done(store, stream, batch_id):
        return
    try:
        work()
        mark_done(store, stream, batch_id)
        store.flush()
    except BaseException:
        store.discard()
        raise


def staging_handler(store: TableStore, fact: Fact, window: Window):
    """foreachBatch handler that adds a batch's latest versions to the fact's log.  Which of them count is
    settled when the staged table is read, so a batch costs the same however long the log is."""
    stream = f"stage_{fact.name}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work():
            store.append(versions_log(stream, fact), fact.candidates(batch, window))

        _process_once(store, stream, batch_id, work)

    return handle


# ---------------------------------------------------------------------------
# Additive deltas

def billing_deltas(winners: DataFrame, replaced: DataFrame) -> DataFrame:
    """Per customer-month: amount and transaction count added by new versions
    minus those of the versions they replace."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "customer_id",
            F.trunc("transaction_ts", "month").alias("revenue_month"),
            (F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")) * F.lit(sign)).cast("decimal(18,2)").alias("d_amount"),
            F.lit(sign).cast("long").alias("d_count"),
        )

    return _summed(signed(winners, 1).unionByName(signed(replaced, -1)), "revenue_month")


def _summed(deltas: DataFrame, *period: str) -> DataFrame:
    """One row for each customer and period, if one is given, without the changes that cancel out."""
    sums = [c for c in deltas.columns if c.startswith("d_")]
    totals = deltas.groupBy("customer_id", *period).agg(*[F.sum(c).cast(deltas.schema[c].dataType).alias(c) for c in sums])
    return totals.where(F.greatest(*[F.col(c) != 0 for c in sums]))


def session_deltas(winners: DataFrame, replaced: DataFrame) -> DataFrame:
    """Per customer and session day: sessions, MB, seconds and bucket counts
    added by new versions minus those of the replaced ones."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        s = _clean_sessions(df, "1970-01-01 00:00:00")
        b = T.bucket_of("session_duration_sec")
        one = F.lit(sign).cast("long")
        zero = F.lit(0).cast("long")
        return s.select(
            "customer_id",
            "session_date",
            one.alias("d_sessions"),
            (F.col("data_used_mb") * F.lit(sign)).cast("decimal(18,2)").alias("d_mb"),
            (F.col("session_duration_sec").cast("long") * F.lit(sign)).alias("d_seconds"),
            F.when(b == "short", one).otherwise(zero).alias("d_short"),
            F.when(b == "medium", one).otherwise(zero).alias("d_medium"),
            F.when(b == "long", one).otherwise(zero).alias("d_long"),
        )

    return _summed(signed(winners, 1).unionByName(signed(replaced, -1)), "session_date")


_BILLING_DELTAS = "customer_id string, revenue_month date, d_amount decimal(18,2), d_count long"
_SESSION_DELTAS = ("customer_id string, session_date date, d_sessions long, d_mb decimal(18,2), d_seconds long, "
                   "d_short long, d_medium long, d_long long")


def read_billing_deltas(store: TableStore, stream: str) -> DataFrame:
    return store.read(f"{stream}_billing_deltas", _schema(store, _BILLING_DELTAS))


def read_session_deltas(store: TableStore, stream: str) -> DataFrame:
    return store.read(f"{stream}_session_deltas", _schema(store, _SESSION_DELTAS))


def revenue_from_deltas(deltas: DataFrame, run_ts) -> DataFrame:
    """Revenue and transactions per customer; customers left with no
    transaction have no row."""
    t = deltas.groupBy("customer_id").agg(F.sum("d_amount").alias("r"), F.sum("d_count").alias("n"))
    return t.where(F.col("n") > 0).select(
        "customer_id",
        F.col("r").cast("decimal(18,2)").alias("total_revenue"),
        F.col("n").cast("int").alias("total_transactions"),
        as_ts_literal(run_ts).alias("updated_at"),
    )


def monthly_from_deltas(deltas: DataFrame, run_ts) -> DataFrame:
    t = deltas.groupBy("customer_id", "revenue_month").agg(F.sum("d_amount").alias("r"), F.sum("d_count").alias("n"))
    return t.where(F.col("n") > 0).select(
        "customer_id", "revenue_month", F.col("r").cast("decimal(18,2)").alias("total_revenue"),
        as_ts_literal(run_ts).alias("updated_at"),
    )


def usage_from_deltas(deltas: DataFrame, run_ts) -> DataFrame:
    t = deltas.groupBy("customer_id").agg(
        F.sum("d_sessions").alias("n"), F.sum("d_mb").alias("mb"), F.sum("d_seconds").alias("sec"),
        F.sum("d_short").alias("s"), F.sum("d_medium").alias("m"), F.sum("d_long").alias("l"),
    ).where(F.col("n") > 0)
    usage = t.select(
        "customer_id",
        F.col("mb").cast("decimal(18,2)").alias("total_data_used_mb"),
        exact_ratio("sec", "n", num_scale=0).alias("avg_session_duration_sec"),
        F.col("n").cast("int").alias("total_sessions"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    dist = t.select(
        "customer_id",
        F.col("s").cast("int").alias("short_sessions"),
        F.col("m").cast("int").alias("medium_sessions"),
        F.col("l").cast("int").alias("long_sessions"),
        as_ts_literal(run_ts).alias("updated_at"),
    )
    return usage, dist


def daily_from_deltas(deltas: DataFrame) -> DataFrame:
    """Per-day usage: distinct active customers come from the per customer-day
    totals that are still positive."""
    per = deltas.groupBy("session_date", "customer_id").agg(
        F.sum("d_sessions").alias("n"), F.sum("d_mb").alias("mb"),
        F.sum("d_short").alias("s"), F.sum("d_medium").alias("m"), F.sum("d_long").alias("l"),
    ).where(F.col("n") > 0)
    return per.groupBy("session_date").agg(
        F.sum("n").cast("long").alias("sessions"),
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.sum("mb").cast("decimal(18,2)").alias("total_data_mb"),
        F.sum("s").cast("long").alias("short_sessions"),
        F.sum("m").cast("long").alias("medium_sessions"),
        F.sum("l").cast("long").alias("long_sessions"),
    )


def _refresh_keyed(store: TableStore, name: str, schema, fresh: DataFrame, touched: DataFrame, keys: list[str]) -> None:
    """Replace the rows of touched keys with their fresh values (none if gone)."""
    prior = store.read(name, schema)
    kept = prior.join(touched, keys, "left_anti")
    store.replace(name, kept.unionByName(fresh.select(*prior.columns)))


def _add_deltas(store: TableStore, log: str, deltas: DataFrame, key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """Adds a batch's changes to a log.  Returns the values of ``key`` they touch and all changes logged for these."""
    first = not store.exists(log)
    new = store.append(log, deltas)
    touched = new.select(key).distinct()
    return touched, new if first else store.read(log, new.schema).join(touched, key, "left_semi")


def customer_revenue_handler(store: TableStore, window: Window, run_ts):
    """foreachBatch handler maintaining revenue per customer from billing."""
    stream = "customer_revenue"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work():
            winners, replaced = changes(store, stream, BILLING, batch, window)
            touched, deltas = _add_deltas(store, f"{stream}_billing_deltas", billing_deltas(winners, replaced))
            _refresh_keyed(store, "agg_user_revenue", S.AGG_USER_REVENUE, revenue_from_deltas(deltas, run_ts),
                           touched, ["customer_id"])

        _process_once(store, stream, batch_id, work)

    return handle


def daily_usage_handler(store: TableStore, window: Window):
    """foreachBatch handler maintaining per-day usage totals from sessions."""
    stream = "daily_usage"
    schema = _schema(store, "session_date date, sessions long, active_customers long, total_data_mb decimal(18,2), "
                            "short_sessions long, medium_sessions long, long_sessions long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work():
            winners, replaced = changes(store, stream, SESSIONS, batch, window)
            new = store.append(f"{stream}_session_deltas", session_deltas(winners, replaced))
            days = new.select("session_date").distinct()
            # days are few, customers many: the changes stay where they are instead of meeting by day
            deltas = read_session_deltas(store, stream).join(F.broadcast(days), "session_date", "left_semi")
            _refresh_keyed(store, "daily_usage", schema, daily_from_deltas(deltas), days, ["session_date"])

        _process_once(store, stream, batch_id, work)

    return handle


# ---------------------------------------------------------------------------
# Duplicate ids as they arrive

def seen_log(source: str) -> str:
    return f"seen_{source}"


def duplicates_handler(store: TableStore, key: str, source: str, columns: list[str], run_ts):
    """foreachBatch handler quarantining every copy of a repeated id once: the
    batch's rows of ids seen at least twice so far, plus the single earlier
    copy of ids whose first repeat arrives now.

    Rows are logged as they come.  Only their ids are compared, and only rows
    of repeated ids are turned into JSON.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work():
            rows = batch.where(F.col(key).isNotNull()).select(*columns)
            earlier = store.read(seen_log(source), rows.schema)
            rows = store.append(seen_log(source), rows)
            now = rows.groupBy(key).agg(F.count(F.lit(1)).alias("now"))
            before = earlier.groupBy(key).agg(F.count(F.lit(1)).alias("before"))
            repeated = store.replace("_repeated_ids", now.join(before, key, "left").where("now > 1 OR before > 0"))
            out = rows.join(repeated, key, "left_semi").unionByName(
                earlier.join(repeated.where("before = 1"), key, "left_semi"))
            store.append("quarantine", Q.to_quarantine(out, source, run_ts, columns))

        _process_once(store, f"duplicates_{source}", batch_id, work)

    return handle


# ---------------------------------------------------------------------------
# The analytics table kept current from both feeds

FEED_SCHEMA = ("feed string, id string, customer_id string, amount decimal(18,2), currency string, "
               "event_time string, end_time string, data_used_mb decimal(18,2)")


def tag_billing(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("billing").alias("feed"), F.col("transaction_id").alias("id"), "customer_id", "amount", "currency",
        F.col("transaction_date").alias("event_time"), F.lit(None).cast("string").alias("end_time"),
        F.lit(None).cast("decimal(18,2)").alias("data_used_mb"),
    )


def tag_sessions(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("sessions").alias("feed"), F.col("session_id").alias("id"), "customer_id",
        F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(None).cast("string").alias("currency"),
        F.col("start_time").alias("event_time"), "end_time", "data_used_mb",
    )


def untag_billing(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("feed") == "billing").select(
        F.col("id").alias("transaction_id"), "customer_id", "amount", "currency",
        F.col("event_time").alias("transaction_date"),
    )


def untag_sessions(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("feed") == "sessions").select(
        F.col("id").alias("session_id"), "customer_id", F.col("event_time").alias("start_time"), "end_time",
        "data_used_mb",
    )


def analytics_handler(store: TableStore, customers: DataFrame, window: Window, run_ts):
    """foreachBatch handler for the tagged union of both feeds: quarantine rows
    lacking ids, fold new versions in, correct the metrics of every customer
    whose staged rows changed (previous owners included) and rebuild the
    analytics table from the refreshed metrics and the customer master, which
    is restaged in full for each batch."""
    stream = "analytics"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def quarantine():
            bad = store.replace("_without_ids", batch.where("id IS NULL OR customer_id IS NULL"))
            bill, sess = untag_billing(bad), untag_sessions(bad)
            store.append("quarantine", Q.to_quarantine(bill, Q.BILLING_SOURCE, run_ts, bill.columns).unionByName(
                Q.to_quarantine(sess, Q.SESSIONS_SOURCE, run_ts, sess.columns)))

        def billing():
            log = f"{stream}_billing_deltas"
            touched, deltas = _add_deltas(store, log, billing_deltas(*changes(store, stream, BILLING, untag_billing(batch), window)))
            deltas = store.replace("_billing_totals", _summed(deltas, "revenue_month"))
            monthly = monthly_from_deltas(deltas, run_ts)
            arpu = M.arpu_from_monthly(monthly).withColumn("updated_at", as_ts_literal(run_ts))
            _refresh_keyed(store, "agg_user_revenue", S.AGG_USER_REVENUE, revenue_from_deltas(deltas, run_ts), touched, ["customer_id"])
            _refresh_keyed(store, "agg_monthly_revenue", S.AGG_MONTHLY_REVENUE, monthly, touched, ["customer_id"])
            _refresh_keyed(store, "agg_arpu", S.AGG_ARPU, arpu, touched, ["customer_id"])

        def sessions():
            log = f"{stream}_session_deltas"
            touched, deltas = _add_deltas(store, log, session_deltas(*changes(store, stream, SESSIONS, untag_sessions(batch), window)))
            usage, dist = usage_from_deltas(store.replace("_session_totals", _summed(deltas.drop("session_date"))), run_ts)
            _refresh_keyed(store, "agg_user_usage", S.AGG_USER_USAGE, usage, touched, ["customer_id"])
            _refresh_keyed(store, "agg_session_distribution", S.AGG_SESSION_DISTRIBUTION, dist, touched, ["customer_id"])

        def work():
            in_parallel(quarantine, billing, sessions)
            cust = store.replace("stg_customers", T.stage_customers(customers, run_ts))
            dw = M.warehouse_rows(
                cust,
                store.read("agg_user_revenue", S.AGG_USER_REVENUE),
                store.read("agg_user_usage", S.AGG_USER_USAGE),
                store.read("agg_arpu", S.AGG_ARPU),
                store.read("agg_session_distribution", S.AGG_SESSION_DISTRIBUTION),
                run_ts,
            )
            store.replace("dw_user_analytics", dw)

        _process_once(store, stream, batch_id, work)

    return handle



# ---------------------------------------------------------------------------
# Compaction

#: The streams that keep logs of versions or changes.
STREAMS = ("stage_billing", "stage_sessions", "customer_revenue", "daily_usage", "analytics")


def compact(store: TableStore) -> None:
    """Rewrite the append-only stream logs as one equivalent version each: the
    latest version per record, deltas summed per key, two copies of a repeated id.
    Readers see the same content before and after; later batches append on top.
    Run it between micro-batches (for example every few hundred batches)."""
    for stream in STREAMS:
        for fact in (BILLING, SESSIONS):
            if store.exists(log := versions_log(stream, fact)):
                store.replace(log, fact.latest(versions(store, stream, fact)))
        if store.exists(f"{stream}_billing_deltas"):
            store.replace(f"{stream}_billing_deltas", _summed(read_billing_deltas(store, stream), "revenue_month"))
        if store.exists(f"{stream}_session_deltas"):
            store.replace(f"{stream}_session_deltas", _summed(read_session_deltas(store, stream), "session_date"))
    for source, schema, key in ((Q.BILLING_SOURCE, S.SRC_BILLING, BILLING.key), (Q.SESSIONS_SOURCE, S.SRC_SESSIONS, SESSIONS.key)):
        if store.exists(seen_log(source)):
            copy = F.row_number().over(Over.partitionBy(key).orderBy(key))
            seen = store.read(seen_log(source), schema).withColumn("_copy", copy)
            store.replace(seen_log(source), seen.where("_copy <= 2").drop("_copy"))
    store.flush()
