"""Data-quality checks, quarantine and gates.

Quarantine copies offending raw rows into an append-only log as JSON; it never
removes them from the source, because staging reads the source again and
applies its own filters.  Every count here is a grouped aggregate, so it runs
partially on the map side and survives one id or value holding a large share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.functions.records import record_json
from telemart.functions.time import Window, as_date_literal, as_ts_literal, event_in_window, parse_ts
from telemart.schemas import Rules

BILLING_SOURCE = "billing_transactions"
SESSIONS_SOURCE = "network_sessions"
CUSTOMERS_SOURCE = "customers"

ALLOWED_BUCKETS = ("short", "medium", "long")


class QualityGateError(RuntimeError):
    """Raised when a blocking check finds problems; the message lists them."""


class MissingIdentifiers(QualityGateError):
    """Raised when so many ``rows`` lack an identifier."""

    def __init__(self, rows: int):
        super().__init__(f"null_primary_identifiers ({rows})")
        self.rows = rows


def to_quarantine(rows: DataFrame, source: str, run_ts, columns: list[str]) -> DataFrame:
    return rows.select(
        record_json(rows, columns).alias("record_json"),
        F.lit(source).alias("source"),
        as_ts_literal(run_ts).alias("detected_at"),
    )


def _null_ids(df: DataFrame, id_col: str) -> F.Column:
    return F.col(id_col).isNull() | F.col("customer_id").isNull()


def quarantine_null_ids(billing: DataFrame, sessions: DataFrame, customers: DataFrame, window: Window, run_ts) -> DataFrame:
    """Fact rows inside ``window`` missing their own id or ``customer_id``, and
    every customer row without an id.  Rows with a NULL event time are never in
    a window; repeated source rows give repeated output rows."""
    b = billing.where(event_in_window("transaction_date", window) & _null_ids(billing, "transaction_id"))
    s = sessions.where(event_in_window("start_time", window) & _null_ids(sessions, "session_id"))
    c = customers.where(F.col("customer_id").isNull())
    return (
        to_quarantine(b, BILLING_SOURCE, run_ts, billing.columns)
        .unionByName(to_quarantine(s, SESSIONS_SOURCE, run_ts, sessions.columns))
        .unionByName(to_quarantine(c, CUSTOMERS_SOURCE, run_ts, customers.columns))
    )


def duplicated_ids(src: DataFrame, id_col: str, ts_col: str, window: Window) -> DataFrame:
    """Non-NULL ids with more than one row among the rows dated inside ``window``."""
    return (
        src.where(F.col(id_col).isNotNull() & event_in_window(ts_col, window))
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(id_col)
    )


#: Up to so many repeated ids are sent to all executors, so that the source isn't shuffled to find their rows.
FEW_IDS = 500_000


def quarantine_duplicates(
    src: DataFrame, id_col: str, ts_col: str, window: Window, source: str, run_ts, inside: DataFrame | None = None,
    repeated: int | None = None,
) -> DataFrame:
    """Every source row carrying an id repeated inside ``window``, including its
    copies outside the window or with a NULL time.  The semi-join keeps only the
    repeated ids in memory and passes the rows of ``src`` by them unsorted; AQE splits
    a skewed id's partition.  ``inside``, if given, are rows of ``src``
    that hold at least those of the window, and ``repeated`` is the number of
    repeated ids: with few of them, no row of ``src`` is shuffled."""
    dup = duplicated_ids(src if inside is None else inside, id_col, ts_col, window)
    few = repeated is not None and repeated <= FEW_IDS
    dup = F.broadcast(dup) if few else dup.hint("shuffle_hash")
    rows = src.join(dup, id_col, "left_semi")
    return to_quarantine(rows, source, run_ts, src.columns)


def quarantine_duplicate_transactions(
    billing: DataFrame, window: Window, run_ts, inside: DataFrame | None = None, repeated: int | None = None
) -> DataFrame:
    return quarantine_duplicates(billing, "transaction_id", "transaction_date", window, BILLING_SOURCE, run_ts, inside, repeated)


def quarantine_duplicate_sessions(
    sessions: DataFrame, window: Window, run_ts, inside: DataFrame | None = None, repeated: int | None = None
) -> DataFrame:
    return quarantine_duplicates(sessions, "session_id", "start_time", window, SESSIONS_SOURCE, run_ts, inside, repeated)


def invalid_session_times(sessions: DataFrame, window: Window) -> DataFrame:
    """Raw sessions starting inside ``window`` that end strictly before they start."""
    return sessions.where(
        event_in_window("start_time", window) & (parse_ts("end_time") < parse_ts("start_time"))
    )


def quarantine_invalid_session_times(sessions: DataFrame, window: Window, run_ts) -> DataFrame:
    return to_quarantine(invalid_session_times(sessions, window), SESSIONS_SOURCE, run_ts, sessions.columns)


def window_check_counts(billing: DataFrame, sessions: DataFrame, customers: DataFrame, window: Window) -> DataFrame:
    """The four counts the daily checks report: NULL-id rows, repeated
    transaction ids, repeated session ids (ids, not rows) and reversed sessions."""
    null_rows = quarantine_null_ids(billing, sessions, customers, window, window.hi).agg(
        F.count(F.lit(1)).alias("issue_count")
    )
    dup_tx = duplicated_ids(billing, "transaction_id", "transaction_date", window).agg(
        F.count(F.lit(1)).alias("issue_count")
    )
    dup_s = duplicated_ids(sessions, "session_id", "start_time", window).agg(F.count(F.lit(1)).alias("issue_count"))
    bad_t = invalid_session_times(sessions, window).agg(F.count(F.lit(1)).alias("issue_count"))
    return (
        null_rows.select(F.lit("null_primary_identifiers").alias("check_name"), "issue_count")
        .unionByName(dup_tx.select(F.lit("duplicate_transaction_ids").alias("check_name"), "issue_count"))
        .unionByName(dup_s.select(F.lit("duplicate_session_ids").alias("check_name"), "issue_count"))
        .unionByName(bad_t.select(F.lit("invalid_session_times").alias("check_name"), "issue_count"))
        .select("check_name", F.col("issue_count").cast("long"))
    )


def null_id_gate(quarantined_rows: int) -> None:
    """Abort the run when the NULL-identifier check found rows.  Call it after
    the quarantine rows are written, so the evidence stays."""
    if quarantined_rows > 0:
        raise MissingIdentifiers(quarantined_rows)


def _id_check_totals(src: DataFrame, id_col: str) -> DataFrame:
    """Rows with a NULL own id or customer id, and surplus rows of repeated ids,
    from one grouped aggregate over the table."""
    per_id = src.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("customer_id").isNull()).alias("_no_cust")
    )
    return per_id.agg(
        F.coalesce(
            F.sum(F.when(F.col(id_col).isNull(), F.col("_n")).otherwise(F.col("_no_cust"))), F.lit(0)
        ).alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNotNull(), F.col("_n") - 1)), F.lit(0)).alias("surplus"),
    )


def validation_ledger(billing: DataFrame, sessions: DataFrame, run_date) -> DataFrame:
    """Whole-table identifier checks as PASS/FAIL ledger rows for ``run_date``:
    NULL ids per fact table, and surplus rows (rows minus distinct ids) per id."""
    b = _id_check_totals(billing, "transaction_id")
    s = _id_check_totals(sessions, "session_id")

    def rows(totals: DataFrame, table: str, null_name: str, dup_name: str) -> DataFrame:
        return totals.select(
            F.explode(
                F.array(
                    F.struct(F.lit(null_name).alias("check_name"), F.col("null_ids").alias("issue_count")),
                    F.struct(F.lit(dup_name).alias("check_name"), F.col("surplus").alias("issue_count")),
                )
            ).alias("r")
        ).select("r.check_name", "r.issue_count", F.lit(table).alias("source_table"))

    out = rows(b, "src_billing_transactions", "null_primary_ids_billing", "duplicate_transaction_ids").unionByName(
        rows(s, "src_network_sessions", "null_primary_ids_sessions", "duplicate_session_ids")
    )
    return out.select(
        "check_name",
        "source_table",
        F.col("issue_count").cast("int").alias("issue_count"),
        as_date_literal(run_date).alias("check_date"),
        F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def quality_gate_failures(ledger: DataFrame, run_date, prefix: str) -> DataFrame:
    """That day's FAIL rows whose source table starts with ``prefix`` (case-sensitive)."""
    return ledger.where(
        (F.col("check_date") == as_date_literal(run_date))
        & (F.col("status") == "FAIL")
        & F.col("source_table").startswith(prefix)
    ).select("check_name", "issue_count")


def raise_on_failures(failures: DataFrame) -> None:
    """Raise listing each failure as ``name (count)``; the failures are a handful
    of ledger rows, so collecting them is bounded."""
    found = failures.collect()
    if found:
        raise QualityGateError(", ".join(f"{r['check_name']} ({r['issue_count']})" for r in found))


def quarantine_all_faults(
    billing: DataFrame, sessions: DataFrame, run_ts, repeated_billing: int | None = None, repeated_sessions: int | None = None
) -> DataFrame:
    """Over whole tables: fact rows missing an id, plus every row of an id that
    occurs on more than one row.  A row in both classes appears twice.  If it is known
    that at most so many ids are repeated, a table without any isn't searched for
    copies, and one with few isn't shuffled to find them."""

    def faults(src: DataFrame, id_col: str, source: str, repeated: int | None) -> DataFrame:
        nulls = src.where(_null_ids(src, id_col))
        if repeated == 0:
            return to_quarantine(nulls, source, run_ts, src.columns)
        dup = src.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") > 1
        ).select(id_col)
        if repeated is not None and repeated <= FEW_IDS:
            dup = F.broadcast(dup)
        copies = src.join(dup, id_col, "left_semi")
        return to_quarantine(nulls, source, run_ts, src.columns).unionByName(
            to_quarantine(copies, source, run_ts, src.columns)
        )

    return faults(billing, "transaction_id", BILLING_SOURCE, repeated_billing).unionByName(
        faults(sessions, "session_id", SESSIONS_SOURCE, repeated_sessions)
    )


def constraint_violations(
    df: DataFrame, table: str, key: str | None, not_null: list[str], allowed: dict[str, tuple] | None = None
) -> DataFrame:
    """Key, NOT NULL and allowed-value violations of one table from a single
    aggregate (plus one grouped count for the key)."""
    allowed = allowed or {}
    checks = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
    for c, values in allowed.items():
        aggs.append(F.count_if(F.col(c).isNull() | ~F.col(c).isin(*values)).alias(f"al_{c}"))
    totals = df.agg(*aggs)
    for c in not_null:
        checks.append((c, "not_null", F.col(f"nn_{c}")))
    for c in allowed:
        checks.append((c, "allowed", F.col(f"al_{c}")))
    parts = []
    if key is not None:
        # rows minus distinct values, from a grouped count that aggregates map-side
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("v")
        )
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                F.lit("unique").alias("rule"), F.col("v").cast("long").alias("violations")))
    if checks:
        exploded = totals.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), v.cast("long").alias("violations"))
                for c, rule, v in checks
            ])).alias("r")
        ).select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations")
        parts.append(exploded)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_columns(df: DataFrame, rules: Rules) -> list[str]:
    """The columns of ``df`` that break a rule, in table order; a repeated key counts for its first column.

    NULLs and unlisted values are counted in one pass over the table, repeated keys in one grouped count.
    """
    faults = {c: F.col(c).isNull() for c in df.columns if c not in rules.nullable}
    for c, values in rules.allowed.items():
        faults[c] = faults.get(c, F.lit(False)) | ~F.col(c).isin(*values)
    found = df.agg(*[F.coalesce(F.bool_or(fault), F.lit(False)).alias(c) for c, fault in faults.items()]).first().asDict()
    repeated = df.groupBy(*rules.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not repeated.isEmpty():
        found[rules.key[0]] = True
    return [c for c in df.columns if found.get(c)]


def raise_on_violations(violations: DataFrame) -> None:
    """Fail the write, naming table, column and rule of each violation.  The
    input is one row per rule, so collecting the failing ones is bounded."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        raise QualityGateError(
            ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['violations']})" for r in bad)
        )


def source_profile(df: DataFrame, table: str, time_columns: tuple[str, ...]) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, surplus rows of the
    first (id) column and, for time columns, the parsed min and max.

    The table is unpivoted to (column, value) pairs and grouped twice, so every
    column is profiled by one shuffle with map-side pre-aggregation instead of
    one distinct count per column.
    """
    cols = df.columns
    first = cols[0]
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for i, c in enumerate(cols)
        ])).alias("p")
    ).select("p.pos", "p.column_name", "p.value")
    per_value = pairs.groupBy("pos", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    is_time = F.col("column_name").isin(*time_columns) if time_columns else F.lit(False)
    parsed = F.when(is_time, F.col("value").try_cast("timestamp"))
    prof = per_value.groupBy("pos", "column_name").agg(
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n") - 1)), F.lit(0)).alias("_surplus"),
        F.min(parsed).alias("min_time"),
        F.max(parsed).alias("max_time"),
    )
    # an empty table has columns too
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    number = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("row_count", "null_count", "distinct_count", "_surplus")}
    return names.join(prof, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        *(number[c].alias(c) for c in ("row_count", "null_count", "distinct_count")),
        F.when(F.col("column_name") == first, number["_surplus"]).alias("duplicate_ids"),
        "min_time",
        "max_time",
    )


def freshness(src: DataFrame, source_name: str, ts_col: str, as_of, max_lag_seconds: int) -> DataFrame:
    """Newest event time of a table, its lag behind ``as_of`` in whole seconds,
    and FAIL when the lag exceeds ``max_lag_seconds`` or there is no event time."""
    newest = src.agg(F.max(parse_ts(ts_col)).alias("newest_event_ts"))
    lag = F.unix_seconds(as_ts_literal(as_of)) - F.unix_seconds(F.col("newest_event_ts"))
    return newest.select(
        F.lit(source_name).alias("source_name"),
        "newest_event_ts",
        lag.cast("long").alias("lag_seconds"),
        F.when(F.col("newest_event_ts").isNull() | (lag > max_lag_seconds), F.lit("FAIL"))
        .otherwise(F.lit("PASS"))
        .alias("status"),
    )
