"""Table writes that hold the declared keys, required columns and listed values.

Rows are written aside first and checked there, so the input is computed once and what is checked is what
will be read.  Only a clean copy becomes the table; after a refused write the table is what it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart import schemas as S
from telemart.operators import metrics as M
from telemart.operators import quality as Q
from telemart.plans import incremental, warehouse
from telemart.plans.defaults import DEFAULT_RUN_TS
from telemart.plans.store import TableStore
from telemart.session import scratch_path


class RefusedWrite(Q.QualityGateError):
    """A write that breaks a rule, with the ``table``, the number of rows ``offered``, the ``columns`` at fault and
    the ``rows`` as they were written aside."""

    def __init__(self, table: str, offered: int, columns: list[str], rows: DataFrame):
        super().__init__(f"{table}: {', '.join(columns)}")
        self.table, self.offered, self.columns, self.rows = table, offered, columns, rows


def replace_checked(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the content of ``table`` and return it, or raise :class:`RefusedWrite` and change nothing."""
    written = store.replace(table, rows)
    if broken := Q.broken_columns(written, S.TABLE_RULES[table]):
        offered = written.count()
        store.discard(table)
        raise RefusedWrite(table, offered, broken, written)
    store.flush(only=[table])
    return written


#: How each metric table is made from the tables before it.
METRICS = {
    "agg_user_revenue": lambda made: M.user_revenue(made["stg_billing"], DEFAULT_RUN_TS),
    "agg_user_usage": lambda made: M.user_usage(made["stg_sessions"], DEFAULT_RUN_TS),
    "agg_monthly_revenue": lambda made: M.monthly_revenue(made["stg_billing"], DEFAULT_RUN_TS),
    "agg_arpu": lambda made: M.arpu(made["stg_billing"], made["stg_customers"], DEFAULT_RUN_TS),
    "session_buckets": lambda made: M.session_buckets(made["stg_sessions"], DEFAULT_RUN_TS),
    "agg_session_distribution": lambda made: M.session_distribution(made["session_buckets"], DEFAULT_RUN_TS),
}

#: The tables in the order of their making, and a customer load that keeps repeated profiles.
WRITES = [*S.TABLE_RULES, "stg_customers"]


def guarded_table_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every staged and metric table with its rules enforced, and report each write: the rows offered,
    the table's rows afterwards, and the first column at fault if the write was refused.

    Facts are staged once: metrics are made from the rows that were offered, refused or not."""
    store = TableStore(spark, scratch_path(spark, "guarded"), new=True)
    made: dict[str, DataFrame] = {}
    report = []
    for number, table in enumerate(WRITES, 1):
        if table in METRICS:
            rows = METRICS[table](made)
        elif table in made:
            rows = incremental.stg_customers_full_refresh(spark, source_dir)
        else:
            rows = getattr(warehouse, table)(spark, source_dir)
        try:
            made[table] = replace_checked(store, table, rows)
            offered = stored = made[table].count()
            refused = None
        except RefusedWrite as breach:
            made[table], offered, refused = breach.rows, breach.offered, breach.columns[0]
            stored = store.read(table, rows.schema).count()
        report.append((number, table, offered, stored, refused))
    return spark.createDataFrame(report, "write_no int, table_name string, incoming_rows long, stored_rows long, refused_column string")


def _guarded_writes_sql() -> str:
    """Each table counted, with its first column at fault; a refused write leaves what an earlier one stored."""
    queries = [getattr(warehouse, f"{name.upper()}_SQL") for name in S.TABLE_RULES] + [incremental.STG_CUSTOMERS_FULL_REFRESH_SQL]
    parts = []
    for number, (table, query) in enumerate(zip(WRITES, queries, strict=True), 1):
        rules, columns = S.TABLE_RULES[table], COLUMNS[table]
        faults = []
        for column in columns:
            tests = [] if column in rules.nullable else [f"count(*) > count({column})"]
            if column in rules.allowed:
                tests.append(f"count(*) FILTER (WHERE {column} NOT IN {rules.allowed[column]}) > 0")
            if column == rules.key[0]:
                tests.append(f"count(*) > count(DISTINCT ({', '.join(rules.key)}))")
            if tests:
                faults.append(f"WHEN {' OR '.join(tests)} THEN '{column}'")
        parts.append(f"SELECT {number} AS write_no, '{table}' AS table_name, count(*) AS n, CASE {' '.join(faults)} END AS fault FROM ({query}) q")
    return f"""
WITH writes AS ({' UNION ALL '.join(parts)})
SELECT write_no, table_name, n AS incoming_rows,
       CASE WHEN fault IS NULL THEN n
            ELSE coalesce((SELECT max_by(e.n, e.write_no) FROM writes e
                           WHERE e.table_name = w.table_name AND e.write_no < w.write_no AND e.fault IS NULL), 0) END AS stored_rows,
       fault AS refused_column
FROM writes w
"""


COLUMNS = {
    name: getattr(S, name.upper()).fieldNames() for name in S.TABLE_RULES
}
GUARDED_TABLE_WRITES_SQL = _guarded_writes_sql()
