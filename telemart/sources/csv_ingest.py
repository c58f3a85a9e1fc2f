"""Loading raw extracts from CSV exports.

Exports carry a header, columns in declared order, NULL as an empty unquoted
field, an empty string as a quoted empty field and quotes doubled.  Spark's
defaults differ: it reads both empty forms as NULL and expects backslash
escapes.  Setting ``escape='"'`` and a ``nullValue`` that never occurs keeps
NULL and '' apart.  ``multiLine`` keeps quoted line breaks inside a field, but
reads each file in one task, so it is on only for exports that hold such breaks;
all others are split among tasks, however large their files are.  Columns bind
by position to the declared schema and a malformed line fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The id and the event time of each fact table.
FACTS = {
    "src_billing_transactions": ("transaction_id", "transaction_date"),
    "src_network_sessions": ("session_id", "start_time"),
}

# A value no export contains, so only the two empty-field rules decide NULLs.
NEVER_OCCURS = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NEVER_OCCURS,
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The matching writer settings, for producing exports in the same dialect.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether some line of an export is not a record of its own.

    Quotes come in pairs within a record, so if each line has an even number of them, no line break lies inside a
    field.  Carriage returns within a line and lines of blanks count as well: without ``multiLine`` Spark would end a
    record at the first and skip the second, which should fail the load."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) | line.rlike(r"\r[^\r]") | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path, lineSep="\n").where(odd).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One CSV export (a file or a folder of files) read with its declared schema."""
    whole = needs_whole_files(spark, path)
    return spark.read.schema(schema).options(**READ_OPTIONS, multiLine=whole).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export in the dialect :func:`read_csv` reads."""
    df.write.options(**WRITE_OPTIONS).csv(path)
