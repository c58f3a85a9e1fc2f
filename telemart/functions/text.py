"""Text cleaning for customer profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters or decimal digits in any script; anything
# else is a separator that is kept as it is.
WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"

DEFAULT_COUNTRY = "Nigeria"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(_col(c))


def initcap_words(c) -> Column:
    """Upper-case the first character of every letter-or-digit run and lower-case
    the rest, so ``o'neil-ade`` becomes ``O'Neil-Ade``.

    Spark's own ``initcap`` only starts words after white space; this splits the
    text into word and separator runs instead and capitalises each run, which is
    a no-op on separators.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(WORD_OR_GAP), 0)
    capped = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def clean_country(c, default: str = DEFAULT_COUNTRY) -> Column:
    """Trim spaces; NULL or empty becomes the default country; case is kept."""
    t = trim_spaces(c)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(default)).otherwise(t)
