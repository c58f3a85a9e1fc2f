"""Column helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemart.functions.numeric import exact_ratio
from telemart.functions.text import clean_country, initcap_words, trim_spaces


def _initcap(s: str) -> str:
    return "".join(r[:1].upper() + r[1:].lower() for r in re.findall(r"[^\W_]+|[\W_]+", s))


def test_initcap_words(spark):
    # made-up names
    names = ["mary-jane o'neil", "ADA OBI", "o'neil-ade", "\tTab lead", "ọlá ádé", "x2y 3abc", "a  b", "", "ÉCOLE"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = [r[0] for r in df.select(initcap_words("n")).collect()]
    assert got[:-1] == [_initcap(n) for n in names]
    assert got[-1] is None
    assert got[0] == "Mary-Jane O'Neil" and got[2] == "O'Neil-Ade"


def test_trim_and_country(spark):
    df = spark.createDataFrame([(" a\t ",), ("   ",), (None,), ("",), (" nigeria ",), ("\tNG",)], "c string")
    got = [tuple(r) for r in df.select(trim_spaces("c"), clean_country("c")).collect()]
    assert got == [("a\t", "a\t"), ("", "Nigeria"), (None, "Nigeria"), ("", "Nigeria"), ("nigeria", "nigeria"),
                   ("\tNG", "\tNG")]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10**13, max_value=10**13), st.integers(min_value=0, max_value=10**6)),
                min_size=1, max_size=30))
def test_exact_ratio_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "v decimal(18,2), n long")
    got = [r[0] for r in df.select(exact_ratio("v", "n")).collect()]
    for (v, n), g in zip(rows, got):
        if n == 0:
            assert g == Decimal("0.00")
        else:
            q = (abs(v) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == (q if v >= 0 else -q)


def test_exact_ratio_avoids_double_rounding(spark):
    # 100 / 20001 rounds to 0.00; a six-place intermediate would give 0.01
    df = spark.createDataFrame([(100, 20001), (29, 2)], "s long, n long")
    got = [r[0] for r in df.select(exact_ratio("s", "n", num_scale=0)).collect()]
    assert got == [Decimal("0.00"), Decimal("14.50")]
    df2 = spark.createDataFrame([(Decimal("0.29"), 2)], "v decimal(18,2), n long")
    assert df2.select(exact_ratio("v", "n")).first()[0] == Decimal("0.15")
    assert df2.select(exact_ratio(F.col("v"), F.lit(None).cast("long"))).first()[0] == Decimal("0.00")
