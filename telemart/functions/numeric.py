"""Exact decimal rounding.

Spark's ``avg`` returns a double for integers and rounds decimal quotients to
six places before any later ``round``, which can round twice.  These helpers
divide in integer arithmetic instead, so the result is the exact quotient
rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator, denominator, scale: int = 2, num_scale: int = 2, default=0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places,
    as ``decimal(18, scale)``.

    ``numerator`` is a decimal with ``num_scale`` places (or an integer with
    ``num_scale=0``) and ``denominator`` a positive count.  With
    ``N = |numerator| * 10^(num_scale + scale)`` and ``D = denominator * 10^num_scale``,
    both whole numbers, the rounded quotient is ``q + (2r >= D ? 1 : 0)`` where
    ``q`` and ``r`` are the integer quotient and remainder of ``N / D``; no step
    rounds.  A zero or NULL denominator gives ``default``.
    """
    num = _col(numerator)
    den = _col(denominator)
    n_abs = (F.abs(num) * F.lit(10 ** (num_scale + scale))).cast(_BIG)
    d = (den.cast(_BIG) * F.lit(10 ** num_scale)).cast(_BIG)
    q = F.call_function("div", n_abs, d).cast(_BIG)
    r = (n_abs - q * d).cast(_BIG)
    rounded = (q + F.when(r * F.lit(2) >= d, F.lit(1)).otherwise(F.lit(0))).cast(_BIG)
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal(18,{scale})")
    out_type = f"decimal(18,{scale})"
    return (
        F.when(den.isNull() | (den == 0), F.lit(default).cast(out_type))
        .when(num.isNull(), F.lit(None).cast(out_type))
        .otherwise(value)
    )


def round_half_away(c, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's decimal ``round`` is HALF_UP,
    which is the same rule) and fix the type to ``decimal(18, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal(18,{scale})")
