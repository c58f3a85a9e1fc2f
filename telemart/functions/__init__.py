"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation and run on the executors."""

from telemart.functions.numeric import exact_ratio, round_half_away
from telemart.functions.records import record_json
from telemart.functions.text import clean_country, initcap_words, trim_spaces
from telemart.functions.time import (
    Window,
    as_date_literal,
    as_ts_literal,
    event_in_window,
    parse_ts,
)

__all__ = [
    "Window",
    "as_date_literal",
    "as_ts_literal",
    "clean_country",
    "event_in_window",
    "exact_ratio",
    "initcap_words",
    "parse_ts",
    "record_json",
    "round_half_away",
    "trim_spaces",
]
