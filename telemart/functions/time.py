"""Event-time parsing and half-open windows over raw text timestamps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def _to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.strptime(text[:19], TS_FORMAT)


def ts_text(value) -> str:
    """Normalise a date, datetime or text to ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    return _to_datetime(value).strftime(TS_FORMAT)


def as_ts_literal(value) -> Column:
    """A UTC timestamp literal.  Text is cast by Spark so the session zone (UTC)
    applies; a naive Python datetime is never handed to the local clock."""
    return F.lit(ts_text(value)).cast("timestamp")


def as_date_literal(value) -> Column:
    return F.lit(_to_datetime(value).strftime("%Y-%m-%d")).cast("date")


@dataclass(frozen=True)
class Window:
    """A half-open event-time window ``[lo, hi)`` in UTC."""

    lo: dt.datetime
    hi: dt.datetime

    @staticmethod
    def of(lo, hi) -> "Window":
        return Window(_to_datetime(lo), _to_datetime(hi))

    @staticmethod
    def lookback(run_day, lookback_days: int = 2, start=None) -> "Window":
        """The daily run window: ``[run_day - lookback_days, run_day + 1 day)``.

        An explicit ``start`` overrides the lookback, which lets a backfill
        cover any span with the same call.
        """
        day = _to_datetime(run_day)
        day = dt.datetime(day.year, day.month, day.day)
        lo = _to_datetime(start) if start is not None else day - dt.timedelta(days=lookback_days)
        return Window(lo, day + dt.timedelta(days=1))

    @property
    def lo_text(self) -> str:
        return self.lo.strftime(TS_FORMAT)

    @property
    def hi_text(self) -> str:
        return self.hi.strftime(TS_FORMAT)

    def contains(self, ts: Column) -> Column:
        """``lo <= ts < hi``; NULL times are never inside."""
        return (ts >= as_ts_literal(self.lo)) & (ts < as_ts_literal(self.hi))


def parse_ts(col) -> Column:
    """Raw ``yyyy-MM-dd HH:mm:ss[.SSS]`` text to a UTC timestamp.

    A plain cast under ANSI mode: NULL stays NULL and malformed text raises,
    so a broken export stops the job instead of silently losing rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp")


def event_in_window(col: str, window: Window) -> Column:
    """Half-open window test on a raw text event time.  Every non-NULL time is parsed, so a malformed one
    raises wherever it would sort; a range test on the text would drop it unseen."""
    return window.contains(parse_ts(col))
