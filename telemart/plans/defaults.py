"""Default parameters of the jobs.

The history covers March 2024 to February 2025; the default fact window is
wide enough to hold all of it.  Audit stamps (``loaded_at``, ``updated_at``,
``detected_at``, ``refreshed_at``) default to the logical end of the run window
rather than the wall clock, so a rerun reproduces its output exactly; pass an
explicit ``run_ts`` to stamp real time.
"""

from __future__ import annotations

from telemart.functions.time import Window

DEFAULT_WINDOW = Window.of("2024-01-01 00:00:00", "2025-04-01 00:00:00")
DEFAULT_RUN_TS = "2025-04-01 00:00:00"

# The incremental scenario: history staged up to the prior window, then one
# daily run (day 2025-01-15 with a two-day lookback).
PRIOR_WINDOW = Window.of("2024-01-01 00:00:00", "2025-01-13 00:00:00")
RUN_WINDOW = Window.of("2025-01-13 00:00:00", "2025-01-16 00:00:00")
RUN_DAY = "2025-01-15"
LOOKBACK_DAYS = 2

PIPELINE_NAME = "subscriber_daily"
AS_OF = "2025-03-01 00:00:00"
