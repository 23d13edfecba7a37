"""Default dates and run times for the predefined queries."""

from __future__ import annotations

import datetime as dt

TODAY = dt.date(2026, 1, 15)
FREEZE_DAY = dt.date(2025, 12, 1)
TRAIN_THROUGH = dt.date(2025, 10, 24)
BACKLOG_DAYS = 5

# Run times are in UTC.
DAILY_RUN_TIME = dt.time(12)
RETRY_RUN_TIME = dt.time(19)
REBUILD_RUN_TIME = dt.time(20)
