"""Parameters of the standard reports run over one data folder.

The run date is the day the daily job ranks; the log span is every day the
logs can be filtered to, late rows included; the spotlight advertiser is the
one the per-advertiser serving reports look up.
"""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2024, 5, 2)
LOG_START = dt.date(2024, 4, 28)
LOG_END = dt.date(2024, 5, 28)
SPOTLIGHT_ADVERTISER = "F6TQJ3TWVCAJ1"
# Days the upsert reports load, in order, and the day they load a second time.
UPSERT_DAYS = (dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3))
UPSERT_REPEAT_DAY = dt.date(2024, 5, 2)
# Days that both the logs and the stored tables cover.
STORED_LOG_START, STORED_LOG_END = dt.date(2024, 5, 1), dt.date(2024, 5, 3)
