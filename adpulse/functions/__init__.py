"""Column-level helpers: strict date parsing, day filters and metrics."""

from adpulse.functions.dates import (
    as_date,
    day_texts,
    days_between,
    declared_day,
    log_day,
    midnight_day,
    parse_iso_timestamp,
)
from adpulse.functions.metrics import ctr, days_since_epoch

__all__ = [
    "as_date",
    "ctr",
    "day_texts",
    "days_between",
    "days_since_epoch",
    "declared_day",
    "log_day",
    "midnight_day",
    "parse_iso_timestamp",
]
