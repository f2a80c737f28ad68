"""Date handling for raw log text.

A log row belongs to day ``D`` only when its date text is an ISO date
``YYYY-MM-DD`` or an ISO date-time ``YYYY-MM-DD hh:mm:ss`` that is exactly
midnight of ``D``. Other times, other formats and invalid calendar values
belong to no day. The parse is strict and per row: no format is guessed from
other rows, and nothing is trimmed or case-folded.

All helpers are built-in column expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date with an optional space-separated time; \z anchors at the true end,
# so a trailing newline does not match.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# The same shape, limited to texts that can only mean midnight.
ISO_MIDNIGHT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
MIDNIGHT_SUFFIX = " 00:00:00"


def as_date(value: dt.date | str) -> dt.date:
    """A ``datetime.date`` from a date or an ISO date string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def parse_iso_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ of a strict ISO date or date-time text, else null."""
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast(T.TimestampNTZType()))


def midnight_day(text: Column) -> Column:
    """The day a date text can be filtered to: its date when it is exactly midnight, else null."""
    return F.when(text.rlike(ISO_MIDNIGHT), F.substring(text, 1, 10).try_cast(T.DateType()))


def declared_day(text: Column, formats: Sequence[str]) -> Column:
    """The calendar date that a text names in one of the declared formats, at any time of day; else null.

    A format is written with ``YYYY``, ``MM``, ``DD`` and, if it has a time,
    ``hh``, ``mm`` and ``ss``, as in ``DD/MM/YYYY hh:mm:ss``. Every digit must be
    there, with valid values and nothing before or after. Texts that fit several
    formats are read in the first of them.
    """
    def parsed(form: str) -> Column:
        shape = re.sub("YYYY|MM|DD|hh|mm|ss", lambda part: f"[0-9]{{{len(part[0])}}}", re.escape(form))

        def part(name: str) -> Column:
            return F.substring(text, form.index(name) + 1, len(name)) if name in form else F.lit("00")

        iso = F.concat(part("YYYY"), F.lit("-"), part("MM"), F.lit("-"), part("DD"), F.lit(" "),
                       part("hh"), F.lit(":"), part("mm"), F.lit(":"), part("ss"))
        return F.when(text.rlike(f"^{shape}\\z"), iso.try_cast(T.TimestampNTZType()).cast("date"))

    return F.coalesce(*[parsed(form) for form in formats])


def log_day(column: Column, data_type: T.DataType) -> Column:
    """Day of a log's date column, whatever its storage type.

    Text is parsed strictly (see ``midnight_day``); a DATE is used as it is;
    a timestamp belongs to its day only at midnight.
    """
    if isinstance(data_type, T.StringType):
        return midnight_day(column)
    if isinstance(data_type, T.DateType):
        return column
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.when(column == F.date_trunc("day", column), F.to_date(column))
    raise TypeError(f"Unsupported log date type {data_type.simpleString()}")


def day_texts(day: dt.date) -> list[str]:
    """The only two date texts that mean midnight of ``day``."""
    return [day.isoformat(), day.isoformat() + MIDNIGHT_SUFFIX]


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every calendar day from ``start`` to ``end``, both included."""
    if end < start:
        raise ValueError(f"Empty day range {start}..{end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
