"""The daily job's first step: keep a day's log rows of active advertisers.

A row is kept for day ``D`` when its advertiser id equals a listed active
advertiser exactly (case, spaces and Unicode form matter, repeats in the list
add nothing) and its date text means midnight of ``D``. Every other column is
kept unchanged; nulls in product or type stay, so later steps decide what
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.dates import as_date, day_texts, days_between, log_day


def active_advertisers(advertiser_ids: DataFrame) -> DataFrame:
    """Distinct non-null entries of the active list, compared as exact text."""
    return advertiser_ids.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()


def on_days(log: DataFrame, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    """Rows of ``log`` on a day in ``[start, end]``, with ``date`` replaced by that DATE.

    For text dates the only texts that mean midnight of a requested day are
    ``YYYY-MM-DD`` and ``YYYY-MM-DD 00:00:00``, so the filter is membership
    in that finite set: a hash-set test per row that also reaches the Parquet
    scan, with no per-row parse. The day is then the first ten characters.
    """
    start = as_date(start)
    end = as_date(end) if end is not None else start
    date_type = log.schema["date"].dataType
    raw = F.col("date")
    if isinstance(date_type, T.StringType):
        texts = [text for day in days_between(start, end) for text in day_texts(day)]
        day = F.substring(raw, 1, 10).cast(T.DateType())
        columns = [day.alias("date") if c == "date" else F.col(c) for c in log.columns]
        return log.where(raw.isin(texts)).select(*columns)
    day = log_day(raw, date_type)
    columns = [day.alias("date") if c == "date" else F.col(c) for c in log.columns]
    return log.select(*columns).where(F.col("date").between(F.lit(start), F.lit(end)))


def since_day(log: DataFrame, start: dt.date | str) -> DataFrame:
    """Rows of ``log`` on ``start`` or any later day, with ``date`` replaced by that DATE."""
    day = log_day(F.col("date"), log.schema["date"].dataType)
    return log.withColumn("date", day).where(F.col("date") >= F.lit(as_date(start)))


def filter_log(log: DataFrame, advertiser_ids: DataFrame, start: dt.date | str,
               end: dt.date | str | None = None) -> DataFrame:
    """The log rows of active advertisers on the requested day or days.

    The active list is a semi join: a repeated advertiser does not repeat
    events. Spark broadcasts the list when its measured size is under the
    broadcast threshold, and shuffles both sides otherwise.
    """
    return on_days(log, start, end).join(active_advertisers(advertiser_ids), "advertiser_id", "left_semi")
