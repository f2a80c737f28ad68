"""Daily counts of all events of several logs, each read in its own declared date formats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import declared_day
from adpulse.schemas import KEY

COUNTS = ["click", "impression", "views"]


def read_events(log: DataFrame, name: str, formats: Sequence[str]) -> DataFrame:
    """A log's rows with their ``event`` (one of ``COUNTS``), ``day`` and, if they can't be counted, a ``reason``.

    A log with a ``type`` column holds clicks and impressions, any other log holds
    views. ``name`` is kept as ``log``.
    """
    event = F.when(F.col("type").isin("click", "impression"), F.col("type")) if "type" in log.columns else F.lit("views")
    reason = (F.when(F.col("date").isNull(), "no date").when(F.col("day").isNull(), "date in no declared format")
              .when(F.col("event").isNull(), "unknown event type"))
    kind = F.col("type") if "type" in log.columns else F.lit(None).cast("string")
    return (log.select(F.lit(name).alias("log"), "advertiser_id", "product_id", kind.alias("type"), "date",
                       declared_day(F.col("date"), formats).alias("day"), event.alias("event")).withColumn("reason", reason))


def daily_counts(events: DataFrame) -> DataFrame:
    """Rows of each kind per day, advertiser and product, null ids included; rows with a reason are left out."""
    counts = [F.count_if(F.col("event") == name).alias(name) for name in COUNTS]
    return (events.filter("reason IS NULL").select(F.col("day").alias("date"), "advertiser_id", "product_id", "event")
            .groupBy(*KEY).agg(*counts))


def set_aside(events: DataFrame) -> DataFrame:
    """Rows that can't be counted, as they were logged, with the reason."""
    return events.filter("reason IS NOT NULL").select("log", "advertiser_id", "product_id", "type", "date", "reason")


def all_events(logs: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """The events of all logs, given by name with their date formats."""
    return reduce(DataFrame.unionByName, [read_events(log, name, formats) for name, (log, formats) in logs.items()])
