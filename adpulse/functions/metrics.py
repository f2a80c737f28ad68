"""Scalar metrics and sort keys as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ctr(click: Column, impression: Column) -> Column:
    """Click-through rate: clicks over impressions, 0.0 without impressions.

    Unrounded and unbounded, so it may exceed 1. The guard keeps the division
    from failing under ANSI mode.
    """
    return F.when(impression == 0, F.lit(0.0)).otherwise(click.cast("double") / impression.cast("double"))


def days_since_epoch(date: Column) -> Column:
    """Day number of a DATE, for sorting by date inside arrays of structs."""
    return F.datediff(date, F.lit("1970-01-01").cast("date"))
