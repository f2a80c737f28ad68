"""Audits of the stored tables: stale advertisers, history gaps and shape anomalies.

They only report; no stored row is changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.operators.filtering import active_advertisers
from adpulse.schemas import PLACEHOLDER, TOP_K


def stale_advertisers(advertiser_ids: DataFrame, results: DataFrame, model: str, day: dt.date | str) -> DataFrame:
    """(model, advertiser_id, last_date): active advertisers with no stored row on ``day``.

    ``last_date`` is the latest earlier stored day, null if there is none.
    """
    day = as_date(day)
    on_day = results.where(F.col("date") == F.lit(day)).select("advertiser_id")
    last = results.where(F.col("date") < F.lit(day)).groupBy("advertiser_id").agg(F.max("date").alias("last_date"))
    stale = active_advertisers(advertiser_ids).join(on_day, "advertiser_id", "left_anti")
    return stale.join(last, "advertiser_id", "left").select(F.lit(model).alias("model"), "advertiser_id", "last_date")


def history_gaps(results: DataFrame, model: str) -> DataFrame:
    """(model, advertiser_id, date): days strictly inside an advertiser's stored span without a row.

    A ``lead`` over each advertiser's distinct days finds the holes; each
    hole expands to its missing days, so the output is the only thing that
    grows with the gaps.
    """
    days = results.select("advertiser_id", "date").distinct()
    by_day = Window.partitionBy("advertiser_id").orderBy("date")
    paired = days.select("advertiser_id", "date", F.lead("date").over(by_day).alias("next_date"))
    holes = paired.where(F.col("next_date") > F.date_add(F.col("date"), 1))
    return holes.select(
        F.lit(model).alias("model"), "advertiser_id",
        F.explode(F.sequence(F.date_add(F.col("date"), 1), F.date_sub(F.col("next_date"), 1))).alias("date"))


def shape_anomalies(results: DataFrame, model: str, k: int = TOP_K) -> DataFrame:
    """Advertiser-days a fresh load could not produce: over ``k`` rows, or ``-`` beside products."""
    groups = results.groupBy("date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("product_id") == PLACEHOLDER).alias("has_placeholder"),
    )
    flagged = groups.select(
        F.lit(model).alias("model"), "date", "advertiser_id", "rows",
        (F.col("rows") > k).alias("over_limit"),
        (F.col("has_placeholder") & (F.col("rows") > 1)).alias("mixed_placeholder"),
    )
    return flagged.where(F.col("over_limit") | F.col("mixed_placeholder"))


def pending_changes(fresh: DataFrame, stored: DataFrame, model: str) -> DataFrame:
    """Per day of ``fresh``: how many of its keys an upsert would add to or change in ``stored``.

    (model, date, fresh_rows, changed_keys). Stored keys that the fresh
    ranking lacks do not count, since an upsert keeps them; so once a day's
    fresh rows are loaded, it shows no change.
    """
    values = [c for c in fresh.columns if c not in ("date", "advertiser_id", "product_id")]
    stored_values = stored.select("date", "advertiser_id", "product_id", F.lit(True).alias("stored"),
                                  *[F.col(c).alias(f"stored_{c}") for c in values])
    joined = fresh.join(stored_values, ["date", "advertiser_id", "product_id"], "left")
    differs = F.col("stored").isNull()
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("fresh_rows"), F.count_if(differs).alias("changed_keys"),
    ).select(F.lit(model).alias("model"), "date", "fresh_rows", "changed_keys")
