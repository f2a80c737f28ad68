"""Learned click-through rates, so that products with few impressions don't top a ranking by luck.

A product's own rate is pulled towards its advertiser's, and that one towards the
rate of all advertisers, each by a number of imagined impressions (its weight).
Both weights are chosen on the last of the learning days, with rates from the
days before them.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import CLICK, IMPRESSION

PRODUCT = ["advertiser_id", "product_id"]
PRODUCT_WEIGHTS = [2.0**k for k in range(-1, 13)]
ADVERTISER_WEIGHTS = [10.0, 100.0, 1000.0, 10000.0]


def product_counts(ads: DataFrame) -> DataFrame:
    """Clicks and impressions per advertiser and product over all rows of a filtered ad log."""
    return (ads.filter(F.col("product_id").isNotNull()).groupBy(*PRODUCT)
            .agg(F.count_if(F.col("type") == CLICK).alias("click"), F.count_if(F.col("type") == IMPRESSION).alias("impression")))


def pulled(click: str | Column, impression: str | Column, towards: Column, weight: float | Column) -> Column:
    """A rate after ``weight`` more impressions at the wider rate."""
    weight = weight if isinstance(weight, Column) else F.lit(weight)
    return (F.coalesce(click, F.lit(0)) + weight * towards) / (F.coalesce(impression, F.lit(0)) + weight)


def with_wider_counts(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """``rows`` with the learned counts of their product (``c``, ``i``), advertiser (``ca``, ``ia``) and of all (``cg``, ``ig``)."""
    own = learned.select(*PRODUCT, F.col("click").alias("c"), F.col("impression").alias("i"))
    advertiser = learned.groupBy("advertiser_id").agg(F.sum("click").alias("ca"), F.sum("impression").alias("ia"))
    everyone = learned.agg(F.coalesce(F.sum("click"), F.lit(0)).alias("cg"), F.coalesce(F.sum("impression"), F.lit(0)).alias("ig")).first()
    return (rows.join(own, PRODUCT, "left").join(advertiser, "advertiser_id", "left")
            .withColumns({"cg": F.lit(everyone["cg"]), "ig": F.lit(everyone["ig"])}))


def overall_rate() -> Column:
    """The rate of all advertisers; 0 if nothing was shown at all."""
    return F.coalesce(F.try_divide("cg", "ig"), F.lit(0.0))


def predicted(product_weight: float, advertiser_weight: float) -> Column:
    """The learned rate, from the columns of ``with_wider_counts``."""
    return pulled("c", "i", pulled("ca", "ia", overall_rate(), advertiser_weight), product_weight)


def squared_error(rate: Column) -> Column:
    """How far the clicks are from what a rate expects."""
    return F.sum(F.pow(F.col("click") - rate * F.col("impression"), F.lit(2)))


def choose_weights(ads: DataFrame, start: dt.date, end: dt.date, test_days: int = 7) -> tuple[float, float]:
    """The product's and the advertiser's weight that predict the last ``test_days`` days best from those before."""
    cut = end - dt.timedelta(days=test_days)
    past, recent = (product_counts(ads.filter(F.col("date").between(F.lit(a), F.lit(b)))) for a, b in ((start, cut), (cut + dt.timedelta(days=1), end)))
    choices = list(product(PRODUCT_WEIGHTS, ADVERTISER_WEIGHTS))
    errors = with_wider_counts(recent.filter("impression > 0"), past).agg(
        *[squared_error(predicted(*choice)).alias(f"e{n}") for n, choice in enumerate(choices)]).first()
    return min(zip((e if e is not None else 0.0 for e in errors), choices, strict=True))[1]


def error_report(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """The squared error of predictions beside those of the product's and the advertiser's plain rate.

    A plain rate without impressions is replaced by the next wider one.
    """
    advertiser = F.coalesce(F.try_divide("ca", "ia"), overall_rate())
    own = F.coalesce(F.try_divide("c", "i"), advertiser)
    return with_wider_counts(rows, learned).agg(
        F.count(F.lit(1)).alias("products"), squared_error(F.col("predicted_ctr")).alias("learned_error"),
        squared_error(own).alias("product_error"), squared_error(advertiser).alias("advertiser_error"))
