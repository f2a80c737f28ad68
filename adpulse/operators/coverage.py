"""Who gets real recommendations and who gets placeholders, per day.

These explain the rankings: why an advertiser-day holds only ``-``, how many
active advertisers each model covers, and the advertiser-level CTR.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import ctr
from adpulse.operators.ranking import day_universe, event_counts
from adpulse.schemas import CLICK, DAY_GROUP, IMPRESSION, PLACEHOLDER


def ctr_placeholder_reasons(ads: DataFrame, advertiser_ids: DataFrame, start: dt.date | str,
                            end: dt.date | str | None = None) -> DataFrame:
    """(date, advertiser_id, reason) for each active advertiser-day whose TOP_CTR is ``-``.

    ``no_rows``: no counted ad row that day; ``no_positive_ctr``: counted rows
    but no product with both a click and an impression.
    """
    best = event_counts(ads).groupBy(*DAY_GROUP).agg(F.max("ctr").alias("best"))
    joined = day_universe(advertiser_ids, start, end).join(best, DAY_GROUP, "left")
    placeholders = joined.where(F.col("best").isNull() | (F.col("best") <= 0))
    return placeholders.select(
        *DAY_GROUP, F.when(F.col("best").isNull(), F.lit("no_rows")).otherwise(F.lit("no_positive_ctr")).alias("reason"))


def product_placeholder_days(views: DataFrame) -> DataFrame:
    """(date, advertiser_id, rows) for advertiser-days whose view rows all lack a product."""
    per_day = views.groupBy(*DAY_GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.count("product_id").alias("with_product"))
    return per_day.where(F.col("with_product") == 0).select(*DAY_GROUP, "rows")


def advertiser_ctr(ads: DataFrame) -> DataFrame:
    """(date, advertiser_id, click, impression, ctr) over all of an advertiser's typed ad rows."""
    typed = ads.where(F.col("type").isin(CLICK, IMPRESSION))
    counts = typed.groupBy(*DAY_GROUP).agg(
        F.count_if(F.col("type") == CLICK).alias("click"),
        F.count_if(F.col("type") == IMPRESSION).alias("impression"),
    )
    return counts.withColumn("ctr", ctr(F.col("click"), F.col("impression")))


def _day_coverage(results: DataFrame, prefix: str) -> DataFrame:
    per_advertiser = results.groupBy(*DAY_GROUP).agg(
        F.bool_or(F.col("product_id") != PLACEHOLDER).alias("ranked"), F.count(F.lit(1)).alias("rows"))
    return per_advertiser.groupBy("date").agg(
        F.count_if("ranked").alias(f"{prefix}_ranked"),
        F.count_if(~F.col("ranked")).alias(f"{prefix}_placeholders"),
        F.sum("rows").alias(f"{prefix}_rows"),
    )


def coverage(top_ctr: DataFrame, top_product: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per day in ``[start, end]``: active advertisers and each model's ranked, placeholder and row counts.

    TOP_CTR covers every active advertiser every day, so ``active`` is its
    ranked plus placeholder count.
    """
    spark = top_ctr.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    joined = days.join(_day_coverage(top_ctr, "ctr"), "date", "left").join(
        _day_coverage(top_product, "product"), "date", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["ctr_ranked", "ctr_placeholders", "product_ranked", "product_placeholders", "ctr_rows", "product_rows"]
    filled = joined.select("date", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in cols])
    return filled.select("date", (F.col("ctr_ranked") + F.col("ctr_placeholders")).alias("active"), *cols)


def daily_active_products(ads: DataFrame, views: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """(date, advertiser_id, products_estimate): estimated distinct products with any activity.

    HyperLogLog sketches per advertiser-day are merged across tasks, so the
    product ids themselves are not shuffled. A sketch stays as small as the
    few ids it holds and grows to at most ``2 ** log2_buckets`` buckets, whose
    relative standard deviation is about 1 %. Days whose rows all lack a
    product estimate 0.
    """
    products = ads.select(*DAY_GROUP, "product_id").unionByName(views.select(*DAY_GROUP, "product_id"))
    return products.groupBy(*DAY_GROUP).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", log2_buckets)).cast("double").alias("products_estimate"))
