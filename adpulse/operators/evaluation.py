"""How well the rankings do: next-day hits of each model, and agreement with what is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.schemas import CLICK, KEY, MODELS, PLACEHOLDER, VALUE_COLUMNS

CTR_TOLERANCE = 1e-9


def next_day_hits(rankings: dict[str, DataFrame], ads: DataFrame, views: DataFrame,
                  start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per day in ``[start, end]`` and model: how much of the next day's activity fell on its products.

    ``ads`` and ``views`` are filtered logs; only their rows from the day
    after ``start`` to the day after ``end`` count. Rankings and activity are
    stacked and folded by key once, so no join is needed and a hot product's
    events are summed before they move.
    """
    zero = F.lit(0).cast("bigint")
    spark = ads.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date"))
    within = F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    real = F.col("product_id") != PLACEHOLDER  # null products drop out too
    before = F.date_sub("date", 1).alias("date")
    clicks = ads.where(real & (F.col("type") == CLICK)).select(
        before, "advertiser_id", "product_id", F.lit(1).alias("click"), F.lit(0).alias("view"))
    seen = views.where(real).select(
        before, "advertiser_id", "product_id", F.lit(0).alias("click"), F.lit(1).alias("view"))
    activity = clicks.unionByName(seen).where(within).groupBy(*KEY).agg(
        F.sum("click").alias("clicks"), F.sum("view").alias("views"))
    parts = activity.select(F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"), *KEY,
                            zero.alias("ranked"), "clicks", "views")
    for model, ranking in rankings.items():
        ranked = ranking.where(within & real).select(F.lit(model).alias("model"), *KEY, (zero + 1).alias("ranked"))
        # One empty key per day keeps days without any row in the report.
        empty = days.select(F.lit(model).alias("model"), "date", F.lit(None).cast("string").alias("advertiser_id"),
                            F.lit(None).cast("string").alias("product_id"), zero.alias("ranked"))
        parts = parts.unionByName(ranked.unionByName(empty).select("*", zero.alias("clicks"), zero.alias("views")))
    keys = parts.groupBy("model", *KEY).agg(*[F.sum(c).alias(c) for c in ("ranked", "clicks", "views")])
    ranked = F.col("ranked") > 0
    return keys.groupBy("date", "model").agg(
        F.sum("ranked").alias("recommended"),
        F.count_if(ranked & (F.col("clicks") + F.col("views") > 0)).alias("hits"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(ranked, F.col("clicks")).otherwise(zero)).alias("recommended_clicks"),
        F.sum("views").alias("views"),
        F.sum(F.when(ranked, F.col("views")).otherwise(zero)).alias("recommended_views"),
    )


def ranking_differences(stored: DataFrame, fresh: DataFrame, model: str) -> DataFrame:
    """Keys whose stored and fresh rows differ, with both sides' values.

    ``status`` is ``missing`` for a key that only the fresh ranking has,
    ``leftover`` for one that only the stored table has, and ``changed`` for
    one whose values differ (CTR by more than ``CTR_TOLERANCE``).
    """
    values = VALUE_COLUMNS[model]
    sides = [rows.select(*KEY, F.lit(True).alias(f"in_{side}"), *[F.col(c).alias(f"{side}_{c}") for c in values])
             for side, rows in (("stored", stored), ("fresh", fresh))]
    both = sides[0].join(sides[1], KEY, "full_outer")
    same = F.lit(True)
    for c in values:
        left, right = F.col(f"stored_{c}"), F.col(f"fresh_{c}")
        close = F.abs(left - right) <= CTR_TOLERANCE if c == "ctr" else left == right
        same = same & F.coalesce(close, left.isNull() & right.isNull())
    status = (F.when(F.col("in_stored").isNull(), "missing").when(F.col("in_fresh").isNull(), "leftover")
              .when(~same, "changed"))
    types = {"click": "int", "impression": "int", "ctr": "double", "views": "int"}
    columns = [(F.col(f"{side}_{c}") if c in values else F.lit(None)).cast(kind).alias(f"{side}_{c}")
               for side in ("stored", "fresh") for c, kind in types.items()]
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        F.lit(model).alias("model"), *KEY, "status", *columns)


def confirmed_by_views(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Per month: TOP_CTR's products, how many TOP_PRODUCT names too, and the click-through rate of these and of the others.

    Rates are total clicks over total impressions. Placeholders are left out; a
    rate is null when no product with impressions stands behind it.
    """
    named = top_product.select(*KEY, F.lit(True).alias("named"))
    rows = top_ctr.where(F.col("product_id") != PLACEHOLDER).join(named, KEY, "left")

    def rate(chosen: Column) -> Column:
        return F.try_divide(F.sum(F.when(chosen, F.col("click"))).cast("double"), F.sum(F.when(chosen, F.col("impression"))))

    return rows.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("products"), F.count("named").alias("confirmed"),
        rate(F.col("named").isNotNull()).alias("confirmed_ctr"), rate(F.col("named").isNull()).alias("other_ctr"))
