"""Statistics over the stored tables: advertiser totals, model agreement, the stats record.

Totals count advertisers over all dates, placeholder-only advertisers
included. A match is a key ``(date, advertiser_id, product_id)`` stored by
both models; the placeholder ``-`` matches ``-``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.changes import top_changers
from adpulse.operators.serving import stored_advertisers
from adpulse.schemas import KEY, PLACEHOLDER, TOP_CHANGERS


def total_advertisers(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """One row: distinct advertiser ids over both tables (``total_advertisers`` BIGINT)."""
    return stored_advertisers(top_ctr, top_product).agg(F.count(F.lit(1)).alias("total_advertisers"))


def approx_total_advertisers(top_ctr: DataFrame, top_product: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of ``total_advertisers``.

    Each task keeps one fixed-size sketch, so the estimate needs no shuffle of
    ids; ``rsd`` is the relative standard deviation of the estimate.
    """
    ids = top_ctr.select("advertiser_id").unionByName(top_product.select("advertiser_id"))
    return ids.agg(F.approx_count_distinct("advertiser_id", rsd).cast("double").alias("total_advertisers_estimate"))


def advertiser_universe(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Per stored advertiser: which tables hold it and its first and last stored day."""
    marks = top_ctr.select("advertiser_id", "date", F.lit(True).alias("in_top_ctr"),
                           F.lit(False).alias("in_top_product")).unionByName(
        top_product.select("advertiser_id", "date", F.lit(False).alias("in_top_ctr"),
                           F.lit(True).alias("in_top_product")))
    return marks.groupBy("advertiser_id").agg(
        F.bool_or("in_top_ctr").alias("in_top_ctr"),
        F.bool_or("in_top_product").alias("in_top_product"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def model_overlap(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Keys stored by both models, with TOP_CTR's counts and TOP_PRODUCT's views."""
    return top_ctr.select(*KEY, "click", "impression", "ctr").join(
        top_product.select(*KEY, "views"), KEY, "inner")


def model_matches(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """One row: the number of keys stored by both models (``model_matches`` BIGINT)."""
    shared = top_ctr.select(*KEY).join(top_product.select(*KEY), KEY, "inner")
    return shared.agg(F.count(F.lit(1)).alias("model_matches"))


def model_matches_by(top_ctr: DataFrame, top_product: DataFrame, column: str) -> DataFrame:
    """Matches per value of ``column`` (``date`` or ``advertiser_id``), 0 where none.

    Every value present in either table gets a row.
    """
    shared = top_ctr.select(*KEY).join(top_product.select(*KEY), KEY, "inner")
    counts = shared.groupBy(column).agg(F.count(F.lit(1)).alias("matches"))
    values = top_ctr.select(column).unionByName(top_product.select(column)).distinct()
    return values.join(counts, column, "left").select(column, F.coalesce("matches", F.lit(0).cast("bigint")).alias("matches"))


def stats(top_ctr: DataFrame, top_product: DataFrame, n: int = TOP_CHANGERS) -> DataFrame:
    """One record: total advertisers, the top changers list and model matches.

    The three one-row answers are stacked by a union and folded by a global
    aggregate, so no join is needed to put them side by side.
    """
    changers = top_changers(top_ctr, n).agg(
        F.sort_array(F.collect_list(F.struct("rank", "advertiser_id", "changes"))).alias("items"))
    changers = changers.select(F.transform("items", lambda x: F.struct(
        x["advertiser_id"].alias("advertiser_id"), x["changes"].alias("changes"))).alias("top_changers"))
    parts = (total_advertisers(top_ctr, top_product)
             .unionByName(changers, allowMissingColumns=True)
             .unionByName(model_matches(top_ctr, top_product), allowMissingColumns=True))
    return parts.agg(
        F.max("total_advertisers").alias("total_advertisers"),
        F.first("top_changers", ignorenulls=True).alias("top_changers"),
        F.max("model_matches").alias("model_matches"),
    )


def model_agreement(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Per advertiser-day of either table: each model's real products, the shared ones, and their Jaccard.

    Both tables are tagged and aggregated by key once, so a key stored by both
    models is seen as one group of two rows; no join. ``jaccard`` is null
    when neither model has a real product that day.
    """
    ctr_keys = top_ctr.select(*KEY, F.lit(1).alias("in_ctr"), F.lit(0).alias("in_product"))
    product_keys = top_product.select(*KEY, F.lit(0).alias("in_ctr"), F.lit(1).alias("in_product"))
    per_key = ctr_keys.unionByName(product_keys).groupBy(*KEY).agg(
        F.max("in_ctr").alias("in_ctr"), F.max("in_product").alias("in_product"))
    real = F.col("product_id") != PLACEHOLDER
    per_day = per_key.groupBy("date", "advertiser_id").agg(
        F.count_if(real & (F.col("in_ctr") == 1)).alias("ctr_products"),
        F.count_if(real & (F.col("in_product") == 1)).alias("product_products"),
        F.count_if(real & (F.col("in_ctr") == 1) & (F.col("in_product") == 1)).alias("shared"),
    )
    union = F.col("ctr_products") + F.col("product_products") - F.col("shared")
    return per_day.withColumn("jaccard", F.when(union > 0, F.col("shared") / union))
