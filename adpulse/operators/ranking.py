"""The two recommendation models, per advertiser and day.

TOP_CTR ranks products by click-through rate; TOP_PRODUCT ranks them by
views. Both keep the first ``k`` products with ties broken by the smaller
product id, and both put ``date`` in every group key so that one plan serves
a single day or a range of days.

Scale notes: counting is a hash aggregate with a map-side partial step, so a
hot advertiser's raw rows never meet in one task. The cut is a
``row_number() <= k`` window, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: each map
partition forwards at most ``k`` rows per advertiser-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.functions.metrics import ctr
from adpulse.operators.filtering import active_advertisers
from adpulse.schemas import CLICK, DAY_GROUP, IMPRESSION, KEY, PLACEHOLDER, TOP_K
from adpulse.session import new_work_dir


def event_counts(ads: DataFrame) -> DataFrame:
    """Clicks, impressions and CTR per day, advertiser and product.

    Only rows with a product and a type of exactly ``click`` or ``impression``
    count; an absent type counts as 0. Counts are BIGINT.
    """
    typed = ads.where(F.col("product_id").isNotNull() & F.col("type").isin(CLICK, IMPRESSION))
    counts = typed.groupBy(*KEY).agg(
        F.count_if(F.col("type") == CLICK).alias("click"),
        F.count_if(F.col("type") == IMPRESSION).alias("impression"),
    )
    return counts.withColumn("ctr", ctr(F.col("click"), F.col("impression")))


def view_counts(views: DataFrame) -> DataFrame:
    """Views per day, advertiser and product; repeated rows all count."""
    return views.where(F.col("product_id").isNotNull()).groupBy(*KEY).agg(F.count(F.lit(1)).alias("views"))


def rank_within_day(scored: DataFrame, score: str, k: int | None = TOP_K, rank: str = "rank") -> DataFrame:
    """Position of each product within its advertiser-day, by score then product id.

    ``row_number``, not ``rank``: ties never share a position, and the smaller
    product id (binary order, which is code point order) comes first. With
    ``k`` only positions ``1..k`` are kept.
    """
    window = Window.partitionBy(*DAY_GROUP).orderBy(F.desc(score), F.asc("product_id"))
    ranked = scored.withColumn(rank, F.row_number().over(window))
    return ranked.where(F.col(rank) <= k) if k is not None else ranked


def full_rank_within_day(scored: DataFrame, score: str, rank: str = "rank") -> DataFrame:
    """Every product's position within its advertiser-day, with no cut, for groups of any size.

    A window over (date, advertiser) would put a hot advertiser's whole day
    into one task. Instead the rows are range-partitioned by the full sort
    order, so a large group spans several partitions in order. Each
    partition numbers its part of each group, and a group's offset in a
    partition is the size of its parts in earlier partitions, taken from a
    small table of part sizes: (group, partition) pairs, bounded by groups
    plus partitions. The join back is keyed by partition too, so it stays
    balanced however large a group is.
    """
    order = [F.col("date"), F.col("advertiser_id"), F.desc(score), F.asc("product_id")]
    spark = scored.sparkSession
    # Range bounds are sampled each time the plan runs, so the placed rows are
    # stored once and both the ranks and the part sizes read the same parts.
    folder = new_work_dir(spark, "placed")
    scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    local = Window.partitionBy("part", *DAY_GROUP).orderBy(F.desc(score), F.asc("product_id"))
    numbered = placed.withColumn("local_rank", F.row_number().over(local))
    sizes = numbered.groupBy(*DAY_GROUP, "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(*DAY_GROUP).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*DAY_GROUP, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    ranked = numbered.join(offsets, [*DAY_GROUP, "part"])
    return ranked.withColumn(rank, (F.col("local_rank") + F.col("offset")).cast("int")).drop(
        "part", "local_rank", "offset")


def positive_ctr(counts: DataFrame) -> DataFrame:
    """Products whose CTR is above 0, so with both a click and an impression."""
    return counts.where(F.col("ctr") > 0)


def day_universe(advertiser_ids: DataFrame, start: dt.date | str, end: dt.date | str | None = None,
                 days: list[dt.date] | None = None) -> DataFrame:
    """Every (date, advertiser) pair of the requested days and the active list.

    Days are ``start..end`` or an explicit list. The pairs are generated by
    an explode per advertiser, so their number is a lower bound of the
    output's own size: every pair yields at least one TOP_CTR row.
    """
    if days is None:
        start = as_date(start)
        end = as_date(end) if end is not None else start
        day_column = F.explode(F.sequence(F.lit(start), F.lit(end))) if end > start else F.lit(start)
    else:
        day_column = F.explode(F.array(*[F.lit(as_date(d)) for d in days]))
    return active_advertisers(advertiser_ids).select(day_column.alias("date"), "advertiser_id")


def rank_ctr(counts: DataFrame, universe: DataFrame, k: int = TOP_K) -> DataFrame:
    """TOP_CTR rows from event counts and the (date, advertiser) pairs to cover.

    Up to ``k`` products with positive CTR per pair; a pair with none gets
    one placeholder row ``('-', 0, 0, 0.0)``, even if it had impressions.

    Each pair adds one filler row that sorts after every product, so the
    same window that ranks the products also finds the pairs without any:
    their filler comes first. One shuffle serves both, with no join and no
    second pass over the counts.
    """
    products = positive_ctr(counts).select(
        *KEY, F.col("click").cast("bigint").alias("click"), F.col("impression").cast("bigint").alias("impression"),
        "ctr", F.lit(False).alias("filler"))
    fillers = universe.select(
        "date", "advertiser_id", F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("bigint").alias("click"), F.lit(None).cast("bigint").alias("impression"),
        F.lit(None).cast("double").alias("ctr"), F.lit(True).alias("filler"))
    window = Window.partitionBy(*DAY_GROUP).orderBy(F.asc("filler"), F.desc("ctr"), F.asc("product_id"))
    ranked = products.unionByName(fillers).withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    kept = ranked.where(~F.col("filler") | (F.col("rank") == 1))
    filler = F.col("filler")
    return kept.select(
        "date", "advertiser_id",
        F.when(filler, F.lit(PLACEHOLDER)).otherwise(F.col("product_id")).alias("product_id"),
        F.when(filler, F.lit(0)).otherwise(F.col("click")).cast("int").alias("click"),
        F.when(filler, F.lit(0)).otherwise(F.col("impression")).cast("int").alias("impression"),
        F.when(filler, F.lit(0.0)).otherwise(F.col("ctr")).alias("ctr"),
    )


def top_ctr(ads: DataFrame, advertiser_ids: DataFrame, start: dt.date | str,
            end: dt.date | str | None = None, k: int = TOP_K) -> DataFrame:
    """TOP_CTR rows for each active advertiser and each day in ``[start, end]``.

    ``ads`` holds the filtered log of those days (see ``filter_log``). Days
    without log rows still get a placeholder for every active advertiser.
    """
    return rank_ctr(event_counts(ads), day_universe(advertiser_ids, start, end), k)


def rank_views(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """TOP_PRODUCT rows from view counts that keep null products as one group.

    Up to ``k`` most viewed products per advertiser-day. An advertiser-day
    whose rows all lack a product gets one placeholder row ``('-', 0)``.
    Null products sort last, so the placeholder falls out of the same window
    as the ranking, without a join.
    """
    window = Window.partitionBy(*DAY_GROUP).orderBy(
        F.col("product_id").isNull(), F.desc("views"), F.asc("product_id"))
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    kept = ranked.where(F.col("product_id").isNotNull() | (F.col("rank") == 1))
    is_placeholder = F.col("product_id").isNull()
    return kept.select(
        "date", "advertiser_id",
        F.coalesce(F.col("product_id"), F.lit(PLACEHOLDER)).alias("product_id"),
        F.when(is_placeholder, F.lit(0)).otherwise(F.col("views")).cast("int").alias("views"),
    )


def view_counts_with_unknown(views: DataFrame) -> DataFrame:
    """Views per day, advertiser and product, with rows lacking a product as one null group."""
    return views.groupBy(*KEY).agg(F.count(F.lit(1)).alias("views"))


def top_product(views: DataFrame, k: int = TOP_K) -> DataFrame:
    """TOP_PRODUCT rows for each advertiser seen in the filtered view log.

    Advertisers without view rows on a day get no row for it.
    """
    return rank_views(view_counts_with_unknown(views), k)
