"""Day-to-day change of each advertiser's TOP_CTR product set.

A stored date ``d`` of an advertiser counts as a change when the advertiser
has no row on ``d + 1`` or its set of product ids differs there. Only the
set matters, not ranks or scores; gaps and the latest stored date each count
as a change, and two consecutive lone placeholder days do not.

Plan: one hash shuffle on ``advertiser_id`` serves the per-day set
aggregate and the ``lead`` window over the advertiser's days, so there is no
self-join. A group is one advertiser's stored days, each with at most a few
dozen product ids, so its size is set by the history length, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.schemas import PLACEHOLDER, TOP_CHANGERS

# Stored rows that one task of the streaks report sorts and groups, on average.
STREAK_ROWS_PER_TASK = 500_000


def daily_product_sets(results: DataFrame) -> DataFrame:
    """(advertiser_id, date, products): each stored day's product ids, sorted by code point."""
    return results.groupBy("advertiser_id", "date").agg(
        F.sort_array(F.collect_list("product_id")).alias("products"))


def day_over_day(top_ctr: DataFrame) -> DataFrame:
    """Each advertiser-day's product set beside the next calendar day's, and whether they differ."""
    sets = daily_product_sets(top_ctr.select("advertiser_id", "date", "product_id").repartition("advertiser_id"))
    by_day = Window.partitionBy("advertiser_id").orderBy("date")
    next_date = F.lead("date").over(by_day)
    next_products = F.lead("products").over(by_day)
    paired = sets.select(
        "advertiser_id", "date", "products",
        F.when(next_date == F.date_add(F.col("date"), 1), next_products).alias("next_products"),
    )
    return paired.withColumn("changed", ~F.col("products").eqNullSafe(F.col("next_products")))


def change_counts(top_ctr: DataFrame) -> DataFrame:
    """(advertiser_id, changes) for every advertiser of the TOP_CTR history; at least 1 each."""
    return day_over_day(top_ctr).groupBy("advertiser_id").agg(F.count_if("changed").alias("changes"))


def top_changers(top_ctr: DataFrame, n: int = TOP_CHANGERS) -> DataFrame:
    """(rank, advertiser_id, changes): the ``n`` advertisers with most changes.

    Ties are broken by the smaller advertiser id. The global order is a
    top-n (``TakeOrderedAndProject``), so only ``n`` rows per task move.
    """
    order = [F.desc("changes"), F.asc("advertiser_id")]
    top = change_counts(top_ctr).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "advertiser_id", "changes")


def churn_by_day(top_ctr: DataFrame) -> DataFrame:
    """(date, advertisers, changed): per stored day, advertisers present and how many changed."""
    return day_over_day(top_ctr).groupBy("date").agg(
        F.count(F.lit(1)).alias("advertisers"),
        F.count_if("changed").alias("changed"),
    )


def recommendation_streaks(results: DataFrame, model: str) -> DataFrame:
    """Per advertiser and real product: days recommended, longest run of consecutive days, first and last day.

    Gaps and islands: within one (advertiser, product), the date minus its
    row number is constant along a run of consecutive days. A group is one
    product's stored days, so it is bounded by the history length.

    These rows are some 30 times larger in a task's memory than in a shuffle,
    whose bytes would otherwise set the number of tasks. The number of stored
    rows sets it instead, so a task's memory does not grow with the history.
    """
    tasks = results.count() // STREAK_ROWS_PER_TASK + 1
    days = (results.where(F.col("product_id") != PLACEHOLDER).select("advertiser_id", "product_id", "date")
            .repartition(tasks, "advertiser_id", "product_id"))
    order = Window.partitionBy("advertiser_id", "product_id").orderBy("date")
    islands = days.withColumn("island", F.date_sub(F.col("date"), F.row_number().over(order)))
    runs = islands.groupBy("advertiser_id", "product_id", "island").agg(
        F.count(F.lit(1)).alias("run"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return runs.groupBy("advertiser_id", "product_id").agg(
        F.sum("run").alias("days"), F.max("run").alias("longest_streak"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    ).select(F.lit(model).alias("model"), "advertiser_id", "product_id", "days", "longest_streak",
             "first_date", "last_date")
