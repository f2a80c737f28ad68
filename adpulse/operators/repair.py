"""Cleaning stored rankings of the leftovers that repeated loads never deleted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.filtering import active_advertisers
from adpulse.schemas import KEY, PLACEHOLDER, SCORE_COLUMN, TOP_K, VALUE_COLUMNS, check_model
from adpulse.session import join_path, new_work_dir
from adpulse.sources import results


def judged(stored: DataFrame, model: str, fresh: DataFrame, advertiser_ids: DataFrame, start: dt.date, end: dt.date,
           k: int = TOP_K) -> DataFrame:
    """Stored rows with the reason for which a repair removes each; null for rows that stay.

    Rows of active advertisers from ``start`` to ``end`` are ``recomputed``,
    unless the new ranking ``fresh`` holds them unchanged. Elsewhere the
    placeholder is a ``placeholder beside products`` if the day has any, and all
    but the first ``k`` products by score are ``beyond the cut``.

    Only the days from ``start`` to ``end`` are joined with other tables. All
    rows are then shuffled once, into the order in which tables are stored.
    """
    score = SCORE_COLUMN[check_model(model)]
    covered = F.coalesce(F.col("date").between(F.lit(start), F.lit(end)), F.lit(False))
    values = F.struct(*VALUE_COLUMNS[model])
    active = active_advertisers(advertiser_ids).withColumn("active", F.lit(True))
    compared = (stored.where(covered).join(active, "advertiser_id", "left")
                .join(fresh.select(*KEY, values.alias("new")), KEY, "left")
                .select(*stored.columns, "active", values.eqNullSafe(F.col("new")).alias("same")))
    others = stored.where(~covered).select("*", F.lit(None).cast("boolean").alias("active"), F.lit(None).cast("boolean").alias("same"))
    of_day = Window.partitionBy("date", "advertiser_id")
    place = F.row_number().over(of_day.orderBy(F.desc("is_real"), F.desc_nulls_last(score), F.asc("product_id")))
    reason = (F.when(F.col("active"), F.when(~F.col("same"), "recomputed"))
              .when(~F.col("is_real") & F.col("any_real"), "placeholder beside products")
              .when(F.col("place") > k, "beyond the cut"))
    return (compared.unionByName(others).repartitionByRange("date", "advertiser_id")
            .withColumn("is_real", F.col("product_id") != PLACEHOLDER).withColumn("any_real", F.max("is_real").over(of_day))
            .withColumn("place", place).select(*stored.columns, reason.alias("reason")))


def repair_table(spark: SparkSession, path: str, model: str, fresh: DataFrame, advertiser_ids: DataFrame,
                 start: dt.date, end: dt.date, removed_path: str, k: int = TOP_K) -> None:
    """Repair the stored table at ``path`` and write every removed row to the new folder ``removed_path``.

    ``fresh`` holds the model's rankings from ``start`` to ``end``. Only days
    that change are written, and readers see all of them change at once. A
    second repair changes nothing.
    """
    # The new rankings and the judged rows are each used several times, so both are stored once.
    work = new_work_dir(spark, "repair")
    fresh_path, judged_path = join_path(work, "fresh"), join_path(work, "judged")
    results.create_table(spark, fresh_path, model, fresh)
    fresh = results.read_table(spark, fresh_path, model)
    rows = judged(results.read_table(spark, path, model), model, fresh, advertiser_ids, start, end, k)
    rows.write.partitionBy("date").parquet(judged_path)
    rows = spark.read.schema(rows.schema).parquet(judged_path).select(rows.columns)
    removed = rows.filter("reason IS NOT NULL")
    removed.write.parquet(removed_path)
    kept = rows.filter("reason IS NULL").drop("reason")
    kept_then = kept.where(F.col("date").between(F.lit(start), F.lit(end))).select(*KEY)
    added = fresh.join(kept_then, KEY, "left_anti")
    days = sorted({row[0] for part in (removed, added) for row in part.select("date").distinct().collect()})
    if days:
        results.replace_days(spark, kept.filter(F.col("date").isin(days)).unionByName(added), path, model, days, in_order=True)
