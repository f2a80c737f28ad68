"""Dated Parquet snapshots of each model's ranking, one folder per model and day.

Layout: ``<root>/<MODEL>/date=YYYY-MM-DD/part-*.parquet``. Any id comes back as
it was, line breaks and empty texts included. Writing a set of days
replaces exactly those days and leaves every other day alone; a requested
day without rows is replaced by an empty snapshot, so a rerun on a log that
lost its rows for that day clears it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.schemas import RESULT_SCHEMAS, check_model
from adpulse.session import join_path
from adpulse.sources import fs
from adpulse.sources.results import conform


def model_root(root: str, model: str) -> str:
    """Folder holding every day of one model's snapshots."""
    return join_path(root, check_model(model))


def day_folder(root: str, model: str, day: dt.date) -> str:
    """Folder of one model's snapshot for one day."""
    return join_path(model_root(root, model), f"date={as_date(day).isoformat()}")


def write_snapshots(results: DataFrame, root: str, model: str, days: list[dt.date]) -> None:
    """Replace the snapshots of ``days`` with the rows of ``results`` of those days.

    Days with rows are replaced in one dynamic partition overwrite; each
    requested day that has none is overwritten with an empty snapshot. The
    rows are persisted for the two passes (the day list, bounded by the
    number of days, and the write).
    """
    days = [as_date(d) for d in days]
    value_columns = [f.name for f in RESULT_SCHEMAS[check_model(model)].fields if f.name != "date"]
    rows = results.where(F.col("date").isin(days)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r[0] for r in rows.select("date").distinct().collect()}
        (conform(rows, model)
            .repartitionByRange("date", "advertiser_id")
            .sortWithinPartitions("date", "advertiser_id", "product_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(model_root(root, model)))
    finally:
        rows.unpersist()
    spark = results.sparkSession
    empty = spark.createDataFrame([], RESULT_SCHEMAS[model]).select(*value_columns)
    for day in days:
        if day not in present:
            empty.write.mode("overwrite").parquet(day_folder(root, model, day))


def read_snapshots(spark: SparkSession, root: str, model: str, days: list[dt.date] | None = None) -> DataFrame:
    """Snapshot rows of a model, of the given days or of every day, typed."""
    schema = RESULT_SCHEMAS[check_model(model)]
    base = model_root(root, model)
    if days is None:
        paths = [base] if fs.exists(spark, base) else []
    else:
        paths = [p for p in (day_folder(root, model, d) for d in days) if fs.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)
