"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import join_path, new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def stored(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a result to a new folder on shared storage and read it back.

    This cuts the lineage, so a lost executor never recomputes the steps
    before it, and gives the optimizer the result's real size: a later join
    broadcasts it only when that size is under the session's threshold.
    ``compression`` replaces the session's Parquet codec, for copies of whole tables.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
