"""Stored ranking tables: Parquet partitioned by ``date``, upserted by key.

A table holds one model's history keyed by ``(date, advertiser_id,
product_id)``. An upsert adds new keys, gives existing keys the new values
and never deletes, so a day loaded twice from different input may keep
leftovers of the first load.

An upsert reads only the affected date partitions, anti-joins them with the
incoming keys, and stages the merged partitions in full before any table
partition is touched. The staged partitions then replace the table's with a
dynamic partition overwrite, partition by partition.

A small file beside the table names the complete stage that is not applied
yet. Every load first applies what that file names, so a stopped load is
finished before the next one reads the table, and a stage is never applied
again over later loads. Loads of one table run one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import KEY, RESULT_SCHEMAS, check_model
from adpulse.session import join_path, new_work_dir
from adpulse.sources import fs

STAGE_DONE = "_STAGED"


def schema_of(model: str | T.StructType) -> T.StructType:
    """The table schema of a model name, or the schema itself."""
    return model if isinstance(model, T.StructType) else RESULT_SCHEMAS[check_model(model)]


def conform(df: DataFrame, model: str | T.StructType) -> DataFrame:
    """``df`` with exactly the table's columns, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(model).fields])


def _note(path: str, name: str) -> str:
    return f"{path.rstrip('/')}.{name}"


def _read_note(spark: SparkSession, path: str, name: str) -> str:
    note = _note(path, name)
    return fs.read_text(spark, note) if fs.exists(spark, note) else ""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has been created at ``path``; one whose first rows were cut short has not."""
    return fs.exists(spark, path) and not _read_note(spark, path, "creating")


def create_table(spark: SparkSession, path: str, model: str | T.StructType, rows: DataFrame | None = None) -> None:
    """Create the table at ``path``, empty or holding ``rows``; keep it if it exists."""
    if table_exists(spark, path):
        return
    schema = schema_of(model)
    initial = conform(rows, model) if rows is not None else spark.createDataFrame([], schema)
    fs.write_text(spark, _note(path, "creating"), "1")
    _write_partitions(initial, path, mode="overwrite")
    fs.write_text(spark, _note(path, "creating"))


def read_table(spark: SparkSession, path: str, model: str | T.StructType) -> DataFrame:
    """Every row of a stored table; an absent table reads as empty.

    Days of a complete load that is not applied in full yet come from its stage.
    """
    schema = schema_of(model)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = conform(spark.read.schema(schema).parquet(path), model)
    stage = _read_note(spark, path, "pending")
    days = _staged_days(spark, stage) if stage else None
    if not days:
        return rows
    return rows.where(~F.col("date").isin(days)).unionByName(conform(spark.read.schema(schema).parquet(stage), model))


def _staged_days(spark: SparkSession, stage: str) -> list[dt.date] | None:
    """The days that a complete stage replaces; None while it is incomplete."""
    marker = join_path(stage, STAGE_DONE)
    return [dt.date.fromisoformat(day) for day in fs.read_text(spark, marker).split()] if fs.exists(spark, marker) else None


def check_incoming(incoming: DataFrame) -> list:
    """Days of an incoming load; raise ``ValueError`` on a null or repeated key.

    One aggregate over the load's keys; the day list it returns is bounded
    by the number of days in the load.
    """
    null_key = F.col("date").isNull() | F.col("advertiser_id").isNull() | F.col("product_id").isNull()
    per_key = incoming.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    summary = per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(null_key).alias("nulls"),
        F.collect_set("date").alias("days"),
    ).first()
    if summary["nulls"]:
        raise ValueError(f"Incoming load has {summary['nulls']} keys with a null part")
    if summary["repeated"]:
        raise ValueError(f"Incoming load repeats {summary['repeated']} keys")
    return sorted(summary["days"])


def stage_upsert(spark: SparkSession, incoming: DataFrame, path: str, model: str | T.StructType, stage: str) -> list:
    """Compute the merged partitions of a load and write them to ``stage``.

    Returns the load's days. The stage is complete once its marker exists.
    """
    incoming = conform(incoming, model)
    days = check_incoming(incoming)
    if not days:
        _write_partitions(spark.createDataFrame([], schema_of(model)), stage, mode="overwrite")
    else:
        current = read_table(spark, path, model).where(F.col("date").isin(days))
        kept = current.join(incoming.select(*KEY), KEY, "left_anti")
        _write_partitions(kept.unionByName(incoming), stage, mode="overwrite")
    _finish_stage(spark, path, stage, days)
    return days


def _finish_stage(spark: SparkSession, path: str, stage: str, days: list[dt.date]) -> None:
    # In this order: a named stage without its marker is incomplete and ignored, and with it the load counts.
    fs.write_text(spark, _note(path, "pending"), stage)
    fs.write_text(spark, join_path(stage, STAGE_DONE), "\n".join(day.isoformat() for day in days))


def apply_pending(spark: SparkSession, path: str, model: str | T.StructType) -> None:
    """Finish the load that an earlier attempt staged but did not apply in full."""
    stage = _read_note(spark, path, "pending")
    if stage:
        if fs.exists(spark, join_path(stage, STAGE_DONE)):
            apply_stage(spark, path, model, stage)
        fs.write_text(spark, _note(path, "pending"))


def apply_stage(spark: SparkSession, path: str, model: str | T.StructType, stage: str) -> None:
    """Replace the table's partitions of a complete stage with the staged rows."""
    days = _staged_days(spark, stage)
    if days is None:
        raise RuntimeError(f"Stage {stage} is incomplete")
    create_table(spark, path, model)
    staged = read_table(spark, stage, model)
    # The staged files are already laid out by day and advertiser, so they are
    # copied file for file, without another shuffle.
    _write_partitions(staged, path, mode="overwrite", dynamic=True, shuffle=False)
    for day in days:  # a dynamic overwrite leaves days without new rows as they were
        if not fs.exists(spark, join_path(stage, f"date={day}")) and fs.exists(spark, join_path(path, f"date={day}")):
            spark.createDataFrame([], schema_of(model)).drop("date").write.mode("overwrite").parquet(join_path(path, f"date={day}"))


def upsert(spark: SparkSession, incoming: DataFrame, path: str, model: str | T.StructType, stage: str) -> None:
    """Upsert ``incoming`` into the table at ``path`` by key.

    ``stage`` is a folder for this load alone. When it already holds a
    complete stage, an earlier attempt of this load was staged and is applied
    by now, so nothing is left to do.
    """
    create_table(spark, path, model)
    apply_pending(spark, path, model)
    if not fs.exists(spark, join_path(stage, STAGE_DONE)):
        stage_upsert(spark, incoming, path, model, stage)
        apply_pending(spark, path, model)


def replace_days(spark: SparkSession, rows: DataFrame, path: str, model: str | T.StructType,
                 days: list[dt.date] | None = None, in_order: bool = False) -> None:
    """Replace whole days of a table with ``rows``, all at once for readers.

    Unlike ``upsert``, stored keys of those days that ``rows`` lacks are
    dropped. With ``days``, which must hold every day in ``rows``, those without
    rows are emptied; otherwise only days with rows are replaced. ``rows`` may
    come from the table itself. Rows read from files that are laid out by day
    and advertiser already are ``in_order`` and not shuffled again.
    """
    create_table(spark, path, model)
    apply_pending(spark, path, model)
    stage = new_work_dir(spark, "days")
    _write_partitions(conform(rows, model), stage, mode="overwrite", shuffle=not in_order)
    if days is None:
        days = [row[0] for row in read_table(spark, stage, model).select("date").distinct().collect()]
    _finish_stage(spark, path, stage, days)
    apply_pending(spark, path, model)


def _write_partitions(df: DataFrame, path: str, mode: str, dynamic: bool = False, shuffle: bool = True) -> None:
    # Range partitioning by (date, advertiser) gives each task a contiguous
    # slice of the sort order: a large day spans several tasks, small days
    # share one, so there are about as many files as tasks plus days, and
    # each file covers an advertiser range that Parquet statistics can skip.
    if shuffle:
        df = df.repartitionByRange("date", "advertiser_id")
    writer = df.sortWithinPartitions("date", "advertiser_id", "product_id").write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy("date").parquet(path)
