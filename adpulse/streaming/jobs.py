"""Streaming versions of the counts, the rankings and the daily load.

The logs arrive as append-only files read by Structured Streaming. Each
micro-batch is filtered (strict day, active advertisers through a
stream-static semi join), counted by ``(date, advertiser_id, product_id)``, and
written to one of the day's ``slots`` in turn. The sum over a day's slots
is the streaming state, so it lives on shared storage and needs no watermark:
a row counts however late it arrives. The days a batch touched are then
re-ranked from their counts, so a product that leaves a day's top ``k`` leaves
no row behind.

Before a slot is used again, the day's counts so far are summed into its total,
and older counts no longer matter. So a day keeps at most ``slots`` + 2
partitions however many batches touch it, and most batches write only their own
counts.

Exactly once: the source's offsets are checkpointed, and all counts carry their
batch id. A batch replayed after a stop overwrites its own counts and ranks the
same days again. A day has two places for its total and a new total never
replaces the current one, so a stop while it is written loses nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.dates import as_date, days_between
from adpulse.functions.metrics import ctr
from adpulse.operators.filtering import active_advertisers, on_days, since_day
from adpulse.operators.ranking import day_universe, event_counts, rank_ctr, rank_views, view_counts_with_unknown
from adpulse.schemas import ADS_VIEWS, KEY, PRODUCT_VIEWS, TOP_CTR, TOP_K, TOP_PRODUCT
from adpulse.session import join_path
from adpulse.sources import fs, results

COUNTED = {"ads_views": ["click", "impression"], "product_views": ["views"]}
TOTAL_SLOTS = (-1, -2)


def counts_schema(log: str) -> T.StructType:
    """Stored counts of a log; rows without a product stay as one null-product group, for the placeholder."""
    counted = ", ".join(f"{name} long" for name in COUNTED[log])
    return T.StructType.fromDDL(f"advertiser_id string, product_id string, {counted}, batch long, date date, slot int")


def current_counts(rows: DataFrame) -> DataFrame:
    """Stored counts without those that a day's latest total includes; ``total`` is that total's (batch, slot)."""
    totals = rows.where(F.col("slot") < 0).groupBy("date").agg(F.max(F.struct("batch", "slot")).alias("total"))
    is_total = (F.col("slot") == F.col("total.slot")) & (F.col("batch") == F.col("total.batch"))
    is_newer = (F.col("slot") >= 0) & (F.col("batch") > F.coalesce("total.batch", F.lit(-1)))
    return rows.join(totals, "date", "left").where(is_newer | F.coalesce(is_total, F.lit(False)))


def log_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only stream of a log's Parquet data named ``<name>.parquet`` or ``<name>-*.parquet`` in ``folder``.

    Each may be a file or a folder of files, as Spark writes tables. Data that
    arrives later under such a name is read too, but some must exist at the start:
    a wrong folder would otherwise be a stream without rows.
    """
    schema = ADS_VIEWS if name == "ads_views" else PRODUCT_VIEWS
    pattern = join_path(folder, f"{name}{{,-*}}.parquet")
    if not fs.matches(spark, pattern):
        raise FileNotFoundError(f"No data matches {pattern}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming job: counts, ranking tables, checkpoints and the stored tables' first state."""

    root: str

    def rankings(self, model: str) -> str:
        return join_path(self.root, "rankings", model)

    def baseline(self, model: str) -> str:
        return join_path(self.root, "baseline", model)

    def checkpoint(self, name: str) -> str:
        return join_path(self.root, "checkpoints", name)

    def counts(self, log: str) -> str:
        # Inside the stream's checkpoint: batch ids are only meaningful with
        # the checkpoint that numbered them, so resetting one resets both.
        return join_path(self.checkpoint(log), "_counts")


class StreamingRankings:
    """Keeps counts and rankings from ``start`` on current as log files arrive.

    With ``end``, later days are left out; without it, every later day counts.
    Then TOP_CTR placeholders are written up front for the days until today,
    and for a later day with its first rows.

    ``stored`` optionally maps a model to the path of a stored table. Its rows
    are saved when the stream first starts. Each re-ranked day is then written
    to the stored table as its first rows upserted with the day's ranking, so
    keys from partial days that the final ranking lacks do not remain.

    ``slots`` is the number of batches whose counts a day keeps apart. More make
    totals rarer and each ranking read more files. It may change between runs.
    """

    def __init__(self, spark: SparkSession, advertiser_ids: DataFrame, layout: StreamLayout,
                 start: dt.date | str, end: dt.date | str | None = None, k: int = TOP_K,
                 stored: dict[str, str] | None = None, slots: int = 16) -> None:
        self.spark = spark
        self.advertiser_ids = advertiser_ids.select("advertiser_id")
        self.layout = layout
        self.start, self.end = as_date(start), as_date(end) if end is not None else None
        self.k = k
        self.stored = stored or {}
        self.slots = slots

    # --- counts -------------------------------------------------------------------------

    def _store_counts(self, batch_counts: DataFrame, log: str, batch_id: int) -> list[dt.date]:
        """Write a batch's counts to its slot of each day; return the days it touched."""
        slot = batch_id % self.slots
        rows = batch_counts.select(*KEY, *COUNTED[log], F.lit(batch_id).cast("long").alias("batch"),
                                   F.lit(slot).alias("slot")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = sorted(row[0] for row in rows.select("date").distinct().collect())
            used = [day for day in days
                    if fs.exists(self.spark, join_path(self.layout.counts(log), f"date={day.isoformat()}", f"slot={slot}"))]
            if used:
                self._total_days(log, used, batch_id - 1)
            if days:
                self._write_counts(rows, log)
            return days
        finally:
            rows.unpersist()

    def _write_counts(self, rows: DataFrame, log: str) -> None:
        (rows.repartitionByRange("date", "advertiser_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date", "slot").parquet(self.layout.counts(log)))

    def _total_days(self, log: str, days: list[dt.date], last: int) -> None:
        """Sum the counts of ``days`` through batch ``last`` into a new total, unless there is one already."""
        first, second = TOTAL_SLOTS
        rows = current_counts(self._stored_counts(log, days)).where(
            (F.col("batch") <= last) & (F.coalesce("total.batch", F.lit(-1)) < last))
        slot = F.when(F.col("total.slot") == first, second).otherwise(first)
        summed = rows.groupBy(*KEY, slot.alias("slot")).agg(*[F.sum(name).alias(name) for name in COUNTED[log]])
        self._write_counts(summed.withColumn("batch", F.lit(last).cast("long")), log)

    def _stored_counts(self, log: str, days: list[dt.date] | None) -> DataFrame:
        folder, schema = self.layout.counts(log), counts_schema(log)
        paths = [folder] if days is None else [join_path(folder, f"date={day.isoformat()}") for day in days]
        paths = [path for path in paths if fs.exists(self.spark, path)]
        return (self.spark.read.schema(schema).option("basePath", folder).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def counts(self, log: str, days: list[dt.date] | None = None) -> DataFrame:
        """The log's counts so far, summed over all batches, of all days or of ``days``."""
        summed = current_counts(self._stored_counts(log, days)).groupBy(*KEY).agg(*[F.sum(name).alias(name) for name in COUNTED[log]])
        return summed.withColumn("ctr", ctr(F.col("click"), F.col("impression"))) if log == "ads_views" else summed

    # --- rankings -----------------------------------------------------------------------

    def _rank_days(self, model: str, days: list[dt.date]) -> None:
        """Re-rank ``days`` from their counts and write them."""
        if model == TOP_CTR:
            ranked = rank_ctr(self.counts("ads_views", days), day_universe(self.advertiser_ids, None, days=days), self.k)
        else:
            ranked = rank_views(self.counts("product_views", days), self.k)
        ranked = results.conform(ranked, model).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            results.replace_days(self.spark, ranked, self.layout.rankings(model), model)
            if model in self.stored:
                first = results.read_table(self.spark, self.layout.baseline(model), model)
                kept = first.where(F.col("date").isin(days)).join(ranked.select(*KEY), KEY, "left_anti")
                results.replace_days(self.spark, kept.unionByName(ranked), self.stored[model], model)
        finally:
            ranked.unpersist()

    def _save_first_rows(self, model: str) -> None:
        """Keep the stored table's rows as they are before the stream changes any; later calls change nothing."""
        if model in self.stored:
            rows = results.read_table(self.spark, self.stored[model], model).where(F.col("date") >= F.lit(self.start))
            results.create_table(self.spark, self.layout.baseline(model), model, rows)

    def seed(self) -> None:
        """Rank every day of the range once before the stream starts.

        TOP_CTR gives every active advertiser a placeholder even on a day
        without log rows, so those days are written up front; days that
        then receive rows are re-ranked by their batches.
        """
        marker = join_path(self.layout.checkpoint("ads_views"), "_seeded")
        if fs.exists(self.spark, marker):
            return
        self._rank_days(TOP_CTR, days_between(self.start, self.end or max(self.start, dt.date.today())))
        fs.write_text(self.spark, marker, "")

    # --- the streams --------------------------------------------------------------------

    def _batch_handler(self, log: str, rank: bool):
        model = TOP_CTR if log == "ads_views" else TOP_PRODUCT

        def handle(batch: DataFrame, batch_id: int) -> None:
            counts = event_counts(batch) if log == "ads_views" else view_counts_with_unknown(batch)
            days = self._store_counts(counts, log, batch_id)
            if rank and days:
                self._rank_days(model, days)

        return handle

    def start_stream(self, stream: DataFrame, log: str, rank: bool = True, processing_time: str | None = None):
        """Start the streaming query of one log and return it.

        With ``processing_time`` (such as ``"1 minute"``) the query keeps
        running and picks up new files at that interval; without it, it reads
        every file available now and stops.
        """
        if rank:
            self._save_first_rows(TOP_CTR if log == "ads_views" else TOP_PRODUCT)
            if log == "ads_views":
                self.seed()
        days = on_days(stream, self.start, self.end) if self.end else since_day(stream, self.start)
        filtered = days.join(
            active_advertisers(self.advertiser_ids), "advertiser_id", "left_semi")
        writer = (filtered.writeStream
                  .foreachBatch(self._batch_handler(log, rank))
                  .option("checkpointLocation", self.layout.checkpoint(log)))
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, stream: DataFrame, log: str, rank: bool = True) -> None:
        """Process every file available now, then stop; a later call resumes from the checkpoint."""
        self.start_stream(stream, log, rank).awaitTermination()

    # --- outputs ------------------------------------------------------------------------

    def rankings(self, model: str) -> DataFrame:
        return results.read_table(self.spark, self.layout.rankings(model), model)


def stream_upserts(spark: SparkSession, stream: DataFrame, table: str, model: str, checkpoint: str) -> None:
    """Upsert every batch of a stream of result rows into a stored table, then stop.

    Each batch goes through a stage named by its batch id inside the
    checkpoint, so a batch replayed after a stop is applied once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        results.upsert(spark, batch, table, model, join_path(checkpoint, "_stages", f"batch-{batch_id}"))

    results.create_table(spark, table, model)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
