"""The daily job: filter both logs, rank both models, snapshot them, load both tables.

Steps, in order, each one a Spark job that replaces or upserts and never
appends, so any step can be run again:

1. ``filter``: write the run date's filtered ad and view logs (Parquet or
   headered CSV), replacing the previous ones, every input column kept.
2. ``rank_top_ctr`` / ``rank_top_product``: read a filtered log back, rank
   it, and write the model's dated snapshot, replacing only that day.
3. ``load_top_ctr`` / ``load_top_product``: read the snapshot back and
   upsert it into the stored table.

A finished step leaves a marker in the run's state folder; a restarted run
skips finished steps. Running a finished run again is a new attempt with its
own state, so rows that arrived since then count. All runs share the filtered
logs, which name the attempt they belong to; another one filters again. A load
that stopped after staging is finished by the next one (see
``adpulse.sources.results``). The run date is resolved once, when the
job is built.

The same job ranks a range of days in one pass (``days``), with one active
list for all of them. Loads then go in date order, ``days_per_load`` days at
a time. Every loaded day has its own marker, so a stopped backfill resumes at
the first unfinished day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, days_between
from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.schemas import (
    ADS_VIEWS_COLUMNS,
    PRODUCT_VIEWS_COLUMNS,
    TOP_CTR,
    TOP_PRODUCT,
)
from adpulse.session import join_path
from adpulse.sources import fs, results, snapshots
from adpulse.sources.csv_logs import READ_OPTIONS, read_text_csv, write_text_csv

STEPS = ["filter", "rank_top_ctr", "rank_top_product", "load_top_ctr", "load_top_product"]


@dataclass(frozen=True)
class Layout:
    """Where a job keeps its outputs.

    ``root`` holds the filtered logs, the snapshots and the run state;
    ``top_ctr_table`` and ``top_product_table`` are the stored tables.
    ``filtered_format`` is ``parquet`` (the default, columnar and splittable)
    or ``csv`` (headered text, every column as text).
    """

    root: str
    top_ctr_table: str
    top_product_table: str
    filtered_format: str = "parquet"

    @property
    def filtered(self) -> str:
        return join_path(self.root, "filtered")

    @property
    def snapshots(self) -> str:
        return join_path(self.root, "snapshots")

    def table(self, model: str) -> str:
        return self.top_ctr_table if model == TOP_CTR else self.top_product_table

    def state(self, run_id: str) -> str:
        return join_path(self.root, "_runs", run_id)


class DailyJob:
    """One run of the daily job over raw text logs, for one day or a range."""

    def __init__(self, spark: SparkSession, ads_views: DataFrame, product_views: DataFrame,
                 advertiser_ids: DataFrame, layout: Layout, run_date: dt.date | str | None = None,
                 end_date: dt.date | str | None = None, run_id: str | None = None,
                 days_per_load: int | None = None, k: int = 20) -> None:
        self.spark = spark
        self.ads_views = ads_views
        self.product_views = product_views
        self.advertiser_ids = advertiser_ids.select("advertiser_id")
        self.layout = layout
        self.start = as_date(run_date) if run_date is not None else dt.date.today()
        self.end = as_date(end_date) if end_date is not None else self.start
        self.days = days_between(self.start, self.end)
        self.run_id = run_id or f"{self.start.isoformat()}_{self.end.isoformat()}"
        self.days_per_load = days_per_load or len(self.days)
        self.k = k

    # --- step bookkeeping ---------------------------------------------------------------

    def _note(self, path: str) -> str:
        return fs.read_text(self.spark, path) if fs.exists(self.spark, path) else ""

    def _attempt_path(self) -> str:
        return join_path(self.layout.state(self.run_id), "attempt")

    def _state(self) -> str:
        """The state folder of the run's current attempt."""
        return join_path(self.layout.state(self.run_id), f"attempt-{self._note(self._attempt_path()) or '1'}")

    def _filtered_owner(self) -> str:
        return join_path(self.layout.root, "_runs", "filtered-for")

    def _marker(self, step: str) -> str:
        return join_path(self._state(), f"{step}.done")

    def is_done(self, step: str) -> bool:
        """Whether the current attempt has finished a step and its output is still there."""
        done = fs.exists(self.spark, self._marker(step))
        return done and (step != "filter" or self._note(self._filtered_owner()) == self._state())

    def _finish(self, step: str) -> None:
        fs.write_text(self.spark, self._marker(step), dt.datetime.now(dt.timezone.utc).isoformat())

    def _begin(self) -> None:
        """Start a new attempt if the current one is finished."""
        if all(fs.exists(self.spark, self._marker(step)) for step in self.steps()):
            attempt = int(self._note(self._attempt_path()) or "1") + 1
            fs.write_text(self.spark, self._attempt_path(), str(attempt))

    def steps(self) -> list[str]:
        """Step names of this run in order; a range has one load step per model and day."""
        loads = [f"load_{model}" if len(self.days) == 1 else f"load_{model}_{day.isoformat()}"
                 for model in ("top_ctr", "top_product") for day in self.days]
        return ["filter", "rank_top_ctr", "rank_top_product", *loads]

    def run(self, until: str | None = None) -> None:
        """Run every unfinished step in order, all of them if none is left; stop after step ``until`` if given."""
        self._begin()
        steps = self.steps()
        for i, step in enumerate(steps):
            if not self.is_done(step):
                together = self._loaded_together(steps[i:], until)
                self._run_step(step, len(together))
                for done in together:
                    self._finish(done)
            if step == until:
                return

    def _loaded_together(self, steps: list[str], until: str | None) -> list[str]:
        """The first of ``steps`` with the unfinished loads of the next days that go with it."""
        together = steps[:1]
        for step in steps[1:self.days_per_load]:
            same_model = step.startswith("load_") and step.split("_")[:3] == steps[0].split("_")[:3]
            if together[-1] == until or not same_model or self.is_done(step):
                break
            together.append(step)
        return together

    # --- steps --------------------------------------------------------------------------

    def _run_step(self, step: str, n_days: int) -> None:
        if step == "filter":
            self.write_filtered_logs()
        elif step == "rank_top_ctr":
            self.rank_and_snapshot(TOP_CTR)
        elif step == "rank_top_product":
            self.rank_and_snapshot(TOP_PRODUCT)
        else:
            model = TOP_CTR if step.startswith("load_top_ctr") else TOP_PRODUCT
            first = self.start if len(self.days) == 1 else as_date(step.rpartition("_")[2])
            days = days_between(first, first + dt.timedelta(days=n_days - 1))
            self.load(model, days, join_path(self._state(), f"load_{model}_{days[0]}_{days[-1]}.stage"))

    def write_filtered_logs(self) -> None:
        """Replace the filtered ad and view logs with the requested days' rows."""
        fs.write_text(self.spark, self._filtered_owner())
        for name, log in (("ads_views", self.ads_views), ("product_views", self.product_views)):
            rows = filter_log(log, self.advertiser_ids, self.start, self.end)
            path = join_path(self.layout.filtered, name)
            if self.layout.filtered_format == "csv":
                write_text_csv(rows, path)
            else:
                rows.write.mode("overwrite").parquet(path)
        fs.write_text(self.spark, self._filtered_owner(), self._state())

    def filtered_log(self, name: str) -> DataFrame:
        """A filtered log read back, columns by name, ``date`` as DATE."""
        columns = ADS_VIEWS_COLUMNS if name == "ads_views" else PRODUCT_VIEWS_COLUMNS
        path = join_path(self.layout.filtered, name)
        if self.layout.filtered_format == "csv":
            log = read_text_csv(self.spark, path, columns)
        else:
            log = self.spark.read.parquet(path).select(*columns)
        return log.withColumn("date", F.col("date").cast("date"))

    def filtered_rows(self, name: str) -> DataFrame:
        """A filtered log read back with every column it was written with."""
        path = join_path(self.layout.filtered, name)
        if self.layout.filtered_format == "csv":
            return self.spark.read.options(**READ_OPTIONS).csv(path)
        return self.spark.read.parquet(path)

    def ranking(self, model: str) -> DataFrame:
        """The model's rows for the requested days, from the filtered logs."""
        if model == TOP_CTR:
            return top_ctr(self.filtered_log("ads_views"), self.advertiser_ids, self.start, self.end, self.k)
        return top_product(self.filtered_log("product_views"), self.k)

    def rank_and_snapshot(self, model: str) -> None:
        """Rank one model and replace its snapshots of the requested days."""
        snapshots.write_snapshots(self.ranking(model), self.layout.snapshots, model, self.days)

    def load(self, model: str, days: list[dt.date], stage: str) -> None:
        """Upsert the snapshots of ``days`` into the model's stored table."""
        incoming = snapshots.read_snapshots(self.spark, self.layout.snapshots, model, days)
        results.upsert(self.spark, incoming, self.layout.table(model), model, stage)

    # --- outputs ------------------------------------------------------------------------

    def stored(self, model: str) -> DataFrame:
        return results.read_table(self.spark, self.layout.table(model), model)


def tagged_tables(top_ctr_rows: DataFrame, top_product_rows: DataFrame) -> DataFrame:
    """Both models' rows in one frame: model tag, key, and each model's values (the other's null)."""
    ctr_part = top_ctr_rows.select(
        F.lit(TOP_CTR).alias("model"), "date", "advertiser_id", "product_id", "click", "impression", "ctr",
        F.lit(None).cast("int").alias("views"))
    product_part = top_product_rows.select(
        F.lit(TOP_PRODUCT).alias("model"), "date", "advertiser_id", "product_id",
        F.lit(None).cast("int").alias("click"), F.lit(None).cast("int").alias("impression"),
        F.lit(None).cast("double").alias("ctr"), "views")
    return ctr_part.unionByName(product_part)
