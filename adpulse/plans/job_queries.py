"""Jobs that write: the daily run, backfill, loads, snapshots and round trips.

Each function runs its job against a data folder and returns what the job
left behind, read back from storage. Outputs go to a new folder under the
session's shared folder (``spark.checkpoint.dir``); the stored tables start
as a copy of the folder's ``topctr_results`` and ``topproduct_results``, so
the data folder itself is never written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import event_history, quality
from adpulse.operators.evaluation import ranking_differences
from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.operators.repair import repair_table
from adpulse.plans.daily_job import STEPS, DailyJob, Layout, tagged_tables
from adpulse.plans.defaults import (
    LOG_END,
    LOG_START,
    RUN_DATE,
    STORED_LOG_END,
    STORED_LOG_START,
    UPSERT_DAYS,
    UPSERT_REPEAT_DAY,
)
from adpulse.plans.log_queries import FILTER_ADS_VIEWS_SQL, FILTER_PRODUCT_VIEWS_SQL, top_ctr_sql, top_product_sql
from adpulse.schemas import PRODUCT_VIEWS_COLUMNS, TOP_CTR, TOP_PRODUCT
from adpulse.session import join_path, new_work_dir
from adpulse.sources import results, snapshots, tables
from adpulse.sources.csv_logs import read_text_csv, write_text_csv


# --- SQL (DuckDB) of what the jobs leave behind -----------------------------------------------------

_CTR_VALUES = "click, impression, ctr"


def _upserted_sql(table: str, ranking_ctes: str, values: str) -> str:
    """SQL: ``table`` after upserting the ``top`` rows of ``ranking_ctes`` by key."""
    return (f"(WITH {ranking_ctes} SELECT date, advertiser_id, product_id, {values} FROM {table} t "
            "WHERE NOT EXISTS (SELECT 1 FROM top n WHERE n.date = t.date AND n.advertiser_id = t.advertiser_id "
            f"AND n.product_id = t.product_id) UNION ALL SELECT date, advertiser_id, product_id, {values} FROM top)")


def _tagged_sql(ctr_rows: str, product_rows: str) -> str:
    return (f"SELECT 'TOP_CTR' AS model, date, advertiser_id, product_id, click, impression, ctr, "
            f"CAST(NULL AS INTEGER) AS views FROM {ctr_rows} UNION ALL "
            "SELECT 'TOP_PRODUCT', date, advertiser_id, product_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), "
            f"CAST(NULL AS DOUBLE), views FROM {product_rows}")


def _upserted_both_sql(start: str, end: str) -> str:
    return _tagged_sql(_upserted_sql("topctr_results", top_ctr_sql(start, end), _CTR_VALUES),
                       _upserted_sql("topproduct_results", top_product_sql(start, end), "views"))


_RUN = RUN_DATE.isoformat()
DAILY_RUN_SQL = _upserted_both_sql(_RUN, _RUN)
RESUME_AFTER_STOP_SQL = DAILY_RUN_SQL
BACKFILL_RANGE_SQL = _upserted_both_sql(LOG_START.isoformat(), LOG_END.isoformat())
FILTER_LOGS_JOB_SQL = (
    f"SELECT 'ads_views' AS log, * FROM ({FILTER_ADS_VIEWS_SQL}) UNION ALL "
    f"SELECT 'product_views', advertiser_id, product_id, CAST(NULL AS VARCHAR), date FROM ({FILTER_PRODUCT_VIEWS_SQL})")
TOP_CTR_JOB_SQL = f"WITH {top_ctr_sql(_RUN, _RUN)} SELECT * FROM top"
TOP_PRODUCT_JOB_SQL = f"WITH {top_product_sql(_RUN, _RUN)} SELECT * FROM top"
LOAD_TOP_CTR_JOB_SQL = f"SELECT * FROM {_upserted_sql('topctr_results', top_ctr_sql(_RUN, _RUN), _CTR_VALUES)}"
LOAD_TOP_PRODUCT_JOB_SQL = f"SELECT * FROM {_upserted_sql('topproduct_results', top_product_sql(_RUN, _RUN), 'views')}"
_UPSERT_FIRST, _UPSERT_LAST = min(UPSERT_DAYS).isoformat(), max(UPSERT_DAYS).isoformat()
UPSERT_TOP_CTR_SQL = (
    f"SELECT * FROM {_upserted_sql('topctr_results', top_ctr_sql(_UPSERT_FIRST, _UPSERT_LAST), _CTR_VALUES)}")
UPSERT_TOP_PRODUCT_SQL = (
    f"SELECT * FROM {_upserted_sql('topproduct_results', top_product_sql(_UPSERT_FIRST, _UPSERT_LAST), 'views')}")
SNAPSHOT_ROUNDTRIP_SQL = _tagged_sql(f"(WITH {top_ctr_sql(_RUN, _RUN)} SELECT * FROM top)",
                                     f"(WITH {top_product_sql(_RUN, _RUN)} SELECT * FROM top)")
FILTERED_LOG_ROUNDTRIP_SQL = FILTER_PRODUCT_VIEWS_SQL
QUARANTINE_BAD_ROWS_SQL = (
    "WITH a AS (SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, list_filter(["
    "CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'), FALSE) "
    "OR try_cast(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date' END, "
    "CASE WHEN advertiser_id IS NULL THEN 'null_advertiser' END, "
    "CASE WHEN product_id IS NULL THEN 'null_product' END, "
    "CASE WHEN type IS NULL OR type NOT IN ('click', 'impression') THEN 'other_type' END], lambda x: x IS NOT NULL) "
    "AS reasons FROM ads_views UNION ALL "
    "SELECT 'product_views', advertiser_id, product_id, CAST(NULL AS VARCHAR), date, list_filter(["
    "CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'), FALSE) "
    "OR try_cast(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date' END, "
    "CASE WHEN advertiser_id IS NULL THEN 'null_advertiser' END, "
    "CASE WHEN product_id IS NULL THEN 'null_product' END], lambda x: x IS NOT NULL) FROM product_views) "
    "SELECT * FROM a WHERE len(reasons) > 0")


def _layout(spark: SparkSession, data_dir: str, name: str, models=(TOP_CTR, TOP_PRODUCT)) -> Layout:
    """A fresh job folder whose stored tables of ``models`` start as copies of the data folder's."""
    root = new_work_dir(spark, name)
    layout = Layout(root, join_path(root, "topctr_results"), join_path(root, "topproduct_results"))
    for model in models:
        results.create_table(spark, layout.table(model), model, tables.stored_results(spark, data_dir, model))
    return layout


def _job(spark: SparkSession, data_dir: str, layout: Layout, start: dt.date, end: dt.date | None = None,
         **options) -> DailyJob:
    return DailyJob(spark, tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir),
                    tables.advertiser_ids(spark, data_dir), layout, start, end, **options)


def _tables_of(job: DailyJob) -> DataFrame:
    return tagged_tables(job.stored(TOP_CTR), job.stored(TOP_PRODUCT))


# --- The daily job and its steps ------------------------------------------------------------------

def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the run date; both stored tables afterwards, tagged by model."""
    job = _job(spark, data_dir, _layout(spark, data_dir, "daily-run"), RUN_DATE)
    job.run()
    return _tables_of(job)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job stopped after each of its steps in turn and restarted, then rerun in full.

    The tables afterwards equal one clean run's: every step replaces or
    upserts, so neither a restart nor the extra rerun changes a row.
    """
    layout = _layout(spark, data_dir, "resume-after-stop")
    for step in STEPS:
        _job(spark, data_dir, layout, RUN_DATE).run(until=step)
    _job(spark, data_dir, layout, RUN_DATE).run()
    rerun = _job(spark, data_dir, layout, RUN_DATE, run_id="full-rerun")
    rerun.run()
    return _tables_of(rerun)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up run of every log day, loaded in date order; both stored tables afterwards."""
    job = _job(spark, data_dir, _layout(spark, data_dir, "backfill"), LOG_START, LOG_END, days_per_load=7)
    job.run()
    return _tables_of(job)


def filter_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run date's filtered logs; their rows read back, tagged by log."""
    job = _job(spark, data_dir, _layout(spark, data_dir, "filter-logs", models=()), RUN_DATE)
    job.write_filtered_logs()
    ads = job.filtered_log("ads_views").select(F.lit("ads_views").alias("log"), "*")
    views = job.filtered_log("product_views").select(
        F.lit("product_views").alias("log"), "advertiser_id", "product_id",
        F.lit(None).cast("string").alias("type"), "date")
    return ads.unionByName(views)


def _rank_job(spark: SparkSession, data_dir: str, model: str, name: str) -> DataFrame:
    job = _job(spark, data_dir, _layout(spark, data_dir, name, models=()), RUN_DATE)
    job.write_filtered_logs()
    job.rank_and_snapshot(model)
    return snapshots.read_snapshots(spark, job.layout.snapshots, model, [RUN_DATE])


def top_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank TOP_CTR for the run date and write its snapshot; the snapshot read back."""
    return _rank_job(spark, data_dir, TOP_CTR, "top-ctr-job")


def top_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank TOP_PRODUCT for the run date and write its snapshot; the snapshot read back."""
    return _rank_job(spark, data_dir, TOP_PRODUCT, "top-product-job")


def _load_job(spark: SparkSession, data_dir: str, model: str, name: str) -> DataFrame:
    job = _job(spark, data_dir, _layout(spark, data_dir, name, models=(model,)), RUN_DATE)
    job.write_filtered_logs()
    job.rank_and_snapshot(model)
    job.load(model, [RUN_DATE], join_path(job.layout.state(job.run_id), f"load_{model}.stage"))
    return job.stored(model)


def load_top_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run date's TOP_CTR snapshot into the stored table; the table afterwards."""
    return _load_job(spark, data_dir, TOP_CTR, "load-top-ctr")


def load_top_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run date's TOP_PRODUCT snapshot into the stored table; the table afterwards."""
    return _load_job(spark, data_dir, TOP_PRODUCT, "load-top-product")


# --- Upserts, snapshots and round trips -------------------------------------------------------------

def _upsert_days(spark: SparkSession, data_dir: str, model: str, name: str) -> DataFrame:
    layout = _layout(spark, data_dir, name, models=(model,))
    ids = tables.advertiser_ids(spark, data_dir)
    first, last = min(UPSERT_DAYS), max(UPSERT_DAYS)
    if model == TOP_CTR:
        ranked = top_ctr(filter_log(tables.ads_views(spark, data_dir), ids, first, last), ids, first, last)
    else:
        ranked = top_product(filter_log(tables.product_views(spark, data_dir), ids, first, last))
    # The three days are ranked in one pass and written once; each load reads its day back.
    ranked_path = join_path(layout.root, "ranked")
    results.create_table(spark, ranked_path, model, ranked)
    for i, day in enumerate([*UPSERT_DAYS, UPSERT_REPEAT_DAY]):
        incoming = results.read_table(spark, ranked_path, model).where(F.col("date") == F.lit(day))
        results.upsert(spark, incoming, layout.table(model), model, join_path(layout.root, f"stage-{i}"))
    return results.read_table(spark, layout.table(model), model)


def upsert_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored TOP_CTR after loading three days, one load each, and the middle day again."""
    return _upsert_days(spark, data_dir, TOP_CTR, "upsert-top-ctr")


def upsert_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored TOP_PRODUCT after loading three days, one load each, and the middle day again."""
    return _upsert_days(spark, data_dir, TOP_PRODUCT, "upsert-top-product")


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of both models for every log day, the run date's read back, tagged by model."""
    root = join_path(new_work_dir(spark, "snapshot-roundtrip"), "snapshots")
    ids = tables.advertiser_ids(spark, data_dir)
    days = [LOG_START + dt.timedelta(days=i) for i in range((LOG_END - LOG_START).days + 1)]
    ctr_rows = top_ctr(filter_log(tables.ads_views(spark, data_dir), ids, LOG_START, LOG_END), ids, LOG_START, LOG_END)
    product_rows = top_product(filter_log(tables.product_views(spark, data_dir), ids, LOG_START, LOG_END))
    for model, rows in ((TOP_CTR, ctr_rows), (TOP_PRODUCT, product_rows)):
        snapshots.write_snapshots(rows, root, model, days)
    return tagged_tables(snapshots.read_snapshots(spark, root, TOP_CTR, [RUN_DATE]),
                         snapshots.read_snapshots(spark, root, TOP_PRODUCT, [RUN_DATE]))


def filtered_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run date's filtered view log written twice to one folder and read back by header."""
    folder = join_path(new_work_dir(spark, "filtered-roundtrip"), "product_views")
    views = filter_log(tables.product_views(spark, data_dir), tables.advertiser_ids(spark, data_dir), RUN_DATE)
    write_text_csv(views, folder)
    write_text_csv(views, folder)
    back = read_text_csv(spark, folder, PRODUCT_VIEWS_COLUMNS)
    return back.withColumn("date", F.col("date").cast("date"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the problem rows of both logs aside with their reasons; the set-aside rows read back."""
    folder = join_path(new_work_dir(spark, "quarantine"), "rows")
    rows = quality.quarantine(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("log").parquet(folder)
    back = spark.read.parquet(folder)
    return back.select("log", "advertiser_id", "product_id", "type", "date", "reasons")


# --- Restating days that changed after they were first ranked -------------------------------------------

def restate_days_with_late_rows(spark: SparkSession, data_dir: str, start: dt.date = LOG_START,
                                end: dt.date = LOG_END) -> DataFrame:
    """Restate the days whose ranking changed because rows landed after the day was first ranked.

    A day is first ranked from the rows that landed by its end. Only days with
    later rows are ranked again, from all their rows, and only those whose
    ranking differs are written to the restated tables. One row per model and
    restated day: how many keys are new, changed or gone, and the day's rows now.
    """
    ids = tables.advertiser_ids(spark, data_dir)
    root = new_work_dir(spark, "restate-late-days")
    reports = []
    for model, name in ((TOP_CTR, "ads_views_landed"), (TOP_PRODUCT, "product_views_landed")):
        log = filter_log(tables.read_table(spark, data_dir, name), ids, start, end)
        late_days = [row[0] for row in log.where(F.col("landed") > F.col("date")).select("date").distinct().collect()]
        rows = log.where(F.col("date").isin(late_days))
        first, fresh = (
            top_product(part) if model == TOP_PRODUCT
            else top_ctr(part, ids, start, end).where(F.col("date").isin(late_days))
            for part in (rows.where(F.col("landed") <= F.col("date")), rows))
        fresh_path = join_path(root, f"fresh-{model}")
        results.create_table(spark, fresh_path, model, fresh)
        fresh = results.read_table(spark, fresh_path, model)
        differences = ranking_differences(first, fresh, model)
        status = F.col("status")
        changes_path = join_path(root, f"changes-{model}")
        differences.groupBy("model", "date").agg(
            F.count_if(status == "missing").alias("new_keys"), F.count_if(status == "changed").alias("changed_keys"),
            F.count_if(status == "leftover").alias("gone_keys")).write.parquet(changes_path)
        changes = spark.read.parquet(changes_path)
        restated_path = join_path(root, f"restated-{model}")
        results.create_table(spark, restated_path, model, fresh.join(changes.select("date"), "date", "left_semi"))
        now = results.read_table(spark, restated_path, model).groupBy("date").agg(F.count(F.lit(1)).alias("stored_rows"))
        reports.append(changes.join(now, "date", "left").select(
            "model", "date", "new_keys", "changed_keys", "gone_keys", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows")))
    return reports[0].unionByName(reports[1])


# --- Event history and repair ---------------------------------------------------------------------

DATE_FORMATS = ("YYYY-MM-DD", "YYYY-MM-DD hh:mm:ss", "DD/MM/YYYY")
_LOGS = ("ads_views", "product_views", "ads_views_landed", "product_views_landed")
_EVENT_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN CAST(TRY_CAST(date AS TIMESTAMP) AS DATE) WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE) END")
BUILD_EVENT_HISTORY_SQL = (
    "SELECT day, advertiser_id, product_id, count(*) FILTER (event = 'click'), count(*) FILTER (event = 'impression'), "
    "count(*) FILTER (event = 'views') FROM ("
    + " UNION ALL ".join(f"SELECT {_EVENT_DAY} AS day, advertiser_id, product_id, "
                         f"{'type' if log.startswith('ads') else chr(39) + 'views' + chr(39)} AS event FROM {log}" for log in _LOGS)
    + ") WHERE day IS NOT NULL AND event IN ('click', 'impression', 'views') GROUP BY ALL")


def build_event_history(spark: SparkSession, data_dir: str, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Write the daily counts of both collectors' logs by day, and the rows set aside; return the counts as stored."""
    root = new_work_dir(spark, "event-history")
    events = event_history.all_events({name: (tables.read_table(spark, data_dir, name), formats) for name in _LOGS})
    event_history.set_aside(events).write.parquet(join_path(root, "set_aside"))
    counts = event_history.daily_counts(events)
    history = join_path(root, "history")
    counts.repartitionByRange("date", "advertiser_id").write.partitionBy("date").parquet(history)
    return spark.read.schema(counts.schema).parquet(history).select(counts.columns)


def _repaired_sql(table: str, ranking_ctes: str, score: str, values: str) -> str:
    """SQL: ``table`` with the ``top`` rows of ``ranking_ctes`` for active advertisers' days and all others trimmed."""
    covered = (f"date BETWEEN DATE '{STORED_LOG_START}' AND DATE '{STORED_LOG_END}' "
               "AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)")
    return (f"(WITH {ranking_ctes}, others AS (SELECT * FROM {table} WHERE NOT ({covered})), "
            "real AS (SELECT * FROM others o WHERE product_id <> '-' OR NOT EXISTS (SELECT 1 FROM others p WHERE p.date = o.date "
            "AND p.advertiser_id = o.advertiser_id AND p.product_id <> '-')) "
            f"SELECT date, advertiser_id, product_id, {values} FROM real QUALIFY row_number() OVER (PARTITION BY date, "
            f"advertiser_id ORDER BY {score} DESC NULLS LAST, product_id) <= 20 "
            f"UNION ALL SELECT date, advertiser_id, product_id, {values} FROM top)")


_COVERED = STORED_LOG_START.isoformat(), STORED_LOG_END.isoformat()
REPAIR_STORED_RANKINGS_SQL = _tagged_sql(_repaired_sql("topctr_results", top_ctr_sql(*_COVERED), "ctr", _CTR_VALUES),
                                         _repaired_sql("topproduct_results", top_product_sql(*_COVERED), "views", "views"))


def repair_stored_rankings(spark: SparkSession, data_dir: str, start: dt.date = STORED_LOG_START,
                           end: dt.date = STORED_LOG_END) -> DataFrame:
    """Both stored tables after a repair that recomputes ``start`` to ``end`` and trims all other days."""
    layout = _layout(spark, data_dir, "repair")
    ids = tables.advertiser_ids(spark, data_dir)
    fresh = {TOP_CTR: top_ctr(filter_log(tables.ads_views(spark, data_dir), ids, start, end), ids, start, end),
             TOP_PRODUCT: top_product(filter_log(tables.product_views(spark, data_dir), ids, start, end))}
    for model, ranking in fresh.items():
        repair_table(spark, layout.table(model), model, ranking, ids, start, end, join_path(layout.root, "removed", model))
    return tagged_tables(*[results.read_table(spark, layout.table(model), model) for model in fresh])
