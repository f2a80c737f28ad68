"""Streaming jobs over a data folder's logs, driven until every file present is read.

Each log is read as an append-only stream of its Parquet files; the jobs'
folders live under the session's shared folder. After the stream has caught
up, the tables it maintains are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.daily_job import tagged_tables
from adpulse.plans.defaults import LOG_END, LOG_START
from adpulse.plans.job_queries import BACKFILL_RANGE_SQL
from adpulse.plans.log_queries import (
    CTR_BY_PRODUCT_SQL,
    TOP_CTR_RANGE_SQL,
    TOP_PRODUCT_RANGE_SQL,
    VIEWS_BY_PRODUCT_SQL,
)
from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.session import join_path, new_work_dir
from adpulse.sources import results, tables
from adpulse.streaming.jobs import StreamingRankings, StreamLayout, log_stream

STREAMING_EVENT_COUNTS_SQL = CTR_BY_PRODUCT_SQL
STREAMING_VIEW_COUNTS_SQL = VIEWS_BY_PRODUCT_SQL
STREAMING_TOP_CTR_SQL = TOP_CTR_RANGE_SQL
STREAMING_TOP_PRODUCT_SQL = TOP_PRODUCT_RANGE_SQL
STREAMING_DAILY_RUN_SQL = BACKFILL_RANGE_SQL


def _job(spark: SparkSession, data_dir: str, name: str) -> StreamingRankings:
    layout = StreamLayout(new_work_dir(spark, name))
    return StreamingRankings(spark, tables.advertiser_ids(spark, data_dir), layout, LOG_START, LOG_END)


def streaming_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click and impression counts of the streamed ad log, once it has caught up."""
    job = _job(spark, data_dir, "stream-event-counts")
    job.run_available(log_stream(spark, data_dir, "ads_views"), "ads_views", rank=False)
    return job.counts("ads_views")


def streaming_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running view counts of the streamed view log, once it has caught up."""
    job = _job(spark, data_dir, "stream-view-counts")
    job.run_available(log_stream(spark, data_dir, "product_views"), "product_views", rank=False)
    return job.counts("product_views").where(F.col("product_id").isNotNull())


def streaming_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """TOP_CTR per day kept current as the ad log streams in."""
    job = _job(spark, data_dir, "stream-top-ctr")
    job.run_available(log_stream(spark, data_dir, "ads_views"), "ads_views")
    return job.rankings(TOP_CTR)


def streaming_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """TOP_PRODUCT per day kept current as the view log streams in."""
    job = _job(spark, data_dir, "stream-top-product")
    job.run_available(log_stream(spark, data_dir, "product_views"), "product_views")
    return job.rankings(TOP_PRODUCT)


def streaming_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored tables kept current from both streamed logs; the tables once caught up."""
    root = new_work_dir(spark, "stream-daily-run")
    stored = {}
    for model in (TOP_CTR, TOP_PRODUCT):
        path = join_path(root, "stored", model)
        results.create_table(spark, path, model, tables.stored_results(spark, data_dir, model))
        stored[model] = path
    job = StreamingRankings(spark, tables.advertiser_ids(spark, data_dir), StreamLayout(root), LOG_START, LOG_END,
                            stored=stored)
    job.run_available(log_stream(spark, data_dir, "ads_views"), "ads_views")
    job.run_available(log_stream(spark, data_dir, "product_views"), "product_views")
    return tagged_tables(results.read_table(spark, stored[TOP_CTR], TOP_CTR),
                         results.read_table(spark, stored[TOP_PRODUCT], TOP_PRODUCT))
