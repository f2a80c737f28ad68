"""A stream read in several batches, stopped and restarted, still equals the batch ranking."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.plans.defaults import LOG_END, LOG_START
from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.sources import tables
from adpulse.streaming.jobs import StreamingRankings, StreamLayout, log_stream
from tests.helpers import assert_same_rows, spark_rows


def split_log(data_dir: str, name: str, folder: str, parts: int) -> list[str]:
    """Copy a log into ``parts`` files in arrival order, as a landing folder would receive them."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_restarted_stream_equals_batch(spark, medium_dir, tmp_path):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    ads_files = split_log(medium_dir, "ads_views", str(staging), 6)
    view_files = split_log(medium_dir, "product_views", str(staging), 6)
    ids = tables.advertiser_ids(spark, medium_dir)
    layout = StreamLayout(str(tmp_path / "job"))

    def run_once() -> StreamingRankings:
        job = StreamingRankings(spark, ids, layout, LOG_START, LOG_END)
        job.run_available(log_stream(spark, str(landing), "ads_views", max_files_per_trigger=2), "ads_views")
        job.run_available(log_stream(spark, str(landing), "product_views", max_files_per_trigger=2),
                          "product_views")
        return job

    for path in ads_files[:3] + view_files[:2]:
        shutil.copy(path, landing)
    run_once()
    run_once()  # a restart with nothing new changes nothing
    for path in ads_files[3:] + view_files[2:]:
        shutil.copy(path, landing)
    job = run_once()

    ads = filter_log(tables.ads_views(spark, medium_dir), ids, LOG_START, LOG_END)
    views = filter_log(tables.product_views(spark, medium_dir), ids, LOG_START, LOG_END)
    assert_same_rows(spark_rows(job.rankings(TOP_CTR)), spark_rows(top_ctr(ads, ids, LOG_START, LOG_END)))
    assert_same_rows(spark_rows(job.rankings(TOP_PRODUCT)), spark_rows(top_product(views)))
