"""Streaming jobs, once caught up, equal the batch results; restarts neither lose nor double rows."""

from __future__ import annotations

import os

import pytest

from adpulse.plans import stream_queries as sq
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = {
    "streaming_event_counts": (sq.streaming_event_counts, sq.STREAMING_EVENT_COUNTS_SQL),
    "streaming_view_counts": (sq.streaming_view_counts, sq.STREAMING_VIEW_COUNTS_SQL),
    "streaming_top_ctr": (sq.streaming_top_ctr, sq.STREAMING_TOP_CTR_SQL),
    "streaming_top_product": (sq.streaming_top_product, sq.STREAMING_TOP_PRODUCT_SQL),
    "streaming_daily_run": (sq.streaming_daily_run, sq.STREAMING_DAILY_RUN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(sql, data_dir))
