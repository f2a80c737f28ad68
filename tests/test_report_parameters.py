"""Reports answer for the advertiser, day, range and model that the caller names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.plans import history_queries as hq
from adpulse.plans import log_queries as lq
from adpulse.schemas import TOP_PRODUCT
from adpulse.sources import tables
from tests.helpers import spark_rows


def test_another_advertiser_day_and_model(spark, small_dir):
    stored = tables.stored_results(spark, small_dir, TOP_PRODUCT)
    wanted = stored.where("product_id <> '-'").orderBy("date", "advertiser_id").first()
    row, = hq.recommendations_route(spark, small_dir, wanted.advertiser_id, wanted.date, (TOP_PRODUCT,)).collect()
    assert (row.advertiser_id, row.date, row.model) == (wanted.advertiser_id, wanted.date, TOP_PRODUCT)
    assert wanted.product_id in row.recommendations
    history = hq.history_route(spark, small_dir, wanted.advertiser_id, wanted.date).first().history
    assert wanted.product_id in {item.product_id for item in history.TOP_PRODUCT}


def test_a_shorter_range_gives_those_days(spark, small_dir):
    start, end = dt.date(2024, 5, 7), dt.date(2024, 5, 9)
    for report in (lq.top_ctr_range, lq.top_product_range, lq.ctr_by_product):
        whole = report(spark, small_dir).where(F.col("date").between(F.lit(start), F.lit(end)))
        assert spark_rows(report(spark, small_dir, start=start, end=end)) == spark_rows(whole)
    assert lq.coverage_by_day(spark, small_dir, start, end).count() == 3
