"""Sketch-based estimates stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.filtering import filter_log
from adpulse.plans import history_queries as hq
from adpulse.plans import log_queries as lq
from adpulse.plans.defaults import LOG_END, LOG_START
from adpulse.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_total_advertisers_estimate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    estimate = hq.approx_total_advertisers(spark, data_dir).first()[0]
    exact = hq.total_advertisers(spark, data_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_products_estimate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    ids = tables.advertiser_ids(spark, data_dir)
    ads = filter_log(tables.ads_views(spark, data_dir), ids, LOG_START, LOG_END)
    views = filter_log(tables.product_views(spark, data_dir), ids, LOG_START, LOG_END)
    keys = ["date", "advertiser_id"]
    exact = ads.select(*keys, "product_id").unionByName(views.select(*keys, "product_id")).groupBy(*keys).agg(
        F.count_distinct("product_id").alias("exact"))
    estimate = lq.approx_daily_active_products(spark, data_dir)
    joined = exact.join(estimate, keys, "full_outer")
    bad = joined.where(F.col("exact").isNull() | F.col("products_estimate").isNull()
                       | (F.abs(F.col("products_estimate") - F.col("exact")) > 0.05 * F.col("exact")))
    assert joined.count() > 0
    assert bad.count() == 0
