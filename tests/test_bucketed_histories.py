"""Histories stored in buckets join without a shuffle and give the same reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import stats
from adpulse.plans.evaluation_queries import CONFIRMED_RECOMMENDATIONS_SQL, confirmed_recommendations
from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.sources.bucketed import BucketedHistories
from adpulse.sources.tables import stored_results
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_join_needs_no_shuffle(spark, small_dir, tmp_path):
    stored = [stored_results(spark, small_dir, model) for model in (TOP_CTR, TOP_PRODUCT)]
    kept = BucketedHistories(spark, "joined", str(tmp_path), buckets=4)
    for model, rows in zip((TOP_CTR, TOP_PRODUCT), stored):
        kept.load(model, rows)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        overlap = stats.model_overlap(kept.read(TOP_CTR), kept.read(TOP_PRODUCT))
        plan = overlap._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same_rows(spark_rows(overlap), spark_rows(stats.model_overlap(*stored)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_load_replaces_only_its_months(spark, tmp_path):
    def rows(*found):
        return spark.createDataFrame(found, "date string, advertiser_id string, product_id string, views int")

    root = str(tmp_path / "it's here")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        kept = BucketedHistories(spark, "monthly", root, buckets=2)
        kept.load(TOP_PRODUCT, rows(("2024-04-30", "a", "p", 1), ("2024-05-01", "a", "p", 2), ("2024-05-02", "a", "q", 3)))
        kept.load(TOP_PRODUCT, rows(("2024-05-01", "a", "p", 5)))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    expected = [("2024-04-30", 1), ("2024-05-01", 5)]
    again = BucketedHistories(spark, "found_again", root, buckets=2)  # as in a session with an empty catalog
    for histories in (kept, again):
        assert spark_rows(histories.read(TOP_PRODUCT).select(F.col("date").cast("string"), "views")) == expected
        assert histories.read(TOP_CTR).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confirmed_recommendations_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(confirmed_recommendations(spark, data_dir)), duck_rows(CONFIRMED_RECOMMENDATIONS_SQL, data_dir))
