"""Laws the rankings obey whatever the data, and the shape of their physical plans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.plans import history_queries as hq
from adpulse.plans import log_queries as lq
from adpulse.sources import tables
from tests.helpers import assert_same_rows, spark_rows

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, medium_dir):
    return (tables.ads_views(spark, medium_dir), tables.product_views(spark, medium_dir),
            tables.advertiser_ids(spark, medium_dir))


def test_top_ctr_shape(spark, medium_dir):
    rows = lq.top_ctr_range(spark, medium_dir)
    per_day = rows.groupBy("date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("product_id") == "-").alias("placeholders"))
    assert rows.groupBy("date", "advertiser_id", "product_id").count().where("count > 1").count() == 0
    assert per_day.where((F.col("n") < 1) | (F.col("n") > 20)).count() == 0
    assert per_day.where((F.col("placeholders") > 0) & (F.col("n") > 1)).count() == 0
    active = tables.advertiser_ids(spark, medium_dir).where("advertiser_id IS NOT NULL").distinct().count()
    assert per_day.groupBy("date").count().where(F.col("count") != active).count() == 0


def test_range_run_equals_union_of_single_days(spark, inputs):
    ads, views, ids = inputs
    ranged_ctr = top_ctr(filter_log(ads, ids, DAYS[0], DAYS[-1]), ids, DAYS[0], DAYS[-1])
    ranged_product = top_product(filter_log(views, ids, DAYS[0], DAYS[-1]))
    single_ctr = single_product = None
    for day in DAYS:
        c = top_ctr(filter_log(ads, ids, day), ids, day)
        p = top_product(filter_log(views, ids, day))
        single_ctr = c if single_ctr is None else single_ctr.unionByName(c)
        single_product = p if single_product is None else single_product.unionByName(p)
    assert_same_rows(spark_rows(ranged_ctr), spark_rows(single_ctr))
    assert_same_rows(spark_rows(ranged_product), spark_rows(single_product))


def test_results_ignore_input_order_and_partitioning(spark, inputs):
    ads, views, ids = inputs
    shuffled_ads = ads.repartition(7).orderBy(F.rand(seed=3))
    shuffled_views = views.repartition(5).orderBy(F.rand(seed=5))
    assert_same_rows(spark_rows(top_ctr(filter_log(shuffled_ads, ids, DAYS[0], DAYS[-1]), ids, DAYS[0], DAYS[-1])),
                     spark_rows(top_ctr(filter_log(ads, ids, DAYS[0], DAYS[-1]), ids, DAYS[0], DAYS[-1])))
    assert_same_rows(spark_rows(top_product(filter_log(shuffled_views, ids, DAYS[0], DAYS[-1]))),
                     spark_rows(top_product(filter_log(views, ids, DAYS[0], DAYS[-1]))))


def test_rankings_cut_before_the_shuffle_and_push_the_day_filter(spark, medium_dir):
    for df in (lq.top_ctr_range(spark, medium_dir), lq.top_product_range(spark, medium_dir)):
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
        assert re.search(r"PushedFilters: \[[^\]]*In\(date, \[2024-04-28,2024-04-28 00:00:00", plan)
        assert "LeftSemi" in plan


def test_no_python_runs_per_row(spark, medium_dir):
    queries = [lq.top_ctr_range, lq.top_product_range, lq.log_quality_report, lq.parse_log_dates,
               hq.stats_route, hq.history_route, hq.all_histories, hq.change_counts]
    for query in queries:
        plan = plan_text(query(spark, medium_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_change_detection_shuffles_once(spark, medium_dir):
    plan = plan_text(hq.change_counts(spark, medium_dir))
    assert plan.count("Exchange hashpartitioning") == 1
