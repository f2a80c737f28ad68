"""Day summaries kept load by load give what a full recount gives."""

from __future__ import annotations

import os
import random

import pytest

from adpulse.operators.changes import change_counts
from adpulse.operators.stats import total_advertisers
from adpulse.plans.stored_statistics import WEEKLY_REACH_SQL, StoredStatistics, weekly_reach
from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.sources.tables import stored_results
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_loads_in_any_order_equal_a_full_recount(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    top_ctr, top_product = (stored_results(spark, data_dir, model) for model in (TOP_CTR, TOP_PRODUCT))
    days = [row[0] for row in top_ctr.select("date").distinct().orderBy("date").collect()]
    random.Random(2).shuffle(days)
    kept = StoredStatistics(spark, str(tmp_path / "kept"))
    kept.refresh(top_ctr.filter("product_id < 'm'"), top_product, days[:9])  # a first, partial load of these days
    for part in (days[20:], days[:9], days[9:20]):
        kept.refresh(top_ctr, top_product, part)
    assert_same_rows(spark_rows(kept.change_counts()), spark_rows(change_counts(top_ctr)))
    longest = kept.reach((max(days) - min(days)).days + 1).orderBy("date", ascending=False).first()
    assert longest.advertisers == total_advertisers(top_ctr, top_product).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_reach_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(weekly_reach(spark, data_dir)), duck_rows(WEEKLY_REACH_SQL, data_dir))
