"""Days are restated only when rows that landed later change their ranking."""

from __future__ import annotations

import datetime as dt

from adpulse.plans.job_queries import restate_days_with_late_rows
from adpulse.schemas import TOP_CTR, TOP_PRODUCT

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 3, 4)]


def test_only_changed_days_are_restated(spark, tmp_path):
    on_time = [("A", "p1", str(day), day) for day in DAYS]
    late = [("A", "p2", str(DAYS[0]), DAYS[1]), ("A", "p1", str(DAYS[1]), DAYS[3]), ("X", "p1", str(DAYS[2]), DAYS[3])]
    clicks = [(a, p, kind, day, landed) for a, p, day, landed in on_time for kind in ("click", "impression")]
    clicks += [("A", "p1", "hover", str(DAYS[0]), DAYS[2]), ("A", "p1", "impression", str(DAYS[3]), DAYS[3] + dt.timedelta(2))]
    views = "advertiser_id string, product_id string, date string, landed date"
    spark.createDataFrame(on_time + late, views).write.parquet(str(tmp_path / "product_views_landed.parquet"))
    spark.createDataFrame(clicks, views.replace("date string", "type string, date string")).write.parquet(
        str(tmp_path / "ads_views_landed.parquet"))
    spark.createDataFrame([("A",)], "advertiser_id string").write.parquet(str(tmp_path / "advertiser_ids.parquet"))
    rows = {tuple(row) for row in restate_days_with_late_rows(spark, str(tmp_path)).collect()}
    assert rows == {(TOP_PRODUCT, DAYS[0], 1, 0, 0, 2), (TOP_PRODUCT, DAYS[1], 0, 1, 0, 1), (TOP_CTR, DAYS[3], 0, 1, 0, 1)}
