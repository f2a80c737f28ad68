"""Reports over long histories split their work by the number of stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.operators import changes
from adpulse.schemas import TOP_PRODUCT
from adpulse.sources import results


def test_streaks_of_a_long_history_are_found_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(changes, "STREAK_ROWS_PER_TASK", 100)
    days = [dt.date(2024, 5, day) for day in (1, 2, 4)]
    history = spark.createDataFrame([(day, "A", f"p{k}", 1) for k in range(400) for day in days], results.schema_of(TOP_PRODUCT))
    streaks = changes.recommendation_streaks(history, TOP_PRODUCT).withColumn("task", F.spark_partition_id()).collect()
    assert {(row.days, row.longest_streak, row.first_date, row.last_date) for row in streaks} == {(3, 2, days[0], days[2])}
    assert len(streaks) == 400
    assert len({row.task for row in streaks}) == 13
