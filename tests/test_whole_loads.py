"""Readers see a load whole or not at all, and a repair once done changes nothing more."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from adpulse.operators.repair import repair_table
from adpulse.schemas import TOP_PRODUCT
from adpulse.sources import fs, results
from tests.conftest import data_root

DAYS = [dt.date(2024, 5, day) for day in (1, 2, 3)]


def rows(spark, product: str, days: list[dt.date], views: int = 1):
    return spark.createDataFrame([(day, "A", product, views) for day in days], results.schema_of(TOP_PRODUCT))


def stored(spark, table: str) -> set:
    return {(row.date, row.product_id, row.views) for row in results.read_table(spark, table, TOP_PRODUCT).collect()}


def test_a_load_stopped_between_two_days_reads_whole(spark, tmp_path):
    table, stage = str(tmp_path / "table"), str(tmp_path / "stage")
    results.create_table(spark, table, TOP_PRODUCT, rows(spark, "p0", DAYS))
    before = {(day, "p0", 1) for day in DAYS}
    marker = os.path.join(stage, results.STAGE_DONE)
    results.stage_upsert(spark, rows(spark, "p1", DAYS[:2]), table, TOP_PRODUCT, stage)
    after = before | {(day, "p1", 1) for day in DAYS[:2]}
    assert stored(spark, table) == after  # complete, but nothing applied yet
    results.read_table(spark, stage, TOP_PRODUCT).filter("date = '2024-05-01'").drop("date").write.mode("overwrite").parquet(f"{table}/date=2024-05-01")
    assert stored(spark, table) == after  # stopped after the first day
    fs.write_text(spark, f"{table}.pending", str(tmp_path / "other"))  # a load that is still being staged
    results.read_table(spark, stage, TOP_PRODUCT).write.parquet(str(tmp_path / "other"))
    assert stored(spark, table) == before | {(DAYS[0], "p1", 1)}
    fs.write_text(spark, f"{table}.pending", stage)
    assert fs.exists(spark, marker)
    results.apply_pending(spark, table, TOP_PRODUCT)
    assert stored(spark, table) == after


def test_replacing_days_can_empty_them(spark, tmp_path):
    table = str(tmp_path / "table")
    results.create_table(spark, table, TOP_PRODUCT, rows(spark, "p0", DAYS))
    results.replace_days(spark, rows(spark, "p1", DAYS[:1]), table, TOP_PRODUCT, DAYS[:2])
    assert stored(spark, table) == {(DAYS[0], "p1", 1), (DAYS[2], "p0", 1)}
    results.replace_days(spark, rows(spark, "p1", []), table, TOP_PRODUCT, DAYS)
    assert stored(spark, table) == set()


def test_a_second_repair_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    leftovers = [(DAYS[0], "A", "old", 9), (DAYS[0], "A", "p1", 2), (DAYS[0], "B", "b", 1), (DAYS[0], "B", "-", 0), (DAYS[2], "A", "-", 0)]
    leftovers += [(DAYS[1], "A", f"p{k:02}", None if k == 3 else k // 2) for k in range(23)]
    results.create_table(spark, table, TOP_PRODUCT, spark.createDataFrame(leftovers, results.schema_of(TOP_PRODUCT)))
    ids = spark.createDataFrame([("A",), ("A",), (None,)], "advertiser_id string")
    fresh = spark.createDataFrame([(DAYS[0], "A", "p1", 2), (DAYS[0], "A", "p2", 1)], results.schema_of(TOP_PRODUCT))
    expected = ({(DAYS[0], "p1", 2), (DAYS[0], "p2", 1), (DAYS[0], "b", 1), (DAYS[2], "-", 0)}
                | {(DAYS[1], f"p{k:02}", k // 2) for k in range(2, 23) if k != 3})
    removed = []
    for run in ("first", "second"):
        repair_table(spark, table, TOP_PRODUCT, fresh, ids, DAYS[0], DAYS[0], str(tmp_path / run))
        assert stored(spark, table) == expected
        removed.append({(row.product_id, row.reason) for row in spark.read.parquet(str(tmp_path / run)).collect()})
    assert removed == [{("old", "recomputed"), ("-", "placeholder beside products"), ("p00", "beyond the cut"),
                        ("p01", "beyond the cut"), ("p03", "beyond the cut")}, set()]


def test_a_repair_computes_new_rankings_at_most_twice(spark, tmp_path):
    table = str(tmp_path / "table")
    results.create_table(spark, table, TOP_PRODUCT, rows(spark, "p0", DAYS))
    computed = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            computed.add(len(part))
            yield part

    fresh = rows(spark, "p1", DAYS).mapInPandas(count, results.schema_of(TOP_PRODUCT))
    repair_table(spark, table, TOP_PRODUCT, fresh, spark.createDataFrame([("A",)], "advertiser_id string"),
                 DAYS[0], DAYS[2], str(tmp_path / "removed"))
    assert stored(spark, table) == {(day, "p1", 1) for day in DAYS}
    assert computed.value <= 2 * len(DAYS)  # once for the bounds of the stored files, once for their rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_history_and_rows_set_aside_hold_every_row(spark, folder):
    from adpulse.operators import event_history
    from adpulse.plans.job_queries import DATE_FORMATS
    from adpulse.sources.tables import read_table

    data_dir = os.path.join(data_root(), folder)
    logs = {name: read_table(spark, data_dir, name) for name in ("ads_views", "product_views_landed")}
    events = event_history.all_events({name: (log, DATE_FORMATS) for name, log in logs.items()})
    counted = event_history.daily_counts(events).selectExpr("sum(click + impression + views)").first()[0]
    assert counted + event_history.set_aside(events).count() == sum(log.count() for log in logs.values())
