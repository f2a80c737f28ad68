"""Interleaved, repeated and interrupted loads leave what clean runs in that order would leave."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from adpulse.operators.ranking import full_rank_within_day, rank_within_day
from adpulse.plans.daily_job import DailyJob, Layout
from adpulse.schemas import TOP_CTR, TOP_PRODUCT
from adpulse.sources import fs, jdbc, results
from adpulse.streaming.jobs import StreamingRankings, StreamLayout

FIRST, SECOND = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
ADS, VIEWS = "advertiser_id string, product_id string, type string, date string", "advertiser_id string, product_id string, date string"


def job(spark, root: str, day: dt.date, product: str = "p1") -> DailyJob:
    ads = spark.createDataFrame([("A", product, kind, str(d)) for d in (FIRST, SECOND) for kind in ("click", "impression")], ADS)
    views = spark.createDataFrame([("A", product, str(d)) for d in (FIRST, SECOND)], VIEWS)
    ids = spark.createDataFrame([("A",)], "advertiser_id string")
    return DailyJob(spark, ads, views, ids, Layout(root, f"{root}/ctr", f"{root}/product"), run_date=day)


def products(run: DailyJob, model: str) -> set:
    return {(row.date, row.product_id) for row in run.stored(model).collect()}


def test_interleaved_days_rank_their_own_log(spark, tmp_path):
    job(spark, str(tmp_path), FIRST).run(until="filter")
    job(spark, str(tmp_path), SECOND).run()
    last = job(spark, str(tmp_path), FIRST)
    last.run()
    for model in (TOP_CTR, TOP_PRODUCT):
        assert products(last, model) == {(FIRST, "p1"), (SECOND, "p1")}


def test_rerun_counts_late_rows(spark, tmp_path):
    job(spark, str(tmp_path), FIRST).run()
    again = job(spark, str(tmp_path), FIRST, "p9")
    again.run()
    assert products(again, TOP_PRODUCT) == {(FIRST, "p1"), (FIRST, "p9")}


def load(spark, product: str, views: int = 1):
    return spark.createDataFrame([(FIRST, "A", product, views)], results.schema_of(TOP_PRODUCT))


def stored(spark, table: str) -> set:
    return {(row.product_id, row.views) for row in results.read_table(spark, table, TOP_PRODUCT).collect()}


@pytest.mark.parametrize("partly", [False, True])
def test_staged_load_is_finished_before_the_next(spark, tmp_path, partly):
    table, first, second = (str(tmp_path / name) for name in ("table", "one", "two"))
    results.create_table(spark, table, TOP_PRODUCT, load(spark, "p0"))
    results.stage_upsert(spark, load(spark, "p1"), table, TOP_PRODUCT, first)  # and stops here
    if partly:
        results.apply_stage(spark, table, TOP_PRODUCT, first)  # or before it noted the end
    results.upsert(spark, load(spark, "p9"), table, TOP_PRODUCT, second)
    results.upsert(spark, load(spark, "p1"), table, TOP_PRODUCT, first)  # the first load starts again
    assert stored(spark, table) == {("p0", 1), ("p1", 1), ("p9", 1)}


def test_interrupted_creation_starts_again(spark, tmp_path):
    table = str(tmp_path / "table")
    fs.write_text(spark, f"{table}.creating", "1")
    (tmp_path / "table").mkdir()
    results.create_table(spark, table, TOP_PRODUCT, load(spark, "p1", 3))
    assert stored(spark, table) == {("p1", 3)}


def test_full_rank_over_many_partitions(spark):
    rows = spark.range(3000).selectExpr("date'2024-05-01' AS date", "string(id % 3) AS advertiser_id", "string(id) AS product_id",
                                        "id % 7 AS click", "id % 50 / 10 AS ctr")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        full = {tuple(row) for row in full_rank_within_day(rows, "ctr").select(*rows.columns, "rank").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert full == {tuple(row) for row in rank_within_day(rows, "ctr", k=None).select(*rows.columns, "rank").collect()}


def test_open_ended_stream_ranks_later_days(spark, tmp_path):
    later = dt.date.today() + dt.timedelta(days=40)
    landing = str(tmp_path / "landing")
    spark.createDataFrame([("A", "p1", str(later)), ("A", "p1", "junk"), ("A", "p0", "2024-04-30")], VIEWS).write.parquet(landing)
    ids = spark.createDataFrame([("A",)], "advertiser_id string")
    stream = StreamingRankings(spark, ids, StreamLayout(str(tmp_path / "job")), FIRST)
    stream.run_available(spark.readStream.schema(VIEWS).parquet(landing), "product_views")
    assert [(row.date, row.product_id) for row in stream.rankings(TOP_PRODUCT).collect()] == [(later, "p1")]


def test_relational_staging_types_and_names():
    assert [f.name for f in T.StructType.fromDDL(jdbc.staging_column_types())] == ["advertiser_id", "product_id"]
    assert ("serving", "top") in jdbc.table_names("serving.top") and (None, "TOP") in jdbc.table_names("top")


def test_backfill_continues_at_the_day_it_stopped(spark, tmp_path, monkeypatch):
    def backfill() -> DailyJob:
        source = job(spark, str(tmp_path), FIRST)
        return DailyJob(spark, source.ads_views, source.product_views, source.advertiser_ids, source.layout,
                        FIRST, FIRST + dt.timedelta(days=11), days_per_load=7)

    loaded = []
    load = DailyJob.load
    monkeypatch.setattr(DailyJob, "load", lambda self, model, days, stage: (loaded.append((model, len(days))),
                                                                            load(self, model, days, stage)))
    backfill().run(until=f"load_top_ctr_{FIRST + dt.timedelta(days=9)}")
    assert loaded == [(TOP_CTR, 7), (TOP_CTR, 3)]
    backfill().run()
    assert loaded[2:] == [(TOP_CTR, 2), (TOP_PRODUCT, 7), (TOP_PRODUCT, 5)]
    assert products(backfill(), TOP_PRODUCT) == {(FIRST, "p1"), (SECOND, "p1")}


@pytest.mark.parametrize("product", ["two\nlines\r", "", " 007 "])
def test_any_id_passes_through_the_job(spark, tmp_path, product):
    run = job(spark, str(tmp_path), FIRST, product)
    run.run()
    assert products(run, TOP_CTR) == products(run, TOP_PRODUCT) == {(FIRST, product)}


def test_replayed_batch_counts_once(spark, tmp_path):
    ids = spark.createDataFrame([("A",)], "advertiser_id string")
    table = str(tmp_path / "stored")
    results.create_table(spark, table, TOP_PRODUCT, load(spark, "p0", 7))
    stream = StreamingRankings(spark, ids, StreamLayout(str(tmp_path / "job")), FIRST, stored={TOP_PRODUCT: table})
    stream._save_first_rows(TOP_PRODUCT)
    handle = stream._batch_handler("product_views", rank=True)
    batches = [spark.createDataFrame([(FIRST, "A", product)], "date date, advertiser_id string, product_id string")
               for product in ("p1", "p1", "p2")]
    for number in (0, 1, 1, 2, 2):
        handle(batches[number], number)
    assert stored(spark, table) == {("p0", 7), ("p1", 2), ("p2", 1)}
