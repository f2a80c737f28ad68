"""Hand-built cases for the edge semantics of filtering, ranking, reports, upserts and CSV.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adpulse.operators import changes, serving, stats
from adpulse.operators.audits import pending_changes
from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.schemas import ADS_VIEWS, ADVERTISER_IDS, PRODUCT_VIEWS, TOP_CTR, TOP_CTR_RESULT, TOP_PRODUCT, TOP_PRODUCT_RESULT
from adpulse.sources import results, snapshots

DAY = dt.date(2024, 1, 10)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def expand(rows):
    return [row[:-1] for row in rows for _ in range(row[-1])]


@pytest.fixture(scope="module")
def g1(spark):
    ids = spark.createDataFrame([("A",), ("B",), ("C",), ("A",), ("D",), (None,)], ADVERTISER_IDS)
    ads = spark.createDataFrame(expand([
        ("A", "p1", "impression", "2024-01-10", 4),
        ("A", "p1", "click", "2024-01-10", 1),
        ("A", "p2", "impression", "2024-01-10", 1),
        ("A", "p2", "click", "2024-01-10", 2),
        ("A", "p3", "click", "2024-01-10", 3),
        ("A", "p4", "impression", "2024-01-10", 5),
        ("A", "p1", "hover", "2024-01-10", 1),
        ("A", "p1", "click", "2024-01-09", 1),
        ("A", "p1", "click", "2024-01-10 09:30:00", 1),
        ("A", "p1", "click", "junk", 1),
        ("A", None, "click", "2024-01-10", 1),
        ("A", None, "impression", "2024-01-10", 1),
        ("B", "p1", "impression", "2024-01-10 00:00:00", 2),
        ("X", "p1", "click", "2024-01-10", 1),
        ("X", "p1", "impression", "2024-01-10", 1),
        (None, "p1", "click", "2024-01-10", 1),
    ]), ADS_VIEWS)
    views = spark.createDataFrame(expand([
        ("A", "p1", "2024-01-10", 3),
        ("A", "p4", "2024-01-10", 3),
        ("A", "p2", "2024-01-09", 1),
        ("B", None, "2024-01-10", 1),
        ("C", "p9", "2024-01-10", 1),
        ("X", "p1", "2024-01-10", 2),
        ("a", "p1", "2024-01-10", 1),
    ]), PRODUCT_VIEWS)
    return ids, ads, views


def test_filter_keeps_active_rows_of_the_day(g1):
    ids, ads, views = g1
    assert filter_log(ads, ids, DAY).count() == 21
    assert filter_log(views, ids, DAY).count() == 8


def test_both_models_on_one_day(g1):
    ids, ads, views = g1
    ctr_rows = {tuple(r) for r in top_ctr(filter_log(ads, ids, DAY), ids, DAY).collect()}
    assert ctr_rows == {
        (DAY, "A", "p2", 2, 1, 2.0), (DAY, "A", "p1", 1, 4, 0.25),
        (DAY, "B", "-", 0, 0, 0.0), (DAY, "C", "-", 0, 0, 0.0), (DAY, "D", "-", 0, 0, 0.0),
    }
    product_rows = {tuple(r) for r in top_product(filter_log(views, ids, DAY)).collect()}
    assert product_rows == {(DAY, "A", "p1", 3), (DAY, "A", "p4", 3), (DAY, "B", "-", 0), (DAY, "C", "p9", 1)}


def test_cut_is_hard_and_ties_go_to_the_smaller_id(spark):
    ids = spark.createDataFrame([("A",)], ADVERTISER_IDS)
    rows = []
    for i in range(1, 26):
        product = f"q{i:02d}"
        rows += [("A", product, "click", "2024-01-10"), ("A", product, "impression", "2024-01-10"),
                 ("A", product, "impression", "2024-01-10")]
    rows.append(("A", "q25", "click", "2024-01-10"))
    ads = spark.createDataFrame(rows, ADS_VIEWS)
    views = spark.createDataFrame([("A", f"q{i:02d}", "2024-01-10") for i in range(1, 26)]
                                  + [("A", "q25", "2024-01-10")], PRODUCT_VIEWS)
    expected = ["q25"] + [f"q{i:02d}" for i in range(1, 20)]
    ctr_rows = top_ctr(filter_log(ads, ids, DAY), ids, DAY).orderBy("ctr", "product_id").collect()
    ctr_order = [r.product_id for r in sorted(ctr_rows, key=lambda r: (-r.ctr, r.product_id))]
    product_rows = top_product(filter_log(views, ids, DAY)).collect()
    product_order = [r.product_id for r in sorted(product_rows, key=lambda r: (-r.views, r.product_id))]
    assert ctr_order == expected
    assert product_order == expected


@pytest.fixture(scope="module")
def g3(spark):
    ctr_rows = [
        ("2024-01-08", "A", "p1", 1, 2, 0.5), ("2024-01-08", "A", "p2", 1, 4, 0.25),
        ("2024-01-09", "A", "p1", 1, 4, 0.25), ("2024-01-09", "A", "p2", 1, 2, 0.5),
        ("2024-01-10", "A", "p1", 1, 4, 0.25), ("2024-01-10", "A", "p3", 1, 2, 0.5),
        ("2024-01-08", "B", "-", 0, 0, 0.0), ("2024-01-09", "B", "-", 0, 0, 0.0),
        ("2024-01-10", "B", "-", 0, 0, 0.0),
        ("2024-01-02", "C", "p1", 1, 1, 1.0), ("2024-01-03", "C", "p1", 1, 1, 1.0),
        ("2024-01-10", "C", "p1", 1, 1, 1.0), ("2024-01-12", "C", "p1", 1, 1, 1.0),
    ]
    product_rows = [("2024-01-10", "A", "p1", 5), ("2024-01-09", "A", "p3", 2), ("2024-01-10", "B", "-", 0),
                    ("2024-01-10", "E", "p1", 1)]
    ctr_df = spark.createDataFrame([(d(r[0]), *r[1:]) for r in ctr_rows], TOP_CTR_RESULT)
    product_df = spark.createDataFrame([(d(r[0]), *r[1:]) for r in product_rows], TOP_PRODUCT_RESULT)
    return ctr_df, product_df


def test_statistics(g3):
    ctr_df, product_df = g3
    assert stats.total_advertisers(ctr_df, product_df).first()[0] == 4
    assert [tuple(r) for r in changes.top_changers(ctr_df).collect()] == [(1, "C", 3), (2, "A", 2), (3, "B", 1)]
    assert stats.model_matches(ctr_df, product_df).first()[0] == 2
    record = stats.stats(ctr_df, product_df).first()
    assert record.total_advertisers == 4 and record.model_matches == 2
    assert [(x.advertiser_id, x.changes) for x in record.top_changers] == [("C", 3), ("A", 2), ("B", 1)]


def test_recommendations(g3):
    ctr_df, _ = g3
    assert serving.recommendations(ctr_df, TOP_CTR, "A", DAY).first().recommendations == ["p3", "p1"]
    assert serving.recommendations(ctr_df, TOP_CTR, "B", DAY).first().recommendations == ["-"]
    assert serving.recommendations(ctr_df, TOP_CTR, "Z", DAY).first().recommendations == []
    with pytest.raises(ValueError):
        serving.recommendations(ctr_df, "top_ctr", "A", DAY)


def test_history_has_no_upper_bound(g3):
    ctr_df, product_df = g3
    record = serving.history(ctr_df, product_df, "C", DAY).first()
    assert [x.date for x in record.history.TOP_CTR] == [d("2024-01-12"), d("2024-01-10"), d("2024-01-03")]
    assert record.history.TOP_PRODUCT == []


def test_upsert_adds_replaces_and_never_deletes(spark, tmp_path):
    table = str(tmp_path / "top_product")
    first = spark.createDataFrame([(d("2024-01-09"), "A", "p1", 7), (DAY, "A", "p1", 1), (DAY, "A", "p2", 1),
                                   (DAY, "B", "-", 0)], TOP_PRODUCT_RESULT)
    second = spark.createDataFrame([(DAY, "A", "p1", 5), (DAY, "B", "p7", 2)], TOP_PRODUCT_RESULT)
    results.upsert(spark, first, table, TOP_PRODUCT, str(tmp_path / "s1"))
    results.upsert(spark, second, table, TOP_PRODUCT, str(tmp_path / "s2"))
    expected = {(d("2024-01-09"), "A", "p1", 7), (DAY, "A", "p1", 5), (DAY, "A", "p2", 1), (DAY, "B", "-", 0),
                (DAY, "B", "p7", 2)}
    assert {tuple(r) for r in results.read_table(spark, table, TOP_PRODUCT).collect()} == expected
    results.upsert(spark, second, table, TOP_PRODUCT, str(tmp_path / "s3"))
    assert {tuple(r) for r in results.read_table(spark, table, TOP_PRODUCT).collect()} == expected
    snapshots.write_snapshots(first, str(tmp_path / "snap"), TOP_PRODUCT, [DAY])
    snapshots.write_snapshots(second, str(tmp_path / "snap"), TOP_PRODUCT, [DAY])
    day_rows = snapshots.read_snapshots(spark, str(tmp_path / "snap"), TOP_PRODUCT, [DAY]).collect()
    assert {tuple(r) for r in day_rows} == {(DAY, "A", "p1", 5), (DAY, "B", "p7", 2)}


def test_upsert_rejects_null_and_repeated_keys(spark, tmp_path):
    repeated = spark.createDataFrame([(DAY, "A", "p1", 1), (DAY, "A", "p1", 2)], TOP_PRODUCT_RESULT)
    with pytest.raises(ValueError):
        results.upsert(spark, repeated, str(tmp_path / "t"), TOP_PRODUCT, str(tmp_path / "s"))
    nulls = spark.createDataFrame([(DAY, "A", None, 1)], TOP_PRODUCT_RESULT)
    with pytest.raises(ValueError):
        results.upsert(spark, nulls, str(tmp_path / "t"), TOP_PRODUCT, str(tmp_path / "s2"))


def test_degenerate_days(spark):
    ids = spark.createDataFrame([("A",), ("B",), (None,)], ADVERTISER_IDS)
    empty_ads = spark.createDataFrame([], ADS_VIEWS)
    empty_views = spark.createDataFrame([], PRODUCT_VIEWS)
    rows = {tuple(r) for r in top_ctr(filter_log(empty_ads, ids, DAY), ids, DAY).collect()}
    assert rows == {(DAY, "A", "-", 0, 0, 0.0), (DAY, "B", "-", 0, 0, 0.0)}
    assert top_product(filter_log(empty_views, ids, DAY)).count() == 0
    clicks_only = spark.createDataFrame([("A", "p1", "click", "2024-01-10")], ADS_VIEWS)
    assert {tuple(r) for r in top_ctr(filter_log(clicks_only, ids, DAY), ids, DAY).collect()} == rows


def test_pending_changes_vanish_once_loaded(spark, tmp_path):
    stored = spark.createDataFrame([(DAY, "A", "p1", 5), (DAY, "A", "p9", 1), (d("2024-01-09"), "A", "p1", 2)],
                                   TOP_PRODUCT_RESULT)
    fresh = spark.createDataFrame([(DAY, "A", "p1", 6), (DAY, "A", "p2", 3), (d("2024-01-09"), "A", "p1", 2)],
                                  TOP_PRODUCT_RESULT)
    before = {(r.date, r.changed_keys) for r in pending_changes(fresh, stored, TOP_PRODUCT).collect()}
    assert before == {(DAY, 2), (d("2024-01-09"), 0)}
    table = str(tmp_path / "t")
    results.create_table(spark, table, TOP_PRODUCT, stored)
    results.upsert(spark, fresh.where(f"date = '{DAY}'"), table, TOP_PRODUCT, str(tmp_path / "s"))
    after = pending_changes(fresh, results.read_table(spark, table, TOP_PRODUCT), TOP_PRODUCT)
    assert {r.changed_keys for r in after.collect()} == {0}


def test_full_rank_splits_a_hot_group_and_matches_the_window(spark):
    from pyspark.sql import functions as F

    from adpulse.operators.ranking import full_rank_within_day, rank_within_day

    # Made-up scores: one advertiser-day with thousands of products, with ties, beside small ones.
    hot = spark.range(6000).select(F.lit(DAY).alias("date"), F.lit("HOT").alias("advertiser_id"),
                                   F.format_string("p%05d", "id").alias("product_id"),
                                   ((F.col("id") * 7919) % 97 / 10.0).alias("ctr"))
    small = spark.range(30).select(F.lit(DAY).alias("date"), (F.col("id") % 3).cast("string").alias("advertiser_id"),
                                   F.col("id").cast("string").alias("product_id"), (F.col("id") % 4).cast("double").alias("ctr"))
    scored = hot.unionByName(small)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = scored.repartitionByRange("date", "advertiser_id", F.desc("ctr"), "product_id")
        parts = placed.where(F.col("advertiser_id") == "HOT").select(F.spark_partition_id()).distinct().count()
        full = {tuple(r) for r in full_rank_within_day(scored, "ctr").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    window = {tuple(r) for r in rank_within_day(scored, "ctr", k=None).collect()}
    assert parts > 1
    assert full == window


def test_daily_job_keeps_columns_resumes_and_loads(spark, g1, tmp_path):
    from pyspark.sql import functions as F

    from adpulse.plans.daily_job import DailyJob, Layout

    ids, ads, views = g1
    root = str(tmp_path / "job")
    layout = Layout(root, f"{root}/top_ctr", f"{root}/top_product")
    ads = ads.withColumn("campaign", F.lit("spring"))

    def job() -> DailyJob:
        return DailyJob(spark, ads, views, ids, layout, run_date=DAY)

    job().run(until="rank_top_ctr")
    assert not job().is_done("load_top_ctr")
    job().run()
    job().run()
    assert "campaign" in job().filtered_rows("ads_views").columns
    ctr_rows = {tuple(r) for r in job().stored(TOP_CTR).collect()}
    assert ctr_rows == {
        (DAY, "A", "p2", 2, 1, 2.0), (DAY, "A", "p1", 1, 4, 0.25),
        (DAY, "B", "-", 0, 0, 0.0), (DAY, "C", "-", 0, 0, 0.0), (DAY, "D", "-", 0, 0, 0.0),
    }
    product_rows = {tuple(r) for r in job().stored(TOP_PRODUCT).collect()}
    assert product_rows == {(DAY, "A", "p1", 3), (DAY, "A", "p4", 3), (DAY, "B", "-", 0), (DAY, "C", "p9", 1)}


def test_records_render_as_json_documents(g3):
    import json

    ctr_df, product_df = g3
    stats_doc = json.loads(serving.as_documents(stats.stats(ctr_df, product_df)).first().document)
    assert stats_doc == {"total_advertisers": 4, "model_matches": 2, "top_changers": [
        {"advertiser_id": "C", "changes": 3}, {"advertiser_id": "A", "changes": 2}, {"advertiser_id": "B", "changes": 1}]}
    rec = json.loads(serving.as_documents(serving.recommendations(ctr_df, TOP_CTR, "A", DAY)).first().document)
    assert rec == {"advertiser_id": "A", "model": "TOP_CTR", "date": "2024-01-10", "recommendations": ["p3", "p1"]}
    hist = json.loads(serving.as_documents(serving.history(ctr_df, product_df, "C", DAY)).first().document)
    assert [x["date"] for x in hist["history"]["TOP_CTR"]] == ["2024-01-12", "2024-01-10", "2024-01-03"]
    assert hist["history"]["TOP_PRODUCT"] == []
