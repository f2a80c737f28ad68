"""Inputs are read by what they declare: date formats, CSV headers, and files or folders of a stream."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from adpulse.functions.dates import declared_day
from adpulse.operators import ctr_model
from adpulse.streaming.jobs import log_stream

VIEWS = "advertiser_id string, product_id string, date string"


@pytest.mark.parametrize(("formats", "expected"), [
    (["YYYY-MM-DD"], ["2024-05-01"]),
    (["DD/MM/YYYY"], ["01/05/2024"]),
    (["MM/DD/YYYY", "DD/MM/YYYY"], ["05/01/2024", "13/05/2024"]),
    (["YYYY-MM-DD hh:mm:ss", "DD.MM.YYYY"], ["2024-05-01 23:59:59", "01.05.2024"]),
])
def test_dates_parse_only_in_declared_formats(spark, formats, expected):
    texts = [None, "", "2024-05-01", "01/05/2024", "05/01/2024", "13/05/2024", "2024-05-01 23:59:59", "2024-05-01 24:00:00", "2024-13-01",
             "2023-02-29", " 2024-05-01", "2024-05-01\n", "1/5/2024", "01.05.2024", "01x05x2024", "00/00/0000"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("day", declared_day(F.col("text"), formats))
    found = {row.text: row.day for row in frame.filter("day IS NOT NULL").collect()}
    first = dt.date(2024, 5, 1)
    assert {text: day for text, day in found.items() if text in expected} == {text: dt.date(2024, 5, 13) if text[0:2] == "13" else first for text in expected}
    assert set(found) - set(expected) <= ({"01/05/2024"} if "MM/DD/YYYY" in formats else {"05/01/2024", "13/05/2024"})


def test_streams_read_files_and_folders(spark, tmp_path):
    rows = spark.createDataFrame([("A", "p1", "2024-05-01"), ("B", "p2", None)], VIEWS)
    with pytest.raises(FileNotFoundError):
        log_stream(spark, str(tmp_path), "product_views")
    rows.repartition(2).write.parquet(str(tmp_path / "product_views.parquet"))
    rows.toPandas().to_parquet(tmp_path / "product_views-2.parquet")
    rows.write.parquet(str(tmp_path / "product_views_landed.parquet"))  # another log
    out = str(tmp_path / "out")
    (log_stream(spark, str(tmp_path), "product_views").writeStream.option("checkpointLocation", str(tmp_path / "state"))
     .trigger(availableNow=True).start(out).awaitTermination())
    assert sorted(row.advertiser_id for row in spark.read.parquet(out).collect()) == ["A", "A", "B", "B"]


def test_learned_rates_pull_rare_products_towards_their_advertiser(spark):
    learned = spark.createDataFrame([("A", "often", 100, 1000), ("A", "once", 1, 1), ("B", "b", 0, 1000)],
                                    "advertiser_id string, product_id string, click long, impression long")
    asked = spark.createDataFrame([("A", "often"), ("A", "once"), ("A", "new"), ("C", "c")], "advertiser_id string, product_id string")
    rows = ctr_model.with_wider_counts(asked, learned).select("product_id", ctr_model.predicted(10.0, 10.0).alias("rate")).collect()
    rate = {row.product_id: row.rate for row in rows}
    assert 0.099 < rate["often"] < 0.101 < rate["once"] < 0.2
    assert 0.09 < rate["new"] < 0.11 and abs(rate["c"] - 101 / 2001) < 1e-9
    nothing = ctr_model.with_wider_counts(asked, learned.limit(0)).select(ctr_model.predicted(10.0, 10.0).alias("rate"))
    assert {row.rate for row in nothing.collect()} == {0.0}
