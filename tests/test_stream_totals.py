"""A day's counts stay in few partitions however many batches add to it, and each batch counts once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adpulse.streaming.jobs import StreamingRankings, StreamLayout

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


def batch_rows(number: int) -> list[tuple]:
    """Made-up view counts: the first day in every batch, the second in every fifth, the third once."""
    days = [DAYS[0]] + DAYS[1:2] * (number % 5 == 0) + DAYS[2:] * (number == 3)
    return [(day, "a", product, number + 1) for day in days for product in ("p", None, f"q{number % 3}")]


@pytest.fixture
def job(spark, tmp_path):
    ids = spark.createDataFrame([("a",)], "advertiser_id string")
    return StreamingRankings(spark, ids, StreamLayout(str(tmp_path)), DAYS[0], DAYS[-1], slots=3)


def store(job: StreamingRankings, number: int) -> None:
    rows = job.spark.createDataFrame(batch_rows(number), "date date, advertiser_id string, product_id string, views long")
    assert job._store_counts(rows, "product_views", number) == sorted({row[0] for row in batch_rows(number)})


def assert_counts(job: StreamingRankings, batches: int) -> None:
    expected = Counter()
    for number in range(batches):
        for *key, views in batch_rows(number):
            expected[tuple(key)] += views
    found = job.counts("product_views").select("date", "advertiser_id", "product_id", "views").collect()
    assert len(found) == len(expected)
    assert {tuple(row[:3]): row.views for row in found} == expected


def test_partitions_stay_few_and_replays_count_once(job, tmp_path):
    for number in range(11):
        store(job, number)
        if number in (3, 6, 10):
            store(job, number)  # replayed after a stop
            assert_counts(job, number + 1)
    folder = tmp_path / "checkpoints" / "product_views" / "_counts"
    assert all(len(list(day.glob("slot=*"))) <= 5 for day in folder.glob("date=*"))


def test_stop_between_the_total_and_the_batch(job, monkeypatch):
    for number in range(6):
        store(job, number)
    write, written = job._write_counts, []

    def stop_after_the_total(rows, log):
        if written:
            raise RuntimeError("stopped")
        written.append(write(rows, log))

    monkeypatch.setattr(job, "_write_counts", stop_after_the_total)
    with pytest.raises(RuntimeError, match="stopped"):
        store(job, 6)
    assert_counts(job, 6)
    monkeypatch.undo()
    job.slots = 2  # may change between runs
    for number in range(6, 9):
        store(job, number)
    assert_counts(job, 9)
