"""Archives give back every page, whatever its text holds and however files are split."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm.archives import read_archives, write_archives
from adpulse.session import new_work_dir

FALSE_RECORD = "before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nafter"


def round_trip(spark, pages, files=2, part_bytes=None):
    """Pages written to a few files and read back, in parts of ``part_bytes``."""
    path = new_work_dir(spark, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, value string")
    write_archives(frame.repartition(files), path)
    if part_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        return read_archives(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("part_bytes", [None, 900])
def test_every_payload_comes_back_whole(spark, part_bytes):
    # Invented pages: some hold record headers, empty lines or only part of a separator.
    texts = [FALSE_RECORD, FALSE_RECORD * 3, "ends with breaks\r\n\r\n", "\r\n", "", None, "x" * 3000, "é" * 99, "\r\n\r\nWARC/1.",
             "WARC/1.1\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 999999\r\n\r\n", "a\r\n\r\nWARC/1.0\r\nno length\r\n\r\nb"]
    pages = [(i, f"http://h/{i}", text and text + str(i // 12) * (i >= 12), "x") for i, text in enumerate(texts * 2)]
    rows = round_trip(spark, pages, part_bytes=part_bytes)
    whole = {r.record_id: bytes(r.payload) for r in rows if r.record_type == "response"}
    assert len(rows) == len(pages)
    for i, _, text, _ in pages:
        if f"<urn:page:{i}>" in whole:
            assert whole[f"<urn:page:{i}>"] == (text or "").encode()
    for row in rows:
        if row.record_type == "revisit":
            assert row.payload_bytes == len(whole[row.refers_to])
            assert row.digest == "sha256:" + hashlib.sha256(whole[row.refers_to]).hexdigest()


def test_copies_refer_to_the_smallest_id(spark):
    long, short = "same " * 30, "same"
    pages = [(5, "u", long, None), (3, "u", long, None), (3, "u", long, None), (None, "u", long, None), (7, None, short, None), (8, "a\r\nb: c", short, None)]
    found = sorted((r.record_id or "", r.record_type, r.refers_to, r.target_uri, r.payload_bytes) for r in round_trip(spark, pages))
    assert found == [("", "revisit", "<urn:page:3>", "u", 150), ("<urn:page:3>", "response", None, "u", 150), ("<urn:page:3>", "response", None, "u", 150),
                     ("<urn:page:5>", "revisit", "<urn:page:3>", "u", 150), ("<urn:page:7>", "response", None, None, 4),
                     ("<urn:page:8>", "response", None, "a%0D%0Ab: c", 4)]


def test_no_pages(spark):
    assert round_trip(spark, []) == []


def test_a_damaged_file_ends_with_the_damaged_record(spark):
    path = new_work_dir(spark, "archives")
    record = "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {}\r\n\r\nabc"
    lines = spark.range(4, numPartitions=1).select(F.when(F.col("id") == 2, record.format(5)).otherwise(record.format(3)).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").text(path)
    assert [bytes(r.payload)[:3] for r in read_archives(spark, path).collect()] == [b"abc"] * 3
