"""Shards hold every row once, in a seeded random order, and barely move when one is added."""

from __future__ import annotations

from collections import defaultdict

from adpulse.llm.sharding import shuffled_shards
from tests.llm.samples import documents


def test_shards_are_whole_and_gapless(spark):
    rows = documents(spark)
    got = shuffled_shards(rows, 4, bucket_bytes=20_000).collect()
    assert sorted((r.id, r.body or "", r.body is None) for r in got) == sorted(
        (r.doc_id, r.text or "", r.text is None) for r in rows.collect())
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 4)
    assert set(slots) <= set(range(4))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_one_more_shard_only_takes_rows(spark):
    ids = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text")
    now = {r.id: r for r in shuffled_shards(ids, 8).collect()}
    grown = {r.id: r.shard for r in shuffled_shards(ids, 9).collect()}
    assert all(grown[i] == row.grown_shard for i, row in now.items())
    counts = [sum(row.shard == k for row in now.values()) for k in range(8)]
    assert min(counts) > 400 and max(counts) < 600
    first = sorted((row.slot, i) for i, row in now.items() if row.shard == 0)
    order = [i for _, i in first]
    assert order != sorted(order)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert shuffled_shards(documents(spark, []), 3).count() == 0
    rows = spark.createDataFrame([(None, None), (None, None), (1, "x"), (1, "x")], "doc_id long, text string")
    assert len(shuffled_shards(rows, 3).collect()) == 4
