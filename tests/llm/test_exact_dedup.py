"""Exact groups equal a brute-force grouping; filters merge without loss."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from adpulse.llm.exact_dedup import build_filter, exact_groups, merge_filters
from tests.llm.samples import documents


def test_groups_match_brute_force(spark):
    rows = documents(spark)
    members = defaultdict(list)
    for row in rows.collect():
        members[row.text or ""].append(row.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in members.items() for i in ids}
    got = [tuple(row) for row in exact_groups(rows).collect()]
    assert len(got) == rows.count()
    assert set(got) == expected


def test_empty_table_and_null_ids(spark):
    assert exact_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = sorted((row.keep_id, row.group_size, row.kept) for row in exact_groups(rows).collect())
    assert got == [(None, 1, True), (None, 2, True), (None, 2, True)]


def test_repeated_rows_share_an_answer(spark):
    rows = spark.createDataFrame([(4, "x"), (4, "x"), (2, "x")], "doc_id long, text string")
    got = sorted((row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_groups(rows).collect())
    assert got == [(2, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]


def test_filters_merge_without_loss():
    draw = np.random.default_rng(0)
    parts = [draw.choice(draw.integers(-2**63, 2**63, 50), 200) for _ in range(4)] + [np.array([-2**63, 2**63 - 1, 0])]
    merged = merge_filters(pa.Table.from_batches([build_filter(part, 6) for part in parts]), 6)
    keys, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
    assert (merged[0].view(np.uint64) == keys).all() and (merged[1] == counts).all()
