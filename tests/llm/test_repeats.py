"""Removed bytes equal those of a brute-force search for repeated strings."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from adpulse.llm import repeats
from adpulse.llm.repeats import Shard, anchors, without_repeats
from adpulse.llm.suffix_array import common_prefixes, suffix_array, words_at
from tests.llm.samples import documents, odd_texts, prose


def brute_force(texts: list[str | None], width: int) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[k:k + width] for text in data for k in range(len(text) - width + 1))
    expected = []
    for text in data:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - width + 1):
            if counts[text[k:k + width]] > 1:
                gone[k:k + width] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        expected.append((len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), sha256(kept).hexdigest()))
    return expected


def test_matches_brute_force(spark):
    shared = prose(50, 60)
    texts = odd_texts() + [prose(51, 40) + shared[:260], shared[30:229] + prose(52, 30), shared[100:] + shared[:300], "é" * 99, "é" * 101,
                           prose(53, 30) + shared[60:260] + "x"]
    got = {row.doc_id: row for row in without_repeats(documents(spark, texts)).collect()}
    for k, expected in enumerate(brute_force(texts, 200)):
        row = got[3 * k]
        assert (row.n_bytes, row.n_removed, len(row.spans), row.kept_sha256) == expected, texts[k]


def test_empty_table_and_repeated_rows(spark):
    assert without_repeats(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(1, "ab" * 150 + prose(1, 50)), (1, "ab" * 150 + prose(1, 50)), (None, prose(2, 60))], "doc_id long, text string")
    assert sorted(row.n_removed == row.n_bytes for row in without_repeats(rows).collect()) == [False, True, True]


def test_texts_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "stored", lambda frame, name: frame)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # join as over a large table
    try:
        result = without_repeats(documents(spark, [prose(1, 60), prose(1, 60), prose(2, 60)]))
        assert sorted(row.n_removed > 0 for row in result.collect()) == [False, True, True]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    final_plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[[^]]*\bbody#", final_plan)) == 1


@pytest.mark.parametrize("piece_bytes", [1, 900, 1 << 20])
def test_pieces_merge(piece_bytes):
    common, texts = prose(9, 25).encode()[:120], []
    draw = np.random.default_rng(2)
    sides = [prose(k, 30).encode() for k in range(4)]
    for _ in range(40):
        left, right = draw.integers(4, size=2)
        texts.append(sides[left][-int(draw.integers(90, 150)):] + common + sides[right][:int(draw.integers(90, 150))])
    rows = sorted((int(anchor), doc, int(first), text[first:first + starts + 199])
                  for doc, text in enumerate(texts) for anchor, first, starts in zip(*anchors(text, 200), strict=True))
    shard, found = Shard(200, piece_bytes), set()
    for row in rows:
        found |= {(doc, k) for doc, a, b in shard.add(*row) for k in range(a, b + 1)}
    found |= {(doc, k) for doc, a, b in shard.finish() for k in range(a, b + 1)}
    counts = Counter(text[k:k + 200] for text in texts for k in range(len(text) - 199))
    assert found == {(doc, k) for doc, text in enumerate(texts) for k in range(len(text) - 199) if counts[text[k:k + 200]] > 1}


def test_long_shared_runs_do_not_mark_what_follows():
    draw, texts = np.random.default_rng(6), []
    for shared in range(256, 336, 2):
        run = draw.integers(97, 100, shared).astype(np.uint8).tobytes()
        texts += [run + end + draw.integers(97, 100, 335 - shared).astype(np.uint8).tobytes() for end in (b"z", b"y")]
    shard, found = Shard(200, 1 << 20), set()
    for doc, text in enumerate(texts):
        found |= {(doc, k) for doc, a, b in shard.add(1, doc, 0, text) for k in range(a, b + 1)}
    found |= {(doc, k) for doc, a, b in shard.finish() for k in range(a, b + 1)}
    counts = Counter(text[k:k + 200] for text in texts for k in range(len(text) - 199))
    assert found == {(doc, k) for doc, text in enumerate(texts) for k in range(len(text) - 199) if counts[text[k:k + 200]] > 1}


def test_suffix_array_and_prefixes():
    for seed, letters in ((0, 2), (1, 4), (2, 250)):
        text = np.random.default_rng(seed).integers(1, 1 + letters, 700).astype(np.uint8)
        text = np.r_[text, text[100:400], np.ones(80, np.uint8)]
        data, words = text.tobytes(), words_at(text)
        order = suffix_array(words, len(text))
        assert order.tolist() == sorted(range(len(data)), key=lambda k: data[k:])
        prefixes = common_prefixes(words, order, 200)
        for k in range(1, len(order)):
            a, b = data[order[k - 1]:][:200], data[order[k]:][:200]
            assert prefixes[k] == next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
