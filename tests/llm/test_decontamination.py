"""Hit words, items and spans equal a brute-force search."""

from __future__ import annotations

import re

from adpulse.llm.decontamination import contamination
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        for k in range(max(1, len(parts) - 9) if parts else 0):
            part = parts[k:k + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def sample_items() -> list[tuple]:
    return [(1, prose(2, 60)), (2, "three, four"), (10, prose(1, 200)[300:700]), (3, ""), (4, None), (5, "!!"), (6, "A"),
            (7, prose(2, 60)), (8, "é́")]


def check(spark, **options) -> None:
    texts = odd_texts() + ["x. Three (four) three four", prose(2, 60).replace(" ", " -- ")]
    rows = documents(spark, texts)
    items = spark.createDataFrame(sample_items(), "item_id long, text string")
    got = {r.doc_id: r for r in contamination(rows, items, **options).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        row = got[3 * k]
        assert (row.n_words, row.n_hit, row.items) == brute_force(text, sample_items())
        if "automaton_bytes" not in options:
            assert sum(len(words(text[s.start:s.stop])) for s in row.spans) == row.n_hit
            assert all(words(text[s.start]) and words(text[s.stop - 1]) for s in row.spans)


def test_matches_brute_force(spark):
    check(spark)


def test_large_benchmark_in_parts(spark):
    check(spark, automaton_bytes=400)


def test_empty_tables(spark):
    items = spark.createDataFrame(sample_items(), "item_id long, text string")
    assert contamination(documents(spark, []), items).count() == 0
    assert [r.n_hit for r in contamination(documents(spark, ["a b"]), items.limit(0)).collect()] == [0]


def test_repeated_and_missing_ids_stay_rows_of_their_own(spark):
    texts = [(1, "a one two three b"), (1, "a one two three b"), (1, "other"), (None, "one two three"), (None, None)]
    items = spark.createDataFrame([(1, "one two three"), (2, "other")], "item_id long, text string")
    for automaton_bytes in (1 << 20, 6):
        rows = contamination(spark.createDataFrame(texts, "doc_id long, text string"), items, automaton_bytes=automaton_bytes).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in rows) == [(0, 0, 0), (0, 3, 3), (1, 1, 1), (1, 5, 3), (1, 5, 3)]
