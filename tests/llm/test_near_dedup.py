"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from adpulse.llm.components import components
from adpulse.llm.near_dedup import BINS, ROWS, bands, near_groups
from adpulse.llm.storage import stored
from tests.llm.samples import documents


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids: list, linked) -> dict:
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a] = label[b]
    return label


def test_groups_match_brute_force(spark):
    rows = documents(spark)
    sets = {row.doc_id: shingle_set(row.text) for row in rows.collect()}
    expected = smallest_reachable(sorted(sets), lambda a, b: sets[a] and sets[b] and
                                  100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_groups(rows).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_edited_separately_stay_with_their_original(spark):
    draw = np.random.default_rng(4)
    original, texts = [f"w{k}" for k in range(300)], []
    for copy in range(300):  # 80 % in common with the original, about 66 % with each other
        words = list(original)
        for place in draw.choice(np.arange(2, 298, 5), 7, replace=False):
            words[place] = f"c{copy}x{place}"
        texts.append(" ".join(words))
    texts.insert(170, " ".join(original))
    sets = [shingle_set(text) for text in texts]
    assert all(100 * len(s & sets[170]) >= 75 * len(s | sets[170]) for s in sets)
    got = near_groups(documents(spark, texts)).collect()
    assert {row.component_id for row in got} == {0}


def test_links_between_neighbours_of_a_chain_are_found(spark):
    words = [f"w{k}" for k in range(1200)]
    texts = [" ".join(words[start:start + 300]) for start in range(0, 900, 30)]  # only neighbours have 75 % in common
    got = near_groups(documents(spark, texts)).collect()
    assert {row.component_id for row in got} == {0}


def test_empty_table(spark):
    assert near_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 103), (103, 101), (101, 100), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100, 103: 100}


def test_signatures_agree_as_often_as_sets_overlap():
    draw, agree = np.random.default_rng(3), []
    for _ in range(200):
        pool = draw.integers(0, 2**64, 70, dtype=np.uint64)  # fewer than the bins: most must borrow
        left, right = bands(np.sort(pool[:60])), bands(np.sort(pool[10:]))
        agree.append(np.mean(left == right))
    assert abs(np.mean(agree) - (50 / 70) ** ROWS) < 0.05 and len(left) == BINS // ROWS


def test_components_of_an_adverse_path_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr("adpulse.llm.components.stored", lambda frame, name: written.append(name) or stored(frame, name))
    path = [0, *range(300, 0, -1)]
    got = components(spark.createDataFrame(list(zip(path, path[1:], strict=False)), "a long, b long")).collect()
    assert {r.component for r in got} == {0} and len(got) == 301
    assert written.count("labels") < 20
