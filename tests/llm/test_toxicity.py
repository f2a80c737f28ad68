"""The network's gradient is right, and held-out documents are told apart."""

from __future__ import annotations

import numpy as np

from adpulse.llm import recurrent
from adpulse.llm.toxicity import WINDOW, best_threshold, fit_toxicity, numbered, toxicity, windows
from tests.llm.samples import documents, prose


def test_gradient_matches_differences():
    params = {name: value.astype(np.float64) for name, value in recurrent.new_params(4, 3).items()}
    words, ids, mask = numbered([[b"ab", b"mean", b"x"], [b"hello", b"ab"], []])
    found, labels = recurrent.features(words), np.array([1, 0, 1.0])
    _, grad = recurrent.gradients(params, found, ids, mask, labels)
    for name, value in params.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), value.shape)
        start, losses = value[at], []
        for step in (1e-3, -1e-3):
            value[at] = start + step
            losses.append(recurrent.gradients(params, found, ids, mask, labels)[0])
        value[at] = start
        assert abs((losses[0] - losses[1]) / 2e-3 - grad[name][at]) < 1e-4


def test_windows_cover_every_word():
    for count in (0, 1, WINDOW, WINDOW + 1, 500):
        covered = {k for first in windows(count) for k in range(first, min(count, first + WINDOW))}
        assert covered == set(range(count)) and len(windows(count)) >= 1


def test_threshold_separates():
    values = np.array([0.1, 0.2, 3.0, 0.3, 4.0])
    assert 0.3 < best_threshold(values, np.array([0, 0, 1, 0, 1]), np.ones(5)) < 3.0


def test_held_out_accuracy_and_odd_rows(spark):
    # Made-up insults stand for toxic words: stems with changing endings, at any place of a long text.
    draw = np.random.default_rng(1)
    texts, toxic = [], []
    for k in range(500):
        words = prose(k, 120).split()
        if k % 4 == 0:
            words[draw.integers(120)] = f"grumbl{draw.choice(['er', 'ish', 'ed', 'ing', 'y'])}"
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(3 * k, label) for k, label in enumerate(toxic)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(rows, labels.filter("doc_id % 5 > 0"))
    scores = {r.doc_id: r.score for r in toxicity(rows, model).collect()}
    tests = [k for k in range(500) if 3 * k % 5 == 0]
    assert np.mean([(scores[3 * k] >= 0.5) == toxic[k] for k in tests]) > 0.95
    odd = toxicity(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity(documents(spark, []), model).count() == 0


def test_labels_of_one_kind(spark):
    rows = documents(spark, ["a b", "c"])
    for label, expected in ((0, 0), (1, 1)):
        labels = spark.createDataFrame([(0, label), (3, label)], "doc_id long, toxic int")
        assert {round(r.score) for r in toxicity(rows, fit_toxicity(rows, labels)).collect()} == {expected}


def test_long_texts_teach_and_their_volume_is_bounded(spark):
    # A made-up insult in long texts only.
    texts = [prose(k, 1500) + (" grumbler " if k % 2 else " ") + prose(k + 500, 1500) for k in range(60)]
    assert min(map(len, texts)) > 15_000
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(3 * k, k % 2) for k in range(60)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(rows, fit_toxicity(rows, labels)).collect()}
    assert np.mean([(scores[3 * k] >= 0.5) == k % 2 for k in range(60)]) > 0.9
    few = fit_toxicity(rows, labels, characters=1)  # one text of each label
    assert all(np.isfinite(value).all() for value in few["params"].values())
