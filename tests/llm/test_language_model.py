"""The model's gradient step learns, and scores are those of a plain loop and prefer text like the corpus."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np

from adpulse.llm import language_model as lm
from tests.llm.samples import documents, odd_texts


def ordered(seed: int, count: int) -> list[str]:
    """Made-up text in which each word follows from the one before."""
    start = np.random.default_rng(seed).integers(20)
    return [f"w{(start + 7 * k) % 20}" for k in range(count)]


def test_probabilities_and_learning():
    flat = np.random.default_rng(0).normal(0, 0.1, lm.SIZE).astype(np.float32)
    line = lm.units([word.encode() for word in ordered(1, 400)], {f"w{k}".encode(): k + 1 for k in range(20)})
    at, square = np.arange(2, len(line) - 2), np.full(lm.SIZE, 1e-4, np.float32)
    params = lm.split(flat)
    _, hidden, weights, total, before = lm.forward(params, line, at)
    chances = np.exp(hidden @ params["out"] + params["bias"])
    chances /= chances.sum(axis=1, keepdims=True)
    assert np.allclose(weights / total[:, None], chances, atol=1e-5)
    assert np.allclose(np.log(chances[np.arange(len(at)), line[at]]), before, atol=1e-4)
    for _ in range(60):
        lm.learn(flat, line, at, square)
    assert lm.forward(lm.split(flat), line, at)[4].mean() > -0.5 > before.mean()


def test_gradient_matches_differences():
    flat = np.random.default_rng(0).normal(0, 0.3, lm.SIZE).astype(np.float32)
    line = lm.units([b"a", b"b", b"c", b"a", b"d"] * 20, {b"a": 1, b"b": 2})
    at, square, moved = np.arange(2, len(line) - 2), np.zeros(lm.SIZE, np.float32), flat.copy()
    lm.learn(moved, line, at, square)
    slopes = np.sqrt(square)
    for part in np.split(np.arange(lm.SIZE), np.cumsum([int(np.prod(shape)) for shape in lm.SHAPES.values()])[:-1]):
        k, losses = part[slopes[part].argmax()], []
        for step in (0.01, -0.01):
            changed = flat.copy()
            changed[k] += step
            losses.append(-lm.forward(lm.split(changed), line, at)[4].astype(float).mean())
        slope = (losses[0] - losses[1]) / 0.02
        assert np.isclose(abs(slope), slopes[k], rtol=0.02) and (moved[k] < flat[k]) == (slope > 0)


def test_shuffled_text_scores_lower(spark):
    texts = [" ".join(ordered(k, 300)) for k in range(600)]
    mixed = [" ".join(np.random.default_rng(k).permutation(texts[k].split())) for k in range(10)]
    got = {row.doc_id: row for row in lm.language_scores(documents(spark, texts + mixed)).collect()}
    scores = [got[3 * k].mean_log_likelihood for k in range(610)]
    assert min(scores[:600]) > max(scores[600:])
    assert got[0].n_words == 300 and np.isclose(got[0].log_likelihood, 300 * scores[0])


def test_scores_match_a_plain_loop(spark):
    """Every word counts: its unit's probability times its share among the words of that unit."""
    texts = [text or "" for text in odd_texts()]
    texts += [f"alpha x{k % 90}ab beta x{k % 7}cd ÜBER über" for k in range(300)]
    texts += ["alpha x1ab beta", "alpha x80ab beta", "alpha onceab beta"]
    rows = documents(spark, texts)
    bodies = rows.selectExpr("coalesce(text, '') AS body")
    known = lm.frequent_words(lm.word_counts(bodies))
    params = lm.split(lm.fit_language_model(bodies, known))
    counts = Counter(word for text in texts for word in lm.split_words(text))
    assert set(known) == set(sorted(counts, key=lambda word: (-counts[word], word))[:lm.WORDS])
    totals = Counter()
    for word, n in counts.items():
        totals[crc32(word[-2:]) % lm.ENDINGS] += n * (word not in known)
    got = {row.doc_id: row for row in lm.language_scores(rows).collect()}
    for k, text in enumerate(texts):
        words = lm.split_words(text)
        if len(words) > 3000:  # too slow one by one
            continue
        line, expected = lm.units(words, known), 0.0
        for at, word in enumerate(words):
            expected += lm.forward(params, line, np.array([at + 2]))[4][0]
            expected += 0 if word in known else np.log(counts[word] / totals[crc32(word[-2:]) % lm.ENDINGS])
        assert np.isclose(got[3 * k].log_likelihood, expected, rtol=1e-3, atol=1e-3)
    last = [got[3 * k].log_likelihood for k in range(len(texts) - 3, len(texts))]
    assert last[2] < min(last[:2])


def test_odd_rows_and_empty_table(spark):
    got = {row.doc_id: row for row in lm.language_scores(documents(spark)).collect()}
    for k, text in enumerate(odd_texts()):
        words = len((text or "").encode().split())
        assert got[3 * k].n_words == words and (got[3 * k].mean_log_likelihood is None) == (words == 0)
    assert lm.language_scores(documents(spark, [])).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = lm.language_scores(rows).collect()
    assert sorted(row.n_words for row in got) == [0, 2, 2, 2]
    assert len({round(row.log_likelihood, 6) for row in got if row.n_words}) == 1


def test_only_uncommon_words_are_joined(spark, monkeypatch):
    """Common words bring their counts along, and scores are the same as with every word joined."""
    texts = [f"alpha x{k}ab x{k % 300}cd {'long' * 20}{k % 3}" for k in range(900)]  # made up
    frames, store = {}, lm.stored

    def kept(frame, name):
        frames[name] = store(frame, name)
        return frames[name]

    monkeypatch.setattr(lm, "stored", kept)
    found = []
    for part in (1_000_000, 2000, 1):  # all short words are common, then those that occur twice, then none
        monkeypatch.setattr(lm, "COMMON", part)
        scores = sorted((row.doc_id, row.log_likelihood) for row in lm.language_scores(documents(spark, texts)).collect())
        joined = {row.word for row in frames["known_scores"].selectExpr("explode(others) AS word").collect()}
        found.append((np.array(scores), joined))
    (first, few), (second, some), (third, every) = found
    assert np.allclose(first, second) and np.allclose(first, third)
    assert all(len(word) > lm.LONGEST for word in few) and few < some < every
