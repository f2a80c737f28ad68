"""Toxicity scores of whole documents from a recurrent network over overlapping windows.

The network learns from documents that are labelled as a whole, though a few
words decide. At first the window around a document's most telling word stands
for it, in later passes the one that the network finds most toxic. A document's score comes from its most toxic window, scaled on
labelled documents that were kept out of the training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.recurrent import Adam, Params, embed, features, gradients, logits, new_params, sigmoid

WINDOW, STRIDE = 32, 24  # words
BEGINNINGS = (5, 8, 12)  # bytes
GROUP = 60_000  # words scored at a time


def windows(count: int) -> list[int]:
    """First words of the overlapping windows of a text with so many words; at least one window."""
    return list(range(0, max(1, count - WINDOW + STRIDE), STRIDE))


def numbered(parts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of the windows, their numbers in each window, and which places hold a word."""
    known: dict[bytes, int] = {b"": 0}
    ids, mask = np.zeros((len(parts), WINDOW), np.int64), np.zeros((len(parts), WINDOW), np.float32)
    for k, part in enumerate(parts):
        ids[k, :len(part)] = [known.setdefault(word, len(known)) for word in part]
        mask[k, :len(part)] = 1
    return list(known), ids, mask


def cut(texts: Iterator[str]) -> Iterator[tuple[list[list[bytes]], list[int]]]:
    """Windows of all texts in groups of bounded size, with the number of each window's text."""
    parts, owners = [], []
    for k, text in enumerate(texts):
        words = text.encode("utf-8", "surrogatepass").lower().split()
        for first in windows(len(words)):
            parts.append(words[first:first + WINDOW])
            owners.append(k)
            if len(parts) * WINDOW >= GROUP:
                yield parts, owners
                parts, owners = [], []
    if parts:
        yield parts, owners


def top_windows(params: Params, texts: list[str]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Each text's largest window logit, and that window."""
    best, chosen = np.full(len(texts), -np.inf), [[] for _ in texts]
    for parts, owners in cut(iter(texts)):
        words, ids, mask = numbered(parts)
        for part, owner, value in zip(parts, owners, logits(params, embed(params, features(words)), ids, mask).tolist(), strict=True):
            if value > best[owner]:
                best[owner], chosen[owner] = value, part
    return best, chosen


def best_threshold(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between values that separates the labels with the least weight on the wrong side."""
    order = np.argsort(values)
    values, signed = values[order], np.where(labels[order] > 0, weights[order], -weights[order])
    wrong = np.r_[0, np.cumsum(signed)]  # what changes when the threshold moves above each value
    edges = np.r_[values[0] - 1, values, values[-1] + 1]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    k = best[np.diff(edges)[best].argmax()]
    return float(edges[k] + edges[k + 1]) / 2


def telling_windows(texts: list[str], labels: np.ndarray) -> list[list[bytes]]:
    """For each text, the window around the word beginning that speaks most for label 1."""
    split = [text.encode().lower().split() for text in texts]
    counts = (Counter(), Counter())
    for words, label in zip(split, labels.tolist(), strict=True):
        counts[label].update({word[:size] for word in words for size in BEGINNINGS})
    sizes = [int((labels == side).sum()) for side in (0, 1)]
    odds = {part: np.log((n + 0.1) / sizes[1] * sizes[0] / (counts[0][part] + 0.5)) for part, n in counts[1].items()}
    chosen = []
    for words in split:
        most = max(range(len(words)), key=lambda k: max(odds.get(words[k][:size], -9.0) for size in BEGINNINGS), default=0)
        first = min(max(0, most - WINDOW // 2), max(0, len(words) - WINDOW))
        chosen.append(words[first:first + WINDOW])
    return chosen


def train(texts: list[str], labels: np.ndarray, toxic_share: float, passes: int = 3, steps: int = 160,
          batch: int = 48, seed: int = 3) -> dict:
    """Fit a model to texts labelled 0 or 1, of which ``toxic_share`` are 1 where the texts come from."""
    draw, params = np.random.default_rng(seed), new_params()
    order = draw.permutation(len(texts))
    held, used = order[:len(texts) // 5], order[len(texts) // 5:]
    sides = [used[labels[used] == side] for side in (0, 1)]
    if not all(map(len, sides)):  # nothing to tell apart
        return {"params": {name: value * 0 for name, value in params.items()}, "threshold": 0.5 - round(toxic_share)}
    optimizer = Adam(params, 0.01)
    own = [texts[k] for k in used.tolist()]
    for turn in range(passes):
        found = top_windows(params, own)[1] if turn else telling_windows(own, labels[used])
        chosen = dict(zip(used.tolist(), found, strict=True))
        for _ in range(steps):
            parts = [chosen[k] for side in sides for k in draw.choice(side, batch // 3).tolist()]
            for k in draw.choice(sides[0], batch // 3).tolist():  # and any window of a clean text
                words = texts[k].encode().lower().split()
                first = draw.choice(windows(len(words)))
                parts.append(words[first:first + WINDOW])
            target = np.repeat(np.array([0, 1, 0], np.float32), batch // 3)
            words, ids, mask = numbered(parts)
            optimizer.step(gradients(params, features(words), ids, mask, target)[1])
    rows = held if 0 < labels[held].sum() < len(held) else order
    share = labels[rows].mean()
    weights = np.where(labels[rows] > 0, toxic_share / share, (1 - toxic_share) / (1 - share))
    values = top_windows(params, [texts[k] for k in rows.tolist()])[0]
    return {"params": params, "threshold": best_threshold(values, labels[rows], weights)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 1500, characters: int = 16_000_000) -> dict:
    """Train on at most ``rows`` documents (doc_id, text) of each label (doc_id, toxic).

    They are chosen by a hash of their id, so every run learns from the same
    ones, whole and of any length. To bound the driver's memory, no more are
    taken once those of a label have ``characters`` together. Documents without
    text are left out, and labels other than 0 and 1 count nowhere.
    """
    known = labels.select("doc_id", "toxic").filter("toxic IN (0, 1)")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for label in (0, 1)]
    earlier = (Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
               .rowsBetween(Window.unboundedPreceding, -1))
    texts = (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").filter("text != ''")
             .withColumn("before", F.sum(F.length("text").cast("long")).over(earlier))
             .filter(F.coalesce("before", F.lit(0)) < characters).collect())
    texts.sort(key=lambda row: (row["doc_id"], row["text"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([row["text"] for row in texts], np.array([row["toxic"] for row in texts], np.int64), share)


def toxicity(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every window of every whole text.

    Returns one row per input row: the id and ``score`` from 0 to 1. A null or
    blank text is one window without words. Other columns are ignored. An
    empty input gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            best = np.full(batch.num_rows, -np.inf)
            for parts, owners in cut(text.as_py() for text in batch.column("body")):
                words, ids, mask = numbered(parts)
                np.maximum.at(best, owners, logits(fitted["params"], embed(fitted["params"], features(words)), ids, mask))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sigmoid(best - fitted["threshold"]))],
                                             names=["id", "score"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_column)
