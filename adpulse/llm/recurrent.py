"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of two learned vectors: one for the word itself and
the mean of those of its character sequences, so inflected and misspelt forms
of a word stay close to it.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BUCKETS = 1 << 14  # rows for words, and as many for character sequences
GRAMS = (3, 5, 8)
START = 0.1
PRIME = np.uint64(0x9E3779B97F4A7C15)
Params = dict[str, np.ndarray]


def new_params(inputs: int = 16, hidden: int = 12, seed: int = 11) -> Params:
    """Random starting weights; row 0 of ``grams`` stands for no sequence and stays zero."""
    draw = np.random.default_rng(seed)
    shapes = {"words": (BUCKETS, inputs), "grams": (BUCKETS, inputs), "query": (hidden * 2, hidden), "focus": (hidden,),
              "out": (hidden * 2,), "bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (inputs, 3 * hidden), f"{way}_state": (hidden, 3 * hidden), f"{way}_bias": (3 * hidden,)}
    params = {name: draw.normal(0, 1 / np.sqrt(shape[0] if len(shape) > 1 and shape[0] < BUCKETS else 8), shape)
              .astype(np.float32) for name, shape in shapes.items()}
    for name in ("words", "grams"):  # what was never seen says little
        params[name] *= START
    params["grams"][0] = 0
    return params


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words, rows of their character sequences, where each word's begin, and their number."""
    framed = [b"<%b>" % word for word in words]
    data = np.frombuffer(b"".join(framed) + bytes(max(GRAMS)), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(lengths.sum())  # bytes up to the word's end
    code, rows = np.zeros(len(left), np.uint64), np.zeros((len(left), len(GRAMS)), np.int64)
    for k in range(max(GRAMS)):
        code = code * PRIME + data[k:len(left) + k] + np.uint64(1)
        if k + 1 in GRAMS:
            spread = (code ^ code >> np.uint64(29)) * PRIME >> np.uint64(40)
            rows[:, GRAMS.index(k + 1)] = np.where(left > k, 1 + spread.astype(np.int64) % (BUCKETS - 1), 0)
    counts = np.maximum(np.add.reduceat((rows > 0).sum(axis=1), starts), 1)
    return np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, rows, starts, counts


def embed(params: Params, found: tuple) -> np.ndarray:
    """The input vector of each word of ``features``."""
    words, rows, starts, counts = found
    total = sum(params["grams"][rows[:, k]] for k in range(len(GRAMS)))
    return params["words"][words] + np.add.reduceat(total, starts) / counts[:, None].astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_way(params: Params, way: str, table: np.ndarray, ids: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
    """The states of one direction for windows of word numbers ``ids``; masked places reset the state."""
    hidden = params[f"{way}_state"].shape[0]
    inputs, weights = table @ params[f"{way}_in"] + params[f"{way}_bias"], params[f"{way}_state"]
    states = np.zeros((*ids.shape, hidden), np.float32)
    state = np.zeros((len(ids), hidden), np.float32)
    for t in range(ids.shape[1]) if way == "ahead" else range(ids.shape[1] - 1, -1, -1):
        given, own = inputs[ids[:, t]], state @ weights
        gates = sigmoid(given[:, :2 * hidden] + own[:, :2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(given[:, 2 * hidden:] + reset * own[:, 2 * hidden:])
        if keep is not None:
            keep.append((t, state, own, update, reset, fresh))
        state = (fresh + update * (state - fresh)) * mask[:, t, None]
        states[:, t] = state
    return states


def attend(params: Params, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Logits of the windows, with the steps that lead there."""
    inner = np.tanh(states @ params["query"])
    score = np.exp(np.clip(inner @ params["focus"], -30, 30)) * mask
    share = score / (score.sum(axis=1, keepdims=True) + 1e-9)
    pooled = np.einsum("bt,bth->bh", share, states)
    return pooled @ params["out"] + params["bias"], inner, share, pooled


def logits(params: Params, table: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """One logit for each window; a window without words gets the network's bias."""
    states = np.concatenate([run_way(params, way, table, ids, mask, None) for way in ("ahead", "back")], axis=2)
    return attend(params, states, mask)[0]


def gradients(params: Params, found: tuple, ids: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
    """Mean log loss of windows with these labels, and its gradient."""
    table, kept = embed(params, found), {"ahead": [], "back": []}
    states = np.concatenate([run_way(params, way, table, ids, mask, kept[way]) for way in kept], axis=2)
    logit, inner, share, pooled = attend(params, states, mask)
    chance = sigmoid(logit)
    loss = -np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9))
    grad = {name: np.zeros_like(value) for name, value in params.items()}

    d_logit = ((chance - labels) / len(labels)).astype(np.float32)
    grad["out"], grad["bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
    d_pooled = d_logit[:, None] * params["out"]
    d_share = np.einsum("bh,bth->bt", d_pooled, states)
    d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
    grad["focus"] = np.einsum("bt,bth->h", d_score, inner)
    d_inner = d_score[:, :, None] * params["focus"] * (1 - inner**2)
    grad["query"] = np.einsum("bth,btk->hk", states, d_inner)
    d_states = share[:, :, None] * d_pooled[:, None] + d_inner @ params["query"].T

    hidden, d_table = params["focus"].shape[0], np.zeros_like(table)
    for way, part in (("ahead", d_states[:, :, :hidden]), ("back", d_states[:, :, hidden:])):
        d_state, weights = np.zeros((len(ids), hidden), np.float32), params[f"{way}_state"]
        d_given = np.zeros((*ids.shape, 3 * hidden), np.float32)
        for t, state, own, update, reset, fresh in reversed(kept[way]):
            d_state = (d_state + part[:, t]) * mask[:, t, None]
            d_fresh = d_state * (1 - update) * (1 - fresh**2)
            d_update = d_state * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * own[:, 2 * hidden:] * reset * (1 - reset)
            d_given[:, t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_own = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            grad[f"{way}_state"] += state.T @ d_own
            d_state = d_state * update + d_own @ weights.T
        flat = d_given.reshape(-1, 3 * hidden)
        grad[f"{way}_bias"] = flat.sum(axis=0)
        grad[f"{way}_in"] = table[ids.ravel()].T @ flat
        d_table += scatter(ids.ravel(), flat @ params[f"{way}_in"].T, len(table))

    words, rows, starts, counts = found
    grad["words"] = scatter(words, d_table, BUCKETS)
    each = np.repeat(d_table / counts[:, None], np.diff(np.r_[starts, len(rows)]), axis=0)
    grad["grams"] = sum(scatter(rows[:, k], each, BUCKETS) for k in range(len(GRAMS)))
    grad["grams"][0] = 0
    return float(loss), grad


def scatter(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the values by row."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


class Adam:
    """Adaptive steps for a set of weights."""

    def __init__(self, params: Params, rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in params.items()}
        self.square = {name: np.zeros_like(value) for name, value in params.items()}

    def step(self, grad: Params) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for name, value in grad.items():
            self.mean[name] += 0.1 * (value - self.mean[name])
            self.square[name] += 0.001 * (value * value - self.square[name])
            self.params[name] -= scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-7)
