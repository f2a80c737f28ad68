"""Cutting stock by column generation, for packing pieces into sequences of one length.

The linear program chooses how often to use each pattern (a set of piece sizes
that fits a sequence) so that all pieces of the length histogram are covered by
the fewest sequences. New patterns come from a knapsack solved by dynamic
programming over the program's prices, until none promises a real gain. The
counts are then rounded down, and the few pieces left over are placed one by
one, largest first. The work depends on the number of sizes, not of pieces.
"""

from __future__ import annotations

import numpy as np

GAIN = 5e-3  # stop within this share of the best possible number of sequences


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern; ``prices[s]`` is the value of a piece of size s, sizes 0 to capacity."""
    capacity = len(prices) - 1
    value, choice = np.zeros(capacity + 1), [0] * (capacity + 1)
    behind = value[::-1]  # behind[capacity - s] is value[s]
    for space in range(1, capacity + 1):
        total = prices[1:space + 1] + behind[capacity + 1 - space:]
        k = int(total.argmax())
        if total[k] > value[space - 1]:
            value[space], choice[space] = total[k], k + 1
        else:
            value[space] = value[space - 1]
    pattern, space = np.zeros(capacity + 1, np.int64), capacity
    while space > 0:
        pattern[choice[space]] += choice[space] > 0
        space -= max(1, choice[space])
    return float(value[capacity]), pattern


def solve(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, possibly in part; ``demand[s]`` pieces have size s."""
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    patterns = np.zeros((len(sizes), capacity + 1))
    patterns[np.arange(len(sizes)), sizes] = capacity // sizes
    inverse = np.diag(1.0 / (capacity // sizes))
    cost, used = np.ones(len(sizes)), demand[sizes] / (capacity // sizes)
    while True:
        dual = cost @ inverse
        prices = np.zeros(capacity + 1)
        prices[sizes] = dual
        if dual.min() < -1e-9:  # more pieces than needed would be cheaper: allow an unfilled place
            gain, column, price = np.inf, np.zeros(capacity + 1), 0.0
            column[sizes[dual.argmin()]] = -1
        else:
            gain, column = best_pattern(prices)
            price = 1.0
        if gain <= 1 + GAIN:
            return patterns, used
        step = inverse @ column[sizes]
        ratio = np.where(step > 1e-9, used / np.maximum(step, 1e-9), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        patterns[out], cost[out] = column, price
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row


def plan(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole patterns with their counts, with places for all pieces of ``demand``."""
    left, chosen = demand.astype(np.int64).copy(), []
    if not left.any():
        return chosen
    for pattern, used in zip(*solve(left), strict=True):
        pattern, count = np.maximum(pattern, 0).astype(np.int64), int(used + 1e-6)
        if count and pattern.any():
            chosen.append((pattern, count))
    for pattern, count in chosen:
        left -= pattern * count
    room, rest = [], []
    for size in np.repeat(np.arange(len(left)), np.maximum(left, 0))[::-1].tolist():
        fits = np.flatnonzero(np.array(room) >= size)
        if not len(fits):
            room.append(len(demand) - 1)
            rest.append(np.zeros(len(demand), np.int64))
            fits = [len(room) - 1]
        room[fits[0]] -= size
        rest[fits[0]][size] += 1
    return chosen + [(pattern, 1) for pattern in rest]
