"""Suffix arrays of joined texts, in numpy, for finding long repeated strings."""

from __future__ import annotations

import numpy as np

STRETCH = 64


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, in byte order; zeros follow the end."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    total = np.zeros(len(text), np.uint64)
    for k in range(8):
        total = total << np.uint64(8) | padded[k:len(text) + k]
    return total


def groups(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index where each one's run of equal keys starts."""
    return np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], np.arange(len(keys)), 0))


def suffix_array(words: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of the text from there on, as far as its first ``length`` bytes decide.

    Larsson and Sadakane's refinement: places are ranked by their first eight
    bytes, then by their own rank and that of the place behind those bytes,
    which doubles the length each time. Only places whose rank is still shared
    are sorted again.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.empty(count + 1, np.int64)
    rank[order], rank[count] = groups(words[order]), -1
    done = 8
    while done < length:
        ranked = rank[order]
        shared = np.flatnonzero((np.r_[ranked[1:], -1] == ranked) | (np.r_[-1, ranked[:-1]] == ranked))
        if not len(shared):
            break
        places = order[shared]
        keys = ranked[shared] * (count + 2) + rank[np.minimum(places + done, count)] + 1
        within = np.argsort(keys, kind="stable")
        places, keys = places[within], keys[within]
        order[shared] = places
        rank[places] = shared[groups(keys)]  # a run of equal keys lies side by side in the order
        done *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each place in the order shares with the one before it, up to ``limit``.

    Kasai's rule: the next place of the text shares at least one byte less than
    this one with its own predecessor, so nothing is compared twice. The text is
    cut into stretches that advance side by side.
    """
    count = len(order)
    before = np.full(count, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded, shared = np.r_[words, np.zeros(limit + 8, np.uint64)], np.zeros(count, np.int64)
    starts = np.arange(0, count, STRETCH)
    length = np.zeros(len(starts), np.int64)
    for step in range(STRETCH):
        places = starts[starts + step < count] + step
        length = np.maximum(length[:len(places)] - 1, 0)
        active = np.flatnonzero(before[places] >= 0)
        length[before[places] < 0] = 0
        while len(active):
            at = length[active]
            differ = padded[places[active] + at] ^ padded[before[places[active]] + at]
            equal = sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
            length[active] = np.minimum(at + equal, limit)
            active = active[(equal == 8) & (length[active] < limit)]
        shared[places] = length
    return shared[order]
