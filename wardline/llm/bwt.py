"""Burrows-Wheeler transforms of string sets, and their merge by interleave refinement.

A set of strings is one byte array with byte 0 behind each string, read in a ring. The
transform lists, for every suffix in sorted order, what stands before it. Two transforms
merge without sorting suffixes again: once their suffixes are interleaved by their first h
symbols, a stable sort of the preceding ones interleaves them by more. The same step
tells where neighbouring suffixes begin to differ, so that suffixes that share their
first symbols lie together as one interval.

All of this works on grams of ``STEP`` symbols, so each refinement adds that many at once.
"""

from __future__ import annotations

import numpy as np

STEP = 5


def grams(shards: list[np.ndarray]) -> list[np.ndarray]:
    """The gram that starts at every position, numbered in sorted order across all shards."""
    keys = []
    for symbols in shards:
        ring = np.concatenate([symbols, np.resize(symbols, STEP)] if len(symbols) else [symbols])
        key = np.zeros(len(symbols), np.uint64)
        for i in range(STEP):
            key = (key << np.uint64(8)) | ring[i:i + len(symbols)]
        keys.append(key)
    names, number = np.unique(np.concatenate(keys), return_inverse=True)
    return np.split(number.astype(np.min_scalar_type(len(names))), np.cumsum([len(k) for k in keys])[:-1])


def suffix_order(gram: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` symbols."""
    return np.lexsort([np.roll(gram, -at) for at in reversed(range(0, depth, STEP))])


def transform(gram: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The gram before each suffix."""
    return np.roll(gram, STEP)[order]


def merge(left: np.ndarray, right: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(which suffixes of the merged order are the right one's, the interval each lies in).

    Suffixes lie in the same interval if their first ``depth`` symbols are equal;
    ``depth`` is a multiple of ``STEP``.
    """
    from_right = np.zeros(len(left) + len(right), bool)
    from_right[len(left):] = True
    interval = np.zeros(len(from_right), np.int32)
    before = np.empty(len(from_right), left.dtype)
    for _ in range(0, depth, STEP):
        before[np.flatnonzero(~from_right)], before[np.flatnonzero(from_right)] = left, right
        order = np.argsort(before, kind="stable")
        from_right, gram, interval = from_right[order], before[order], interval[order]
        new = (gram[1:] != gram[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(new, out=interval[1:])
    return from_right, interval
