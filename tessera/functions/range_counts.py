"""Counting pairs over ranges of a sorted array without listing them."""

from __future__ import annotations

import numpy as np


def weight_below(values: np.ndarray, weights: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each ``end`` and ``bound``: the weight of those of the first ``end`` values that are less than ``bound``.

    A prefix is a few runs whose lengths are powers of two. All runs of one length are sorted together, so the
    whole costs one sort and one binary search for each power.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    bounds = np.searchsorted(values[order], bounds)
    place = np.arange(n)
    total = np.zeros(len(ends), dtype=np.int64)
    for k in range(n.bit_length()):
        asked = np.flatnonzero(ends >> k & 1)
        if not len(asked):
            continue
        keys = (place >> k) * (n + 1) + rank
        order = np.argsort(keys)
        sums = np.concatenate(([0], np.cumsum(weights[order])))
        run = (ends[asked] >> k) - 1
        total[asked] += sums[np.searchsorted(keys[order], run * (n + 1) + bounds[asked])] - sums[run << k]
    return total
