"""Sets of word n-grams of many texts at once, as sorted 64-bit ids."""

from __future__ import annotations

import numpy as np

from tessera.llm.words import WHITE, Texts, lower, mix, split_words


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, sorted, and where each text's set begins (plus the end).

    A-Z are lower-cased and words are separated by ASCII white space. A text of fewer than ``n`` words, but not
    none, has its whole sequence as its only shingle.
    """
    words = split_words(lower(texts.data), texts.borders, WHITE)
    counts = np.diff(words.borders)
    ids = words.ids
    for step in range(1, n):
        ids = mix(ids[:-1], words.ids[step:]) if len(ids) > 1 else ids[:0]
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    borders = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(borders[-1], dtype=np.uint64)
    for k in np.flatnonzero(counts):
        first, own = words.borders[k], out[borders[k] : borders[k + 1]]
        if counts[k] >= n:
            own[:] = ids[first : first + len(own)]
            own.sort()
        else:
            value = np.array([counts[k]], dtype=np.uint64)
            for word in words.ids[first : first + counts[k]]:
                value = mix(value, word[None])
            own[:] = value
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[borders[:-1][sizes > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new)))
    return out[new], kept[borders]


def set_digests(ids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """16 bytes for each set, from all of its ids in any order; rows of two 64-bit numbers."""
    out = np.empty((len(borders) - 1, 2), dtype=np.uint64)
    for side in range(2):
        sums = np.zeros(len(ids) + 1, dtype=np.uint64)
        np.cumsum(mix(ids + np.uint64(side), ids), out=sums[1:])
        out[:, side] = mix(sums[borders[1:]] - sums[borders[:-1]], np.diff(borders).astype(np.uint64))
    return out
