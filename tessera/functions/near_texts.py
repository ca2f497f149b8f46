"""Comparing many texts with many others inside a task: edit distances up to a small limit, a batch of pairs at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Rows that are compared at once, pairs that are listed at once, characters that are held at once.
_ROWS, _PAIRS, _CHARS = 1 << 14, 1 << 18, 1 << 22
_CELL = ["len", "seg", "h", "index_block", "probe_block"]


def bounded_distance(left: np.ndarray, right: np.ndarray, size: np.ndarray, longer: int, k: int) -> np.ndarray:
    """Edit distance of each pair of rows if it is at most ``k``, else -1.

    ``left`` and ``right`` hold one code a column. The left text has ``size`` characters, the right one ``longer`` more;
    what follows them is ignored. For each number of edits and each shift between the texts, only the furthest position is
    kept that can be reached; equal characters after it cost nothing.
    """
    pairs, width = left.shape
    column = np.arange(width, dtype=np.int32 if width > 32000 else np.int16)
    far: dict[int, np.ndarray] = {}
    out = np.full(pairs, -1, dtype=np.int32)
    differs: dict[int, np.ndarray] = {}
    for edits in range(k + 1):
        now = {}
        for shift in range(-edits, edits + 1):
            if abs(longer - shift) > k - edits:
                continue
            end = np.minimum(size, size + longer - shift)
            steps = [far[s] + more for s, more in ((shift, 1), (shift - 1, 0), (shift + 1, 1)) if s in far]
            at = np.minimum(np.maximum.reduce(steps), end) if steps else np.zeros(pairs, dtype=np.int64)
            if shift not in differs:
                differs[shift] = np.ones((pairs, width), dtype=bool)
                a, b = max(0, -shift), width - max(0, shift)
                if a < b:
                    differs[shift][:, a:b] = left[:, a:b] != right[:, a + shift:b + shift]
            stop = differs[shift] & (column >= at.astype(column.dtype)[:, None])
            first = stop.argmax(axis=1)
            first[~stop[np.arange(pairs), first]] = width
            now[shift] = np.minimum(first, end)
        # A shift that is too far from the end now was so before, and none of its neighbours needs it any more.
        far = now
        if longer in far:
            out[(out < 0) & (far[longer] == size)] = edits
    return out


def _distances(texts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """Distances of the pairs (a, b) of texts, of which b is up to ``k`` longer; texts of like length go together."""
    out = np.full(len(a), -1, dtype=np.int32)
    kind = np.ceil(np.log2(sizes[a] + 1) * 4).astype(int) * (k + 1) + sizes[b] - sizes[a]
    order = np.argsort(kind, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
        if not len(same):
            continue
        longer, width = int(sizes[b[same[0]]] - sizes[a[same[0]]]), max(int(sizes[b[same]].max()), 1)
        step = max(_CHARS // width, 1)
        for part in (same[i:i + step] for i in range(0, len(same), step)):
            rows, at = np.unique(np.concatenate([a[part], b[part]]), return_inverse=True)
            codes = np.array(texts[rows].tolist(), dtype=f"<U{width}").view(np.uint32).reshape(len(rows), width)
            if codes.max() < 256:
                codes = codes.astype(np.uint8)
            out[part] = bounded_distance(codes[at[:len(part)]], codes[at[len(part):]], sizes[a[part]], longer, k)
    return out


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the given ones, one for each id but the smallest of every component."""
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(ids))
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            rest = np.flatnonzero(root != np.arange(len(ids)))
            return ids[root[rest]], ids[rest]
        root = new


def comparing(k: int, spanning: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work on rows sorted by cell: every index row of a cell is compared with every probe row.

    ``hashes`` holds the pieces by which a pair can meet, in the same places for both sides. A pair that
    meets in several cells is compared in the one with the smallest segment number only.
    """
    segment = np.repeat(np.arange(k + 1), [2 * min(i, k - i) + 1 for i in range(k + 1)])

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for name in _CELL:
            values = table[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return new

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy().astype(bool)
        new = starts(table)
        again = ~new
        again[1:] &= (ids[1:] == ids[:-1]) & (asks[1:] == asks[:-1])
        cell = np.cumsum(new)[~again] - 1
        table = table.filter(pa.array(~again))
        ids, asks, seg, sizes = ids[~again], asks[~again], table["seg"].to_numpy(), table["n"].to_numpy().astype(np.int64)
        hashes = table["hashes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        texts = np.array(table["s"].to_pylist(), dtype=object)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        n_probe = np.bincount(cell, weights=asks).astype(np.int64)
        n_index = np.bincount(cell).astype(np.int64) - n_probe
        ends = np.cumsum(n_index * n_probe)
        for start in range(0, int(ends[-1]), _PAIRS):
            pair = np.arange(start, min(start + _PAIRS, int(ends[-1])))
            c = np.searchsorted(ends, pair, side="right")
            within = pair - (ends[c] - n_index[c] * n_probe[c])
            a, b = first[c] + within // n_probe[c], first[c] + n_index[c] + within % n_probe[c]
            # Texts of equal length find each other from both sides; one side is enough.
            keep = (sizes[b] > sizes[a]) | (ids[a] < ids[b])
            a, b = a[keep], b[keep]
            keep = segment[(hashes[a] == hashes[b]).argmax(axis=1)] == seg[a]
            a, b = a[keep], b[keep]
            distance = _distances(texts, sizes, a, b, k)
            near = distance >= 0
            left, right, distance = np.minimum(ids[a], ids[b])[near], np.maximum(ids[a], ids[b])[near], distance[near]
            if spanning:
                left, right = spanning_links(left, right)
                distance = np.zeros(len(left), dtype=np.int32)
            yield pa.record_batch({"left_id": left, "right_id": right, "distance": distance})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= _ROWS:
                table = pa.Table.from_batches(held)
                last = int(np.flatnonzero(starts(table))[-1])
                yield from found(table[:last])
                held = table[last:].combine_chunks().to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    return compare
