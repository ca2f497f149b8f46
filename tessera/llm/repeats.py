"""Find every fixed-length window of a corpus that also starts earlier in it.

A document is a sequence of units (bytes, or words). Each position has a
bucket: an id of the ``gram`` units that start there. Buckets of longer
strings come from those of shorter ones: the bucket of 2L units pairs the
bucket at a position with the bucket L units later, so every refinement
reuses the ids of the one before.

Shipping every position would move many times the input. Each window is
therefore represented by one of its buckets, the smallest by id (the first of
equals). Equal windows choose the same offset, and neighbouring windows mostly
share their choice, so a *run* of windows with one chosen position becomes one
row. Rows meet by bucket:

* a bucket seen once: its windows occur nowhere else;
* a run whose whole content occurs earlier: all of its windows repeat;
* runs that share the bucket but not the whole content (the borders of a
  repeated passage): their windows are refined to full length and compared
  one by one.

Each task first settles what it can within its own rows and passes on one row
for each distinct content. A passage that millions of documents share thus
reaches the shuffle once a task, not once a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import WHITE, mix, split_words, text_slices
from tessera.session import scratch_path

_OPEN, _REPEATED, _REFINE = 0, 1, 2
_POSITION_BITS = 20
_BLOCK = 1 << 16
#: Rows that a task holds before it settles them and passes them on.
_FLUSH_ROWS = 250_000


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat. ``by_word``: units are words, else bytes. ``within_document``:
    an earlier start in the same document counts too, else only smaller document ids."""

    window: int
    gram: int
    by_word: bool
    within_document: bool


def _units(spec: Repeats, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``gram`` units at every position, and the documents' borders in units."""
    if spec.by_word:
        words = split_words(data, borders, WHITE)
        level, size, borders = words.ids, 1, words.borders
    else:
        if len(data) < 8:
            return np.zeros(0, dtype=np.uint64), borders
        level, size = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).copy(), 8
    while size < spec.gram:
        if len(level) <= size:
            return np.zeros(0, dtype=np.uint64), borders
        level, size = mix(level[:-size], level[size:]), size * 2
    return level, borders


def _window_ids(spec: Repeats, level: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ids of the full windows that start at the given positions."""
    out = level[at]
    for offset in [*range(spec.gram, spec.window - spec.gram, spec.gram), spec.window - spec.gram]:
        out = mix(out, level[at + offset])
    return out


def _choices(level: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the smallest of the next ``width`` ids is (the first of equals)."""
    n = len(level) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    out = np.empty(n, dtype=np.int64)
    mask = np.uint64((1 << _POSITION_BITS) - 1)
    for begin in range(0, n, _BLOCK):
        end = min(begin + _BLOCK, n)
        least = level[begin : end + width - 1] & ~mask
        least |= np.arange(len(least), dtype=np.uint64)
        size = 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        out[begin:end] = (least & mask).astype(np.int64)
        out[begin:end] += begin
    return out


def _runs(spec: Repeats, data: np.ndarray, borders: np.ndarray) -> dict[str, np.ndarray] | None:
    """One row for each run of windows of a document that share their chosen bucket."""
    level, borders = _units(spec, data, borders)
    chosen = _choices(level, spec.window - spec.gram + 1)
    if not len(chosen):
        return None
    lengths = np.diff(borders)
    ok = np.zeros(len(chosen) + 1, dtype=np.int8)
    whole = lengths >= spec.window
    np.add.at(ok, borders[:-1][whole], 1)
    np.add.at(ok, borders[1:][whole] - spec.window + 1, -1)
    ok = np.cumsum(ok[:-1]).astype(bool)
    head = ok.copy()
    head[1:] &= ~ok[:-1] | (chosen[1:] != chosen[:-1])
    tail = ok.copy()
    tail[:-1] &= ~ok[1:] | (chosen[1:] != chosen[:-1])
    first, last = np.flatnonzero(head), np.flatnonzero(tail)
    if not len(first):
        return None
    content = mix(_window_ids(spec, level, first), _window_ids(spec, level, last))
    content = mix(content, ((last - first) * (1 << 20) + chosen[first] - first).astype(np.uint64))
    row = np.searchsorted(borders, first, side="right") - 1
    return {"key": level[chosen[first]], "content": content, "row": row, "start": first - borders[row],
            "n": last - first + 1}


def _settle(spec: Repeats, rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Within one task's rows: mark repeats, and leave one open row for each bucket of mixed content."""
    order = np.lexsort((rows["start"], rows["doc"], rows["content"], rows["key"]))
    rows = {k: v[order] for k, v in rows.items()}
    n = len(order)
    new_key = np.ones(n, dtype=bool)
    new_key[1:] = rows["key"][1:] != rows["key"][:-1]
    new_content = new_key.copy()
    new_content[1:] |= rows["content"][1:] != rows["content"][:-1]
    first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    first_doc, first_start = rows["doc"][first], rows["start"][first]
    again = first_doc < rows["doc"]
    if spec.within_document:
        again |= (first_doc == rows["doc"]) & (first_start < rows["start"])
    key_of = np.cumsum(new_key) - 1
    mixed = np.bincount(key_of, weights=new_content)[key_of] > 1
    state = np.where(again, _REPEATED, np.where(mixed & ~new_key, _REFINE, _OPEN)).astype(np.int8)
    # Rows that need no partner any more are dealt out evenly instead of by their bucket.
    own = mix(rows["doc"].astype(np.uint64), rows["start"].astype(np.uint64))
    out = {"key": np.where(state == _OPEN, rows["key"], own).view(np.int64), "content": rows["content"].view(np.int64),
           "doc": rows["doc"], "start": rows["start"].astype(np.int32), "n": rows["n"].astype(np.int32),
           "state": state, "mixed": mixed, "first_doc": np.where(again, first_doc, -1),
           "first_start": np.where(again, first_start, -1).astype(np.int32)}
    back = np.empty(n, dtype=np.int64)
    back[order] = np.arange(n)  # rows of a document stay together, which compresses far better
    return {k: v[back] for k, v in out.items()}


_ROWS = ("key long, content long, doc long, start int, n int, state tinyint, mixed boolean, "
         "first_doc long, first_start int")


def _flushing(spec: Repeats, parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    held: list[dict[str, np.ndarray]] = []

    def out() -> Iterator[pa.RecordBatch]:
        rows = _settle(spec, {k: np.concatenate([h[k] for h in held]) for k in held[0]})
        for i in range(0, len(rows["key"]), 100_000):
            yield pa.RecordBatch.from_pydict({k: pa.array(v[i : i + 100_000]) for k, v in rows.items()})

    for part in parts:
        held.append(part)
        if sum(len(h["key"]) for h in held) >= _FLUSH_ROWS:
            yield from out()
            held.clear()
    if held:
        yield from out()


def _run_rows(spec: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for texts in text_slices(batch.column(1)):
                    if (found := _runs(spec, texts.data, texts.borders)) is not None:
                        found["doc"] = ids[texts.first_row + found.pop("row")]
                        yield found

        yield from _flushing(spec, parts())

    return rows


def _window_rows(spec: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each window of the runs to refine; ``content`` is the window itself."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                runs = batch.column(2)
                run_borders = runs.offsets.to_numpy().astype(np.int64) - runs.offsets[0].as_py()
                flat = runs.flatten()
                starts, counts = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                for texts in text_slices(batch.column(1)):
                    level, borders = _units(spec, texts.data, texts.borders)
                    rows_here = np.arange(texts.first_row, texts.first_row + len(texts))
                    low, high = run_borders[rows_here[0]], run_borders[rows_here[-1] + 1]
                    if low == high:
                        continue
                    row = np.repeat(np.arange(len(texts)), np.diff(run_borders[rows_here[0] : rows_here[-1] + 2]))
                    n = counts[low:high]
                    row = np.repeat(row, n)
                    start = np.repeat(starts[low:high] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    fits = start + spec.window <= np.diff(borders)[row]
                    row, start = row[fits], start[fits]
                    content = _window_ids(spec, level, borders[row] + start)
                    yield {"key": content, "content": content, "doc": ids[texts.first_row + row], "start": start,
                           "n": np.ones(len(start), dtype=np.int64)}

        yield from _flushing(spec, parts())

    return rows


def _meet(spec: Repeats, rows: DataFrame) -> DataFrame:
    """Bring the open rows of a bucket together and decide each."""
    same = Window.partitionBy("key", "content")
    bucket = Window.partitionBy("key")
    first = F.min(F.struct("doc", "start")).over(same)
    met = rows.withColumns({
        "many": (F.min("content").over(bucket) != F.max("content").over(bucket)) | F.max("mixed").over(bucket),
    }).withColumn("first", first)
    earlier = F.col("first.doc") < F.col("doc")
    if spec.within_document:
        earlier |= (F.col("first.doc") == F.col("doc")) & (F.col("first.start") < F.col("start"))
    again = (F.col("state") == _OPEN) & earlier
    state = F.when(again, _REPEATED).when((F.col("state") == _OPEN) & F.col("many"), _REFINE).otherwise(F.col("state"))
    return met.select(
        F.col("doc").alias("doc_id"), "start", "n", state.cast("int").alias("state"),
        F.when(again, F.col("first.doc")).otherwise(F.col("first_doc")).alias("first_doc"),
        F.when(again, F.col("first.start")).otherwise(F.col("first_start")).alias("first_start"),
    ).filter(F.col("state") != _OPEN)


def repeated_windows(docs: DataFrame, spec: Repeats) -> DataFrame:
    """Runs of repeated windows: ``(doc_id, start, n, first_doc, first_start)``.

    ``docs`` has ``doc_id`` (long, not null) and ``text``. Windows ``start`` to ``start + n - 1``
    of the document also start at ``first_start`` to ``first_start + n - 1`` of ``first_doc``,
    which comes earlier. Positions count units (words or bytes) from 0.
    """
    met = _meet(spec, docs.mapInArrow(_run_rows(spec), _ROWS))
    path = scratch_path(docs.sparkSession, "window-runs")
    met.write.parquet(path)
    settled = docs.sparkSession.read.parquet(path)
    open_runs = settled.filter(F.col("state") == _REFINE).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))
    windows = docs.join(open_runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_window_rows(spec), _ROWS)
    columns = ["doc_id", "start", "n", "first_doc", "first_start"]
    return settled.filter(F.col("state") == _REPEATED).select(columns).unionByName(
        _meet(spec, windows).filter(F.col("state") == _REPEATED).select(columns))
