"""Remove byte strings that occur earlier in the corpus, by bucket-pointer refinement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeats import Repeats, repeated_windows
from tessera.sources.tables import read_table


def _cut(length: int) -> object:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer() if text.is_valid else b""
                cuts = _merged(runs.values, length, len(data)) if runs.is_valid else []
                view, at, parts = memoryview(data), 0, []
                for begin, end in cuts:
                    parts.append(view[at:begin])
                    at = end
                kept.append(b"".join([*parts, view[at:]]))
                removed.append(len(data) - len(kept[-1]))
                spans.append([{"start": b, "end": e} for b, e in cuts])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            })

    return rows


def _merged(runs: pa.StructArray, length: int, size: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the runs' windows."""
    begin = runs.field(0).to_numpy().astype(np.int64)
    end = np.minimum(begin + runs.field(1).to_numpy() - 1 + length, size)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    head = np.ones(len(begin), dtype=bool)
    head[1:] = begin[1:] > end[:-1]
    heads = np.flatnonzero(head)
    return list(zip(begin[heads].tolist(), end[np.append(heads[1:] - 1, len(end) - 1)].tolist()))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at an earlier byte of the same
    document. Strings never cross documents and are judged on the input. Buckets of 8 bytes are
    refined to 16 and 32 by the buckets of later offsets, then to the full length where needed.

    Returns ``doc_id, kept`` (binary; may split a character), ``n_bytes, n_removed, removed``
    (list of byte ranges). A null text counts as empty; an empty table gives an empty result.
    Rows with a null ``doc_id`` have no place in the order and are left out. Rows that repeat a
    ``doc_id`` count as one document: ranges found for the id are cut from each of its rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if gram not in (8, 16, 32, 64) or length < gram:
        raise ValueError("gram must be 8, 16, 32 or 64, and at most length")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    found = repeated_windows(docs, Repeats(length, gram, by_word=False, within_document=True))
    runs = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(length),
        "doc_id long, kept binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, what was cut as a repeat of 100 bytes or more, and a digest of the rest."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
