"""Remove passages that occur in an earlier document, located by Aho-Corasick automata.

1. Confirm: window fingerprints tell which word windows start in a document with a smaller id,
   and where (:mod:`tessera.llm.repeats`). Neighbouring windows join to whole passages.
2. Read each distinct passage once from the document that has it first.
3. Compile the passages into automata, sharded with the documents: an automaton holds the
   passages of a bounded run of documents, so its size does not grow with the corpus.
4. Stream every document through its automaton. What is removed is what the automaton locates,
   so texts are compared in full and a fingerprint collision removes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeats import Repeats, repeated_windows
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Characters of passages in one automaton (a single longer document gets its own).
_AUTOMATON_CHARS = 1_000_000


def _words(text: pa.Scalar) -> list[bytes]:
    """Words between ASCII white space; other white space is part of a word."""
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def _join_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: neighbouring runs with the same origin become one passage."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(1)
            doc = np.repeat(batch.column(0).to_numpy(), np.diff(runs.offsets.to_numpy()))
            start, n, first_doc, first_start = (c.to_numpy().astype(np.int64) for c in runs.flatten().flatten())
            shift = first_start - start
            order = np.lexsort((start, shift, first_doc, doc))
            doc, start, n, first_doc, shift = (x[order] for x in (doc, start, n, first_doc, shift))
            head = np.ones(len(doc), dtype=bool)
            head[1:] = ((doc[1:] != doc[:-1]) | (first_doc[1:] != first_doc[:-1]) | (shift[1:] != shift[:-1])
                        | (start[1:] > start[:-1] + n[:-1]))
            heads = np.flatnonzero(head)
            tails = np.append(heads[1:], len(doc)) - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc[heads], "first_doc": first_doc[heads], "at": (start + shift)[heads],
                "words": (start + n)[tails] - start[heads] + window - 1} if len(doc) else
                {k: pa.array([], pa.int64()) for k in ("doc_id", "first_doc", "at", "words")})

    return rows


def _read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the passages that a document is the first to have."""
    for batch in batches:
        out: dict[str, list] = {"first_doc": [], "at": [], "words": [], "passage": []}
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            words = _words(text)
            for span in spans:
                piece = words[span["at"] : span["at"] + span["words"]]
                if len(piece) == span["words"]:
                    for k, v in (("first_doc", doc), *span.items(), ("passage", b" ".join(piece))):
                        out[k].append(v)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "passage" else pa.int64()) for k, v in out.items()})


def _automaton(passages: dict[bytes, int]) -> ahocorasick.Automaton | None:
    """Finds passages between word borders, with the first document of each; bytes stand for characters."""
    if not passages:
        return None
    out = ahocorasick.Automaton()
    for passage, first_doc in passages.items():
        out.add_word(f" {passage.decode('latin-1')} ", (len(passage) + 2, first_doc))
    out.make_automaton()
    return out


def _located(doc: int, words: list[bytes], automaton: ahocorasick.Automaton) -> np.ndarray:
    """Which words lie in an occurrence of any passage of an earlier document."""
    hits = np.zeros(len(words) + 1, dtype=np.int64)
    ends = np.cumsum([0, *(len(w) + 1 for w in words)])  # where the space after each word is
    for end, (length, first_doc) in automaton.iter(f" {b' '.join(words).decode('latin-1')} "):
        if first_doc < doc:
            hits[np.searchsorted(ends, end - length + 1)] += 1
            hits[np.searchsorted(ends, end)] -= 1
    return np.cumsum(hits[:-1]) > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = batch.column(2)
        sizes = [sum(len(p["passage"]) for p in ps.as_py()) if ps.is_valid else 0 for ps in passages]
        begin = 0
        while begin < len(batch):
            end, total = begin + 1, sizes[begin]
            while end < len(batch) and total + sizes[end] <= _AUTOMATON_CHARS:
                total += sizes[end]
                end += 1
            known: dict[bytes, int] = {}
            for p in (p for i in range(begin, end) if sizes[i] for p in passages[i].as_py()):
                known[p["passage"]] = min(p["first_doc"], known.get(p["passage"], p["first_doc"]))
            automaton = _automaton(known)
            kept, n_words, n_removed = [], [], []
            for doc, text in zip(batch.column(0)[begin:end].to_pylist(), batch.column(1)[begin:end]):
                words = _words(text)
                if automaton is None:
                    left = words
                else:
                    left = [w for w, gone in zip(words, _located(doc, words, automaton).tolist()) if not gone]
                kept.append(b" ".join(left))
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[begin:end], "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})
            begin = end


def remove_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """Cut every word covered by ``window`` consecutive words that also start in an earlier document.

    Words are separated by ASCII white space and compared unchanged; earlier means a smaller
    ``doc_id``. Windows are judged on the input, so the first copy of a passage stays whole.

    Returns ``doc_id, kept`` (remaining words joined by single spaces), ``n_words, n_removed``.
    A null or empty text has no words; an empty table gives an empty result. Rows with a null
    ``doc_id`` have no place in the order and are left out. Rows that repeat a ``doc_id`` are one
    document and never remove each other. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    found = repeated_windows(docs, Repeats(window, gram, by_word=True, within_document=False))
    path = scratch_path(docs.sparkSession, "passages")
    found.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "first_doc", "first_start")).alias("runs")
    ).mapInArrow(_join_windows(window), "doc_id long, first_doc long, at long, words long").write.parquet(path)
    asked = docs.sparkSession.read.parquet(path)
    origins = asked.select("first_doc", "at", "words").distinct().groupBy("first_doc").agg(
        F.collect_list(F.struct("at", "words")).alias("spans")).withColumnRenamed("first_doc", "doc_id")
    passages = docs.join(origins, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        _read_passages, "first_doc long, at long, words long, passage binary"
    ).dropDuplicates(["first_doc", "at", "words", "passage"])
    wanted = asked.join(passages, ["first_doc", "at", "words"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("first_doc", "passage")).alias("passages"))
    return docs.join(wanted, "doc_id", "left").select("doc_id", "text", "passages").mapInArrow(
        _remove, "doc_id long, kept string, n_words long, n_removed long")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 50 words that an earlier document has, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
