"""Find benchmark passages in documents with a positional inverted index.

1. Benchmark texts are cut into word windows, each distinct window once.
2. One scan counts how often the benchmark's terms occur in the documents.
3. A second scan stores postings (term, document, position, and the words around it) of the terms
   that are among the two rarest of some window, where both stand at their distance. Common words get
   no postings: every window is found from its rare ones.
4. The posting lists of a window's rarest terms are intersected after subtracting each term's offset
   in the window. What is left is compared with the whole phrase: a match is exact, or it is a
   proximity match, where the rare terms stand at their distance but other words differ.

Tasks know the wanted terms, and the wanted pairs of them, from bit maps of fixed size, so nothing that is
sent to them grows with the benchmark. A pair that shares its bit with a wanted one only costs postings that
join nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.selection import select_documents
from tessera.llm.words import PUNCTUATION, lower, mix, split_words, text_slices
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Bits in a map of wanted terms or pairs; it is sent to every task as half a megabyte.
_MAP_BITS = 1 << 22
#: Rarest terms of a window whose posting lists are intersected: a first and a second one.
_PROBES = 2


def _windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            out: dict[str, list] = {"item_id": [], "phrase": [], "terms": []}
            for texts in text_slices(batch.column(1)):
                data = lower(texts.data)
                words = split_words(data, texts.borders, PUNCTUATION)
                spelled = [data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
                ids = words.ids.view(np.int64).tolist()
                for k in range(len(texts)):
                    first, last = words.borders[k : k + 2]
                    for at in range(first, max(last - size, first if last > first else last - 1) + 1):
                        out["item_id"].append(items[texts.first_row + k])
                        out["phrase"].append(b" ".join(spelled[at : min(at + size, last)]).decode())
                        out["terms"].append(ids[at : min(at + size, last)])
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array(out["item_id"], pa.string()), "phrase": pa.array(out["phrase"], pa.string()),
                "terms": pa.array(out["terms"], pa.list_(pa.int64()))})

    return rows


def _bit_map(terms: DataFrame) -> np.ndarray:
    """Packed map of the terms' lowest bits; at most ``_MAP_BITS`` numbers reach the driver."""
    bits = np.zeros(_MAP_BITS, dtype=bool)
    places = terms.select(F.expr(f"cast(term & {_MAP_BITS - 1} as int)").alias("bit")).distinct()
    bits[[r.bit for r in places.toLocalIterator()]] = True
    return np.packbits(bits)


def _wanted(packed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = (ids & np.uint64(_MAP_BITS - 1)).astype(np.int64)
    return (packed[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def _pair_ids(left: np.ndarray, right: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Ids of two terms in the order of the text and their distance; a term alone is a pair with itself at 0."""
    return mix(mix(left, right), distance.astype(np.uint64))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right, distance = (c.to_numpy() for c in batch.columns)
        yield pa.RecordBatch.from_pydict({"term": _pair_ids(left.view(np.uint64), right.view(np.uint64), distance).view(np.int64)})


def _paired(packed: np.ndarray, ids: np.ndarray, hits: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Those of the places ``hits`` that have a wanted partner before ``ends``, their texts' last words, and the partners."""
    kept = np.zeros(len(ids), dtype=bool)
    for step in range(size):
        at = hits[hits + step < ends]
        at = at[_wanted(packed, _pair_ids(ids[at], ids[at + step], np.full(len(at), step)))]
        kept[at] = kept[at + step] = True
    return np.flatnonzero(kept)


def _count_terms(packed: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in text_slices(batch.column(0)):
                ids = split_words(lower(texts.data), texts.borders, PUNCTUATION).ids
                found.append(ids[_wanted(packed, ids)])
            terms, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": n})

    return rows


def _post(packed: np.ndarray, pairs: np.ndarray, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row with the number of words for each document, and a row for each posting."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                data = lower(texts.data)
                words = split_words(data, texts.borders, PUNCTUATION)
                hits = np.flatnonzero(_wanted(packed, words.ids))
                ends = words.borders[np.searchsorted(words.borders, hits, side="right")]
                hits = _paired(pairs, words.ids, hits, ends, size)
                row = np.searchsorted(words.borders, hits, side="right") - 1
                low = np.maximum(hits - size + 1, words.borders[row])
                high = np.minimum(hits + size, words.borders[row + 1])
                around = [b" ".join([data[a:b].tobytes() for a, b in zip(words.starts[i:j], words.ends[i:j])])
                          for i, j in zip(low.tolist(), high.tolist())]
                n = len(texts)
                own = docs[texts.first_row : texts.first_row + n]
                none = np.append(np.ones(n, dtype=bool), np.zeros(len(hits), dtype=bool))
                fill = np.zeros(n, dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.append(own, own[row]),
                    "n_words": pa.array(np.append(np.diff(words.borders), np.zeros(len(hits), np.int64)), mask=~none),
                    "term": pa.array(np.append(fill, words.ids[hits].view(np.int64)), mask=none),
                    "at": pa.array(np.append(fill, hits - words.borders[row]), mask=none),
                    "before": pa.array(np.append(fill, hits - low), mask=none),
                    "around": pa.array([*[None] * n, *around], pa.binary()).cast(pa.string())})

    return rows


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of benchmark windows, and the number of words of each document.

    A window is ``size`` consecutive words of an item; an item of fewer words, but not none, is one
    window. Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

    Returns ``(doc_id, start, length, items, exact)``, with the ids of all items that have the window,
    and ``(doc_id, n_words)``, one row for each row of ``docs``. Null and empty texts have no words and
    match nothing; an empty benchmark gives no matches. Rows with a null ``doc_id`` are left out; a null
    ``item_id`` matches, but is not listed.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    where = {k: scratch_path(spark, k) for k in ("windows", "probes", "postings")}
    benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _windows(size), "item_id string, phrase string, terms array<long>"
    ).groupBy("phrase").agg(F.first("terms").alias("terms"), F.collect_set("item_id").alias("items")
                            ).withColumn("window", F.monotonically_increasing_id()).write.parquet(where["windows"])
    windows = spark.read.parquet(where["windows"])
    length = F.size("terms")
    terms = windows.select("window", "phrase", length.alias("length"), F.posexplode("terms").alias("offset", "term"))
    counts = docs.select("text").mapInArrow(_count_terms(_bit_map(terms)), "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "offset")
    terms.join(counts, "term", "left").withColumn("probe", F.row_number().over(rarest)).filter(
        F.col("probe") <= _PROBES).write.parquet(where["probes"])
    probes = spark.read.parquet(where["probes"])

    ends = [f(F.struct("offset", "term")) for f in (F.min, F.max)]
    pairs = probes.groupBy("window").agg(ends[0].alias("a"), ends[1].alias("b")).select(
        F.col("a.term").alias("left"), F.col("b.term").alias("right"), (F.col("b.offset") - F.col("a.offset")).alias("distance"))
    docs.mapInArrow(_post(_bit_map(probes), _bit_map(pairs.mapInArrow(_pairs, "term long")), size),
                    "doc_id long, n_words long, term long, at long, before long, around string"
                    ).write.parquet(where["postings"])
    postings = spark.read.parquet(where["postings"])
    # Texts are compared where the posting is, so only numbers are shuffled to intersect the lists.
    there = F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, F.col("length")), " ")
    exact = F.when(F.contains("around", "phrase"), there == F.col("phrase")).otherwise(F.lit(False))
    met = postings.filter("term is not null").join(probes, "term").filter("before >= offset").select(
        "window", "doc_id", (F.col("at") - F.col("offset")).alias("start"), exact.alias("exact"),
        (F.col("probe") == 1).alias("first"), ((F.col("probe") == 2) | (F.col("length") == 1)).alias("second"))
    matches = met.groupBy("window", "doc_id", "start").agg(
        F.bool_or("exact").alias("exact"), F.bool_or("first").alias("first"), F.bool_or("second").alias("second")
    ).filter("first and second").join(windows.select("window", "items", length.cast("long").alias("length")), "window").select(
        "doc_id", "start", "length", "items", "exact")
    return matches, postings.filter("term is null").select("doc_id", "n_words")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (sorted ids), ``n_near``.

    ``n_near`` counts proximity matches, which do not make a document contaminated. See
    :func:`benchmark_matches` for odd rows; rows that repeat a ``doc_id`` get the same result.
    """
    matches, words = benchmark_matches(docs, benchmark, size)
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))))
    hits = matches.groupBy("doc_id").agg(
        spans.alias("spans"), F.count_if(~F.col("exact")).alias("n_near"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(x["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], x["end"]).alias("end")),
        lambda a: a["n"])
    return words.join(hits.withColumn("n_hit", covered), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns as they came.

    Rows with a null ``doc_id`` stay, as do texts without words.
    """
    return select_documents(docs, contamination(docs, benchmark, size).filter("n_hit > 0"), keep=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat the benchmark, and a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
