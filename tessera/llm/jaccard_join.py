"""Similarity join on word n-grams, with token unions of document groups as the filter.

1. Candidates. From ``PARTS_FROM`` % on, the range of token ids is cut into more parts than two linked sets
   can have differences, so they agree in a whole part: only one id for each part leaves a task. Texts that
   merely share a passage agree in no part, as each has tokens of its own everywhere. Parts would be too small to
   tell texts apart at lower percentages. There, tokens are ordered by how many texts use them, and sets that are
   similar enough share one of their rarest.
2. Candidates form clusters. Only documents of one cluster are compared, each distinct set once.
3. Within a cluster, similar documents are gathered in groups, and each group keeps the union of its
   members' tokens. A document's overlap with the union bounds its overlap with every member, so a
   group is opened, and its members compared exactly, only if the bound allows a link.

Large clusters are cut by set size, and then compared in pairs of blocks of bounded size. Links come out as a few edges for
each document, never as all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.selection import select_documents, split_by_ids
from tessera.llm.words import WHITE, lower, mix, split_words, text_slices
from tessera.operators.components import component_roots
from tessera.session import discard, scratch_path
from tessera.sources.tables import read_table

#: Tokens of a cluster in one block; a task compares two blocks at most.
_BLOCK_TOKENS = 400_000
#: Sets that a task remembers, so as to send the tokens of copies once.
_SEEN_SETS = 1_000_000
#: Percentage from which candidates are found by equal parts of sets.
PARTS_FROM = 88
#: Parts of fewer tokens say little; they count only for sets that have many of them.
_FEW_TOKENS = 3
#: Parts beyond the necessary ones, as a share of the possible differences.
_SPARE_PARTS = 0.08


@dataclass(frozen=True)
class Similarity:
    """Sets of ``n``-word shingles link when ``100 * intersection >= percent * union``."""

    n: int
    percent: int

    def links(self, overlap: int, sizes: int) -> bool:
        return 100 * overlap >= self.percent * (sizes - overlap)


def _size_class_width(percent: int) -> float:
    """Width of classes of set sizes, in logarithms; sets that link are in one class or in neighbouring ones."""
    return math.log(1.001 * 100 / percent)


def _shingles(similarity: Similarity, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle ids of every document of a slice, sorted, and the documents' borders among them."""
    words = split_words(lower(data), borders, WHITE)
    counts = np.diff(words.borders)
    n = similarity.n
    ids = words.ids
    for step in range(1, n):
        ids = mix(ids[:-1], words.ids[step:]) if len(ids) > 1 else ids[:0]
    own = np.maximum(counts - n + 1, 0)
    doc = np.repeat(np.arange(len(counts)), own)
    ids = ids[np.arange(len(doc)) + np.repeat(words.borders[:-1] - (np.cumsum(own) - own), own)]
    short = np.flatnonzero((counts > 0) & (counts < n))  # the whole sequence is the only shingle
    if len(short):
        whole = np.empty(len(short), dtype=np.uint64)
        for k, d in enumerate(short):
            value = np.full(1, counts[d], dtype=np.uint64)
            for w in words.ids[words.borders[d] : words.borders[d + 1]]:
                value = mix(value, np.array([w]))
            whole[k] = value[0]
        doc, ids = np.append(doc, short), np.append(ids, whole)
    order = np.lexsort((ids, doc))
    doc, ids = doc[order], ids[order]
    keep = np.ones(len(doc), dtype=bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (ids[1:] != ids[:-1])
    doc, ids = doc[keep], ids[keep]
    return ids, np.searchsorted(doc, np.arange(len(counts) + 1))


def _set_ids(ids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One id for each set, from all of its tokens."""
    sums = np.zeros(len(ids) + 1, dtype=np.uint64)
    np.cumsum(mix(ids, ids), out=sums[1:])
    return mix(sums[borders[1:]] - sums[borders[:-1]], np.diff(borders).astype(np.uint64))


def _sets(similarity: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, borders = _shingles(similarity, texts.data, texts.borders)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(texts.first_row, len(texts)),
                    "n_shingles": np.diff(borders), "node": _set_ids(ids, borders).view(np.int64)})

    return rows


def _new_sets(similarity: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, sizes and tokens of the sets of every slice, without copies that the task remembers."""
    seen: set[int] = set()
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            ids, borders = _shingles(similarity, texts.data, texts.borders)
            nodes, sizes = _set_ids(ids, borders).view(np.int64), np.diff(borders)
            new = np.zeros(len(nodes), dtype=bool)
            new[np.unique(nodes, return_index=True)[1]] = True
            new &= np.fromiter((n not in seen for n in nodes.tolist()), dtype=bool, count=len(nodes))
            if len(seen) > _SEEN_SETS:
                seen.clear()
            seen.update(nodes[new].tolist())
            yield nodes[new], sizes[new], ids[np.repeat(new, sizes)]


def _tokens(similarity: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens of every set, which copies within a task share."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sizes, tokens in _new_sets(similarity, batches):
            yield pa.RecordBatch.from_pydict({
                "token": tokens.view(np.int64), "node": np.repeat(nodes, sizes), "n_shingles": np.repeat(sizes, sizes).astype(np.int32)})

    return rows


def _part_ids(similarity: Similarity, sizes: np.ndarray, tokens: np.ndarray, up: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the parts of every set, and the sets' places, for comparison within one class of sizes.

    Sets that link have sizes of the same class or of neighbouring ones, so each set is cut once for its
    own class (``up`` 0) and once for the next (``up`` 1). All sets of a class are cut alike. Two linked sets
    agree in one part more than there are spare ones. If these are all small (or all empty), both sets have
    more small (or empty) parts than spare ones, and only such sets list them.
    """
    width = _size_class_width(similarity.percent)
    level = np.floor(np.log(np.maximum(sizes, 1)) / width).astype(np.int64) + up
    largest = np.ceil(np.exp((level + 1) * width))
    apart = np.floor(2 * largest * (100 - similarity.percent) / (100 + similarity.percent)).astype(np.int64)
    spare = np.ceil(apart * _SPARE_PARTS).astype(np.int64)
    parts = np.where((apart > 0) & (sizes > 0), apart + spare + 1, 0)  # without differences, only equal sets link
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(sizes)), parts)
    used = np.repeat(parts > 0, sizes)
    tokens, cuts = tokens[used], np.repeat(parts, sizes)[used].astype(np.uint64)
    place = ((tokens >> np.uint64(32)) * cuts >> np.uint64(32)).astype(np.int64) + np.repeat(first, sizes)[used]
    held = np.bincount(place, minlength=len(owner))  # tokens are sorted, so a part is a run of them
    ends = np.cumsum(held)
    sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
    np.cumsum(mix(tokens, tokens), out=sums[1:])
    number = (np.arange(len(owner)) - first[owner]).astype(np.uint64)
    ids = mix(mix(sums[ends] - sums[ends - held], number), level[owner].astype(np.uint64))
    few = np.bincount(owner, weights=held < _FEW_TOKENS, minlength=len(sizes)) > spare
    none = np.bincount(owner, weights=held == 0, minlength=len(sizes)) > spare
    listed = (held >= _FEW_TOKENS) | (few[owner] & (held > 0)) | none[owner]
    return ids[listed], owner[listed]


def _parts(similarity: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``part, node``; sets with the same part are candidates.

    Of the sets of a slice that share a part only the first is listed with it. The others are tied to the
    first by a part of their own, so a part that very many sets share stays small.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sizes, tokens in _new_sets(similarity, batches):
            found = [_part_ids(similarity, sizes, tokens, up) for up in (0, 1)]
            ids, node = (np.concatenate(x) for x in zip(*found))
            node = nodes[node]
            ids, first, which = np.unique(ids, return_index=True, return_inverse=True)
            again = node != node[first][which]
            ties = np.unique(np.stack([node[again], node[first][which][again]]), axis=1)
            tie = mix(ties[0].view(np.uint64), ties[1].view(np.uint64))
            yield pa.RecordBatch.from_pydict({
                "part": np.concatenate([ids, tie, tie]).view(np.int64), "node": np.concatenate([node[first], *ties])})

    return rows


def _candidates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Edges ``node, other`` that connect all sets that may link.

    From ``PARTS_FROM`` % on these are sets with an equal part, else sets with a token in common among the rarest of both.
    Sets that link have ``percent`` % of the larger one in common, so they can't differ in all of the
    rarest tokens, one more than the rest of a set. Tokens of a single set come first in the order and
    meet nothing; a text with enough of them is no candidate, whatever passages it shares.
    """
    if similarity.percent >= PARTS_FROM:
        return docs.mapInArrow(_parts(similarity), "part long, node long").select(
            "node", F.min("node").over(Window.partitionBy("part")).alias("other")).filter("node != other")
    token, node = Window.partitionBy("token"), Window.partitionBy("node")
    shared = docs.mapInArrow(_tokens(similarity), "token long, node long, n_shingles int").select(
        "*", F.count(F.lit(1)).over(token).alias("uses"), F.min("node").over(token).alias("low"),
        F.max("node").over(token).alias("high")).filter("low != high")
    ranked = shared.select("token", "node", "n_shingles", F.dense_rank().over(node.orderBy("uses", "token")).alias("place"))
    common = F.max("place").over(node)
    needed = F.expr(f"(cast(n_shingles as long) * {similarity.percent} + 99) div 100")
    rare = ranked.withColumn("common", common).filter(F.col("place") + needed <= F.col("common") + 1)
    return rare.select("node", F.min("node").over(token).alias("other")).filter("node != other")


@dataclass
class _Group:
    """Linked documents: their token sets by id, the union of these, and the smallest size."""

    ids: list[int] = field(default_factory=list)
    sets: list[np.ndarray] = field(default_factory=list)
    union: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    least: int = 1 << 62

    def add(self, ids: list[int], sets: list[np.ndarray], union: np.ndarray, least: int) -> None:
        self.ids += ids
        self.sets += sets
        self.union = np.union1d(self.union, union) if _overlap(union, self.union) < len(union) else self.union
        self.least = min(self.least, least)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets, a the smaller one."""
    if not len(b) or not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def _rarest(similarity: Similarity, sets: list[np.ndarray]) -> Iterator[list[int]]:
    """For each set, so many of its rarest tokens that any linked set has one of them among its own."""
    if not sets:
        return
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    at = 0
    for s in sets:
        own = rank[token[at : at + len(s)]]
        at += len(s)
        yield np.sort(own)[: len(s) - -(-len(s) * similarity.percent // 100) + 1].tolist()


def _links(similarity: Similarity, ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect all documents connected by links, from one token-group matrix.

    The matrix is kept by its rare tokens: each has the groups whose members count it among their rarest.
    """
    matrix: dict[int, set[int]] = {}
    groups: dict[int, _Group] = {}
    moved: dict[int, int] = {}

    def current(g: int) -> int:
        while g in moved:
            g = moved[g]
        return g

    for k, (i, tokens, rare) in enumerate(zip(ids, sets, _rarest(similarity, sets))):
        home: int | None = None
        for g in sorted({current(g) for t in rare for g in matrix.get(t, ())}):
            group = groups[g]
            bound = _overlap(tokens, group.union)
            if not similarity.links(bound, len(tokens) + max(group.least, bound)):
                continue
            for j, other in zip(group.ids, group.sets):
                small, large = (tokens, other) if len(tokens) <= len(other) else (other, tokens)
                if (similarity.links(len(small), len(small) + len(large))
                        and similarity.links(_overlap(small, large), len(small) + len(large))):
                    yield i, j
                    if home is None:
                        home = g
                    else:
                        groups[home].add(group.ids, group.sets, group.union, group.least)
                        moved[g] = home
                        del groups[g]
                    break
        if home is None:
            home = k
            groups[home] = _Group()
        groups[home].add([i], [tokens], tokens, len(tokens))
        for t in rare:
            matrix.setdefault(t, set()).add(home)


def _compare(similarity: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows arrive sorted by task; a task's rows may span batches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []

        def out() -> Iterator[pa.RecordBatch]:
            if edges := list(_links(similarity, ids, sets)):
                src, dst = zip(*edges)
                yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))))
            docs = batch.column(3).to_pylist()
            for texts in text_slices(batch.column(4)):
                tokens, borders = _shingles(similarity, texts.data, texts.borders)
                for k in range(len(texts)):
                    if (key := keys[texts.first_row + k]) != now:
                        yield from out()
                        now, ids, sets = key, [], []
                    ids.append(docs[texts.first_row + k])
                    sets.append(tokens[borders[k] : borders[k + 1]].copy())
        yield from out()

    return rows


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of ``n``-word shingles are ``percent`` % similar or more.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A text of fewer than
    ``n`` words is one shingle. Returns ``doc_id, n_shingles, component_id``: the smallest id that
    can be reached over links. Texts without words (null, empty) link with nothing and are their own
    component. Equal sets are one document to the join, however often they occur, so repeated rows
    cost nothing and get the same component. Rows with a null ``doc_id`` are left out. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be from 50 to 99")
    spark, similarity = docs.sparkSession, Similarity(n, percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    where = {k: scratch_path(spark, k) for k in ("sets", "members", "links")}
    docs.mapInArrow(_sets(similarity), "doc_id long, n_shingles long, node long").write.parquet(where["sets"])
    sets = spark.read.parquet(where["sets"])

    clusters = component_roots(_candidates(docs, similarity), "node", "other")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())

    members = sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("tokens")
    ).join(clusters.withColumnRenamed("id", "node"), "node")
    members.write.parquet(where["members"])
    members = spark.read.parquet(where["members"])
    # A small cluster is one task. In a large one only sets of like size can link, so it is cut by size first.
    width = _size_class_width(percent)
    sizes = members.groupBy("component").agg(F.sum("tokens").alias("_all"))
    size = F.floor(F.log("tokens") / width)
    sized = members.join(sizes, "component").select("doc_id", "component", "tokens", F.explode(
        F.when(F.col("_all") <= _BLOCK_TOKENS, F.array(F.lit(-1).cast("long"))).otherwise(F.array(size, size + 1))).alias("size"))
    blocks = sized.groupBy("component", "size").agg(F.ceil(F.sum("tokens") / _BLOCK_TOKENS).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = sized.join(blocks, ["component", "size"]).withColumn("own", own).select(
        "doc_id", "component", "size", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"), "own", "blocks",
    ).filter("blocks = 1 or other != own").select(
        "doc_id", "component", "size", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("pair"))
    task = ["component", "size", "pair"]
    compared, _ = split_by_ids(docs, members.select("doc_id"))
    compared.join(placed, "doc_id").select(*task, "doc_id", "text").repartition(*task).sortWithinPartitions(
        *task, "doc_id").mapInArrow(_compare(similarity), "src long, dst long").write.parquet(where["links"])

    roots = component_roots(spark.read.parquet(where["links"]))
    discard(spark, where["links"])
    first = members.select("node", "doc_id").join(
        roots.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    ).select("node", F.coalesce("component", "doc_id").alias("root"))
    alone = sets.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(
        first, "node", "left").select("node", F.coalesce("root", "least").alias("root"))
    filled = sets.filter("n_shingles > 0").join(alone, "node").select(
        "doc_id", "n_shingles", F.col("root").alias("component_id"))
    empty = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.unionByName(empty)


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest id of every class of :func:`similar_documents`.

    Columns are returned as they came. Of rows that repeat a ``doc_id`` all stay or all go; rows
    with a null ``doc_id`` or without words stay.
    """
    return select_documents(docs, similar_documents(docs, n, percent).filter("doc_id != component_id"), keep=False)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many 3-word shingles it has, and its component of texts 90 % alike."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)
