"""Near copies by HyperMinHash: compressed sketches find candidates, full sets confirm them.

1. A set's ids are dealt over 252 buckets. Each bucket keeps its least hash in 16 bits: the number of leading
   zeros and the ten bits after the first one. An empty bucket takes over the register of another, by an order of its
   own, so that any register of two sets agrees with the probability of their Jaccard similarity.
2. Six registers make a band. Sets that agree in a band are candidates; of 42 bands, sets 85 % alike agree in none
   once in 400 million times, sets 80 % alike once in 300,000.
3. Candidates' similarity is estimated from all registers, less the agreement that compression alone brings about.
   Only pairs that may reach the threshold are confirmed, on their full sets.

Pairs of a band are never listed in full. Each set is first compared with one member of its bands. Bands whose
members are then all connected have nothing more to tell. In the others, full sets outside the largest component are
compared with the rest, within tasks of bounded memory. A task only reports links that connect components, so what it
returns grows with the number of sets, not with that of their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import set_digests, shingle_sets
from tessera.llm.words import mix, text_slices
from tessera.operators.components import component_roots
from tessera.session import scratch_path
from tessera.sources.tables import read_table

REGISTERS, BAND = 252, 6
_BITS, _MANTISSA = 52, 10
#: How far an estimate may be below the threshold: six standard deviations of it.
_MARGIN = 0.2
#: Sets with fewer shingles are always confirmed: their estimates vary more.
_SMALL = 64
#: Rounds in which each set is compared with one other.
_SINGLE_ROUNDS = 2
#: Sets of a band that a task holds, their shingles, and sets that stream past them.
_HELD, _HELD_SHINGLES, _PASSING = 2_000, 2_000_000, 20_000
#: Sets compared at once, and in how many of them a shingle is frequent.
_BLOCK, _FREQUENT = 500, 16
#: Tasks among which the partners of one set are dealt, at most.
_SLOTS = 1024

_Stream = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: For each register, the order in which it looks for another one when it is empty.
_LOOKUP = np.random.default_rng(0).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def sketches(ids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set, all 0 for an empty one."""
    n = len(borders) - 1
    hashes = mix(ids, np.full(len(ids), REGISTERS, dtype=np.uint64))
    bucket = (hashes & np.uint64(0xFFF)) % np.uint64(REGISTERS)
    owner = np.repeat(np.arange(n), np.diff(borders))
    least = np.full(n * REGISTERS, np.iinfo(np.int64).max)
    np.minimum.at(least, owner * REGISTERS + bucket.astype(np.int64), (hashes >> np.uint64(64 - _BITS)).astype(np.int64))
    filled = least < 1 << _BITS
    fraction, exponent = np.frexp(np.where(filled, least, 1).astype(np.float64))
    tail = np.maximum((2 * fraction - 1) * (1 << _MANTISSA), 0).astype(np.int64)
    registers = np.where(filled, ((_BITS - exponent) << _MANTISSA) + tail + 1, 0).astype(np.uint16).reshape(n, REGISTERS)
    filled = filled.reshape(n, REGISTERS)
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out = registers.copy()
    for step in range(REGISTERS):
        if not len(row):
            break
        source = _LOOKUP[empty, step]
        found = filled[row, source]
        out[row[found], empty[found]] = registers[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return out


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How likely registers of unlike sets of ``a`` and ``b`` elements agree because they are compressed."""
    high = 2.0 ** -np.arange(_BITS)

    def leading(size: np.ndarray) -> np.ndarray:
        load = np.maximum(size / REGISTERS, 1)[:, None]
        return (1 - high / 2) ** load - (1 - high) ** load

    return (leading(a) * leading(b)).sum(axis=1) / (1 << _MANTISSA)


def estimate(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets with registers ``x`` and ``y`` (a row each) and sizes ``a`` and ``b``."""
    chance = chance_agreement(a, b)
    return ((x == y).mean(axis=1) - chance) / (1 - chance)


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype=dtype).reshape(-1, width)


def _sets(n: int) -> _Stream:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                ids, borders = shingle_sets(texts, n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(texts.first_row, len(texts)), "n_shingles": np.diff(borders),
                    "node": _binary(set_digests(ids, borders)), "sketch": _binary(sketches(ids, borders))})

    return rows


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``band, node, n_shingles`` for every band of a sketch."""
    count = REGISTERS // BAND
    for batch in batches:
        registers = _matrix(batch["sketch"], np.uint16, REGISTERS).astype(np.uint64).reshape(-1, count, BAND)
        keys = np.broadcast_to(np.arange(count, dtype=np.uint64), registers.shape[:2])
        for k in range(BAND):
            keys = mix(keys, registers[:, :, k])
        rows = pa.array(np.repeat(np.arange(len(registers)), count))
        yield pa.RecordBatch.from_pydict({
            "band": keys.ravel().view(np.int64), "node": batch["node"].take(rows), "n_shingles": batch["n_shingles"].take(rows)})


def _likely(percent: int) -> _Stream:
    """Pairs whose estimate allows a link. Each set's row comes before those of its partners."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*before, batch]).combine_chunks()
            own = table["own"].to_numpy()
            hub = np.maximum.accumulate(np.where(own, np.arange(len(own)), 0))
            registers, sizes = _matrix(table["sketch"], np.uint16, REGISTERS), table["n_shingles"].to_numpy()
            close = estimate(registers, registers[hub], sizes, sizes[hub]) >= percent / 100 - _MARGIN
            close |= np.minimum(sizes, sizes[hub]) < _SMALL
            yield from table.select(["node", "other"]).filter(pa.array(close & ~own)).to_batches()
            before = table.slice(int(hub[-1]), 1).to_batches()

    return rows


def _linked(n: int, percent: int) -> _Stream:
    """Pairs that link, by their full sets. Each set's row comes before those of its partners."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            own, links = batch["own"].to_pylist(), np.zeros(len(batch), dtype=bool)
            for texts in text_slices(batch["text"]):
                ids, borders = shingle_sets(texts, n)
                for k in range(len(texts)):
                    tokens = ids[borders[k] : borders[k + 1]]
                    if own[texts.first_row + k]:
                        hub = tokens.copy()
                        continue
                    at = np.searchsorted(hub, tokens)
                    both = int(np.count_nonzero(hub[np.minimum(at, len(hub) - 1)] == tokens))
                    links[texts.first_row + k] = 100 * both >= percent * (len(hub) + len(tokens) - both)
            yield batch.select(["node", "other"]).filter(pa.array(links))

    return rows


def _compare(pairs: DataFrame, values: DataFrame, test: _Stream) -> DataFrame:
    """Pairs ``node, other`` that pass ``test`` on the values of both.

    A set that many are compared with is sent once to each of up to 1024 tasks, which its partners then stream through.
    """
    dealt = pairs.select("node", "other", F.pmod(F.xxhash64("other"), F.lit(_SLOTS)).alias("slot"))
    hubs = dealt.select("node", F.col("node").alias("other"), "slot").distinct()
    rows = dealt.withColumn("own", F.lit(False)).unionByName(hubs.withColumn("own", F.lit(True)))
    return rows.join(values.withColumnRenamed("node", "other"), "other").repartition("node", "slot").sortWithinPartitions(
        "node", "slot", F.desc("own")).mapInArrow(test, "node binary, other binary")


def _components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component of each node, in bands that still join several components."""
    roots = component_roots(links, "node", "other").withColumnRenamed("id", "node")
    placed = members.join(roots, "node", "left").select(
        "band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    return placed.join(several.select("band"), "band", "left_semi")


def _one_partner(members: DataFrame, turn: int) -> DataFrame:
    """For each node, one partner from its bands in another component: the first by an order that each turn changes."""
    order = F.struct(F.xxhash64("component", F.lit(turn)).alias("key"), F.xxhash64("node", F.lit(turn)).alias("sub"), "component", "node")
    ends = members.groupBy("band").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    other = F.when(F.col("first.component") != F.col("component"), F.col("first")).otherwise(F.col("last"))
    return members.join(ends, "band").withColumn("other", other).filter("other.component != component").groupBy(
        "node").agg(F.min("other").alias("other")).select(F.col("other.node").alias("node"), F.col("node").alias("other"))


@dataclass
class _Sets:
    """Shingles of some sets, where each set begins (plus the end), and their nodes and components."""

    ids: np.ndarray
    borders: np.ndarray
    nodes: list[bytes]
    components: list[bytes]


class _Held:
    """Sets whose intersections with many others are counted at once.

    Places of rare shingles are looked up; frequent ones, which near copies share, are counted by a matrix product.
    """

    def __init__(self, sets: _Sets):
        self.sets = sets
        self._known, code, self._counts = np.unique(sets.ids, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets.nodes)), np.diff(sets.borders))
        self._owner = owner[np.argsort(code, kind="stable")]
        self._first = np.cumsum(self._counts) - self._counts
        self._frequent = self._counts > _FREQUENT
        self._column = np.cumsum(self._frequent) - 1
        self._matrix = self._cells(owner, code, len(sets.nodes))

    def _cells(self, row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, np.count_nonzero(self._frequent)), dtype=np.float32)
        frequent = self._frequent[code]
        out[row[frequent], self._column[code[frequent]]] = 1
        return out

    def common(self, other: _Sets) -> np.ndarray:
        """How many shingles each of the other sets (rows) has in common with each held one."""
        held, n = len(self.sets.nodes), len(other.nodes)
        code = np.minimum(np.searchsorted(self._known, other.ids), len(self._known) - 1)
        found = self._known[code] == other.ids
        row, code = np.repeat(np.arange(n), np.diff(other.borders))[found], code[found]
        rare = ~self._frequent[code]
        times, first = self._counts[code[rare]], self._first[code[rare]]
        ends = np.cumsum(times)
        at = np.arange(times.sum()) + np.repeat(first - ends + times, times)
        both = np.bincount(np.repeat(row[rare], times) * held + self._owner[at], minlength=n * held).reshape(n, held)
        if self._matrix.shape[1]:
            both += (self._cells(row, code, n) @ self._matrix.T).astype(np.int64)
        return both


class _Group:
    """Sets of one band that a task holds, and the components that its links have connected so far."""

    def __init__(self, percent: int):
        self._percent = percent
        self._held: list[_Held] = []
        self._numbers: dict[bytes, int] = {}
        self._above: list[int] = []

    def _root(self, number: int) -> int:
        while self._above[number] != number:
            self._above[number] = number = self._above[self._above[number]]
        return number

    def _roots(self, sets: _Sets) -> np.ndarray:
        for component in sets.components:
            if component not in self._numbers:
                self._numbers[component] = len(self._above)
                self._above.append(len(self._above))
        return np.array([self._root(self._numbers[c]) for c in sets.components])

    def hold(self, sets: _Sets) -> None:
        self._held.append(_Held(sets))

    def connect(self, sets: _Sets) -> Iterator[tuple[bytes, bytes]]:
        """Links of ``sets`` with held ones that connect components; one for each two components at most."""
        sizes = np.diff(sets.borders)
        for held in self._held:
            roots, others = self._roots(sets), self._roots(held.sets)
            if (roots == roots[0]).all() and (others == roots[0]).all():
                continue
            both = held.common(sets)
            links = 100 * both >= self._percent * (sizes[:, None] + np.diff(held.sets.borders) - both)
            row, column = np.nonzero(links & (roots[:, None] != others))
            for k in np.unique(roots[row] * len(self._above) + others[column], return_index=True)[1]:
                a, b = self._root(roots[row[k]]), self._root(others[column[k]])
                if a != b:
                    self._above[a] = b
                    yield sets.nodes[row[k]], held.sets.nodes[column[k]]


def _connecting(n: int, percent: int) -> _Stream:
    """Links between components of a band. A group's ``held`` rows come first and stay in memory; the others stream past them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group = None, _Group(percent)
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("band", "chunk", "slot", "held")])
            nodes, components = batch["node"].to_pylist(), batch["component"].to_pylist()
            found: list[tuple[bytes, bytes]] = []
            for texts in text_slices(batch["text"]):
                ids, borders = shingle_sets(texts, n)
                own = keys[texts.first_row : texts.first_row + len(texts)]
                changes = np.flatnonzero((own[1:] != own[:-1]).any(axis=1)) + 1
                cuts = np.union1d(np.append(changes, len(own)), np.arange(0, len(own), _BLOCK)).tolist()
                for start, stop in zip(cuts, cuts[1:]):
                    rows = slice(texts.first_row + start, texts.first_row + stop)
                    sets = _Sets(ids[borders[start] : borders[stop]], borders[start : stop + 1] - borders[start], nodes[rows], components[rows])
                    *key, held = own[start].tolist()
                    if key != now:
                        now, group = key, _Group(percent)
                    if held:
                        group.hold(sets)
                    if not held or key[2] == 0:
                        found += group.connect(sets)
            if found:
                ends, others = zip(*found)
                yield pa.RecordBatch.from_pydict({"node": pa.array(ends, pa.binary()), "other": pa.array(others, pa.binary())})

    return rows


def _all_partners(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect the components of each band.

    Sets outside a band's largest component are dealt into chunks that a task can hold, and compared with each other
    there. Sets of the largest component stream past every chunk, the others past the chunks before their own.
    """
    counts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    main = F.max(F.struct("n", "component", "size"))
    bands = counts.groupBy("band").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")).select(
        "band", F.col("main.component").alias("main"), F.ceil(F.col("n") / _PASSING).alias("slots"),
        F.ceil(F.greatest((F.col("n") - F.col("main.n")) / _HELD, (F.col("size") - F.col("main.size")) / _HELD_SHINGLES)).alias("chunks"))
    dealt, zero = F.xxhash64("node"), F.lit(0).cast("long")
    placed = members.join(bands, "band").withColumn("outside", F.col("component") != F.col("main")).withColumn(
        "own", F.when(F.col("outside"), F.pmod(dealt, "chunks")).otherwise(F.col("chunks")))
    passing = placed.filter("own > 0").withColumn("slot", F.pmod(dealt, "slots")).withColumn(
        "chunk", F.explode(F.sequence(zero, F.col("own") - 1))).withColumn("held", F.lit(False))
    held = placed.filter("outside").withColumn("chunk", F.col("own")).withColumn(
        "slot", F.explode(F.sequence(zero, F.col("slots") - 1))).withColumn("held", F.lit(True))
    columns = ["band", "chunk", "slot", "held", "node", "component"]
    return held.select(columns).unionByName(passing.select(columns)).join(texts, "node").repartition(
        "band", "chunk", "slot").sortWithinPartitions("band", "chunk", "slot", F.desc("held")).mapInArrow(
        _connecting(n, percent), "node binary, other binary")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of ``n``-word shingles are ``percent`` % similar or more.

    Returns ``doc_id, n_shingles, component_id`` for each row: the size of its set and the smallest id that
    can be reached over links. Texts without words (null, empty) link with nothing. Equal sets are one to the
    search, however often they occur, and get the same component. Rows with a null ``doc_id`` are left out; columns
    other than ``doc_id`` and ``text`` are ignored. An empty table has an empty result.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    sets = stored("sets", docs.mapInArrow(_sets(n), "doc_id long, n_shingles long, node binary, sketch binary"))
    nodes = stored("distinct-sets", sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("s")).select("node", "s.*"))
    bands = nodes.select("node", "n_shingles", "sketch").mapInArrow(_bands, "band long, node binary, n_shingles long")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    members = stored("bands", bands.join(shared, "band"))
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    texts = stored("candidate-texts", docs.join(wanted, "doc_id").select("node", "text"))
    values = nodes.select("node", "n_shingles", "sketch")

    links_path = scratch_path(spark, "links")
    schema = "node binary, other binary"
    spark.createDataFrame([], schema).write.parquet(links_path)
    for turn in range(_SINGLE_ROUNDS + 1):
        members = stored("open-bands", _components(members.select("band", "node", "n_shingles"), spark.read.schema(schema).parquet(links_path)))
        if members.isEmpty():
            break
        if turn < _SINGLE_ROUNDS:
            found = _compare(_compare(_one_partner(members, turn), values, _likely(percent)), texts, _linked(n, percent))
        else:
            found = _all_partners(members, texts, n, percent)
        found.write.mode("append").parquet(links_path)

    roots = component_roots(spark.read.schema(schema).parquet(links_path), "node", "other").withColumnRenamed("id", "node")
    placed = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = placed.join(least, "component").select("node", "component_id")
    return sets.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many 3-word shingles it has, its class of texts 85 % alike, and whether it is kept for it."""
    return near_copies(read_table(spark, data_dir, "documents"), n=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
