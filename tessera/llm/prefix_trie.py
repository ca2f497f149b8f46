"""Prefix trie of conversations: what many conversations share at their start, and the tokens that sharing saves.

1. A turn becomes a 16-byte digest of its role and text, a conversation the concatenation of its digests.
   Texts are read once and never shuffled.
2. Conversations are sorted by that path and dealt over blocks of bounded size, ties by id, so copies of one
   conversation spread over blocks as well. Neighbours' longest common prefixes (LCPs) describe the whole trie.
3. In a block, a sparse table answers the smallest LCP of any range. Every prefix of every conversation is a
   candidate: two independent binary searches in that table give the first and last conversation that start with it.
   It is a new node if it is its own first. Node totals are differences of running sums over the interval.
4. A node that reaches over a border between blocks is counted in parts, one for each block, which an
   aggregate adds up. There are no more of these than borders times the depth at the border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: Bytes of a turn's digest.
_TURN = 16
#: Turns in a block, on average.
_BLOCK_TURNS = 500_000
_WORD = r"[^\x20\x09-\x0D]+"

_PARTS = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, ends array<long>"
)
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """Sparse table: the minimum of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the ranges from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """End (excluded) of the longest range from ``start`` on whose values are all ``bound`` or more."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            fits = np.flatnonzero(end < len(level))
            fits = fits[level[end[fits]] >= bound[fits]]
            end[fits] += 1 << k
        return end


def _common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 if there is no path."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // _TURN
    x, y = (np.frombuffer(p, dtype=np.uint64, count=2 * n) for p in (a, b))
    unlike = np.flatnonzero(x != y)
    return int(unlike[0]) // 2 if len(unlike) else n


def _neighbour_lcps(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """LCP of every path but the first with the one before it."""
    shared = np.minimum(sizes[:-1], sizes[1:])
    pair = np.repeat(np.arange(len(shared)), shared)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    unlike = np.flatnonzero((turns[starts[pair] + at] != turns[starts[pair + 1] + at]).any(axis=1))
    np.minimum.at(shared, pair[unlike], at[unlike])
    return shared


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _block_nodes(table: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """Trie nodes of one block of sorted conversations, or the block's part of them.

    ``before`` and ``after`` are the LCPs over the block's borders, -1 at the ends of the whole order.
    """
    path = table["path"].cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(path.buffers()[1], dtype=np.int64)[path.offset : path.offset + len(path) + 1]
    data = path.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    turns = np.ascontiguousarray(data).view(np.uint64).reshape(-1, 2)
    starts, sizes = (offsets[:-1] - offsets[0]) // _TURN, np.diff(offsets) // _TURN
    words = _running(pc.list_flatten(table["words"]).to_numpy())
    convs = table["conv_id"].to_numpy()
    n = len(convs)

    lcps = np.concatenate(([before], _neighbour_lcps(turns, starts, sizes), [after]))
    inner = lcps[1:n]
    forward, backward, ids = RangeMinimum(inner), RangeMinimum(inner[::-1]), RangeMinimum(convs)

    def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return n - 1 - backward.reach(n - 1 - row, depth), forward.reach(row, depth)

    # Candidates: every prefix of every conversation, the empty one included. One that the row before shares is no first.
    row = np.repeat(np.arange(n), sizes + 1)
    depth = np.arange(len(row)) - np.repeat(_running(sizes + 1)[:-1], sizes + 1)
    first, last = extent(row, depth)
    new = first == row
    row, depth, last = row[new], depth[new], last[new]

    # Over the rows of a node: words that a row shares with the row before it, from the node's own turn on.
    shared = np.where(lcps[:n] > 0, words[starts + np.maximum(lcps[:n], 0)] - words[starts], 0)
    outer = words[starts[row] + np.maximum(depth - 1, 0)] - words[starts[row]]
    goes_on = lcps[row] >= depth  # only in a block's first row: the node begins in an earlier block
    repeats = last - row + goes_on
    sums = _running(shared)
    saved = sums[last + 1] - sums[row + 1] + np.where(goes_on, shared[row], 0) - repeats * outer

    # A child begins where a longer row shares exactly the node's own turns with the row before.
    branches = np.flatnonzero(sizes > lcps[:n])
    keys = np.sort((lcps[branches] + 1) * (n + 1) + branches)
    children = np.searchsorted(keys, (depth + 1) * (n + 1) + last, "right") - np.searchsorted(keys, (depth + 1) * (n + 1) + row)
    children += ~goes_on & (sizes[row] > depth)
    leaves = _running(lcps[1:] < sizes)
    leaves = leaves[last + 1] - leaves[row]

    # Conversations that end at the node are equal and come first in its interval.
    unlike = np.flatnonzero(np.append((lcps[1:n] < sizes[:-1]) | (lcps[1:n] < sizes[1:]), True))
    ends = np.where(sizes[row] == depth, unlike[np.searchsorted(unlike, row)] + 1, row)

    def is_open(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return ((first == 0) & (depth <= before)) | ((last == n - 1) & (depth <= after))

    parent_first, parent_last = extent(row, depth - 1)
    part = is_open(row, last, depth)
    parent_part = is_open(parent_first, parent_last, depth - 1) & (depth > 0)
    names: dict[int, list[bytes]] = {}

    def name(row: int, depth: int) -> bytes:
        """Digest of a prefix, the same in every block."""
        if row not in names:
            state, own = hashlib.sha256(), turns[starts[row] : starts[row] + sizes[row]]
            names[row] = [state.digest()]
            for turn in own[: max(before, after)]:
                state.update(turn.tobytes())
                names[row].append(state.digest())
        return names[row][depth]

    part_at, parent_at = np.flatnonzero(part), np.flatnonzero(parent_part)
    node, parent, end_ids = ([None] * len(row) for _ in range(3))
    for k in part_at:
        # The first conversation of the interval names the node; those of one border path share that row.
        node[k], end_ids[k] = name(int(row[k]), int(depth[k])), convs[row[k] : ends[k]]
    for k in parent_at:
        parent[k] = name(int(parent_first[k]), int(depth[k]) - 1)
    nothing = hashlib.sha256().hexdigest()
    digests = [nothing] * len(row)
    for k in np.flatnonzero((ends > row) & ~part):
        digests[k] = hashlib.sha256(",".join(map(str, convs[row[k] : ends[k]].tolist())).encode()).hexdigest()
    return pa.RecordBatch.from_pydict({
        "conv_id": ids.least(row, last), "depth": depth.astype(np.int32),
        "parent_conv_id": pa.array(ids.least(parent_first, parent_last), mask=depth == 0),
        "n_convs": last - row + 1, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": digests, "node": pa.array(node, pa.binary()), "parent": pa.array(parent, pa.binary()),
        "ends": pa.array(end_ids, pa.list_(pa.int64()))})


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block; a block may span batches."""
    now: list[pa.RecordBatch] = []

    def out() -> Iterator[pa.RecordBatch]:
        if now:
            yield _block_nodes(pa.Table.from_batches(now), now[0]["before"][0].as_py(), now[0]["after"][0].as_py())

    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            if now and now[0]["block"][0].as_py() != blocks[start]:
                yield from out()
                now = []
            now.append(batch.slice(start, stop - start))
    yield from out()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``node, end`` in order to one digest for each node; only the state of one digest is held."""
    now, state = None, hashlib.sha256()
    for batch in batches:
        found = []
        pairs = zip(batch["node"].to_pylist(), batch["end"].to_pylist())
        for node, own in groupby(pairs, key=lambda pair: pair[0]):
            text = ",".join(str(end) for _, end in own)
            if node == now:
                text = "," + text
            else:
                if now is not None:
                    found.append((now, state.hexdigest()))
                now, state = node, hashlib.sha256()
            state.update(text.encode())
        if found:
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in found], "ends_sha256": [d for _, d in found]})
    if now is not None:
        yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [state.hexdigest()]})


def _border_lcps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """LCPs of each block's first and last path with the neighbouring blocks."""
    for b in batches:
        before = map(_common_turns, b["end_before"].to_pylist(), b["low"].to_pylist())
        after = map(_common_turns, b["high"].to_pylist(), b["start_after"].to_pylist())
        yield pa.RecordBatch.from_pydict(
            {"block": b["block"], "before": pa.array(before, pa.int64()), "after": pa.array(after, pa.int64())})


def _sorted_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, words, block, before, after`` of all conversations, each block in order and in one task."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * _TURN)
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    paths, blocks = scratch_path(spark, "conversation-paths"), scratch_path(spark, "conversation-blocks")
    rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"),
    ).write.parquet(paths)
    sequences = spark.read.parquet(paths)
    n_turns = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    n_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-n_turns // _BLOCK_TURNS))
    sequences.repartitionByRange(n_blocks, "path", "conv_id").withColumn("block", F.spark_partition_id()).write.parquet(blocks)
    sequences = spark.read.parquet(blocks)

    order = Window.orderBy("block")  # one row for each block
    borders = sequences.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "*", F.lag("high").over(order).alias("end_before"), F.lead("low").over(order).alias("start_after"))
    lcps = borders.mapInArrow(_border_lcps, "block int, before long, after long")
    return sequences.join(lcps, "block").repartition(n_blocks, "block").sortWithinPartitions("block", "path", "conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of conversations.

    ``turns`` holds ``conv_id, turn, role, text``; a conversation is its turns in order of ``turn`` (null first,
    ties by role, then by digest). Ids in ``conversations`` without turns take part as empty conversations.
    A null role or text is an empty one; rows with a null ``conv_id`` are left out; other columns are ignored. A repeated
    row is a further turn. Without any conversation there is no node.

    A node of depth ``d`` stands for one sequence of ``d`` turns that conversations start with, its members.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, itself included), ``saved_tokens`` (words that needn't be
    repeated if each turn at or below the node is kept once) and ``ends_sha256`` (digest of the ids, in order and joined by
    commas, of members that end there). A task holds the digests of one block; a conversation must fit in one.
    """
    spark = turns.sparkSession
    path, merged_path = scratch_path(spark, "trie-nodes"), scratch_path(spark, "trie-border-nodes")
    _sorted_blocks(turns, conversations).mapInArrow(_nodes, _PARTS).write.parquet(path)
    nodes = spark.read.parquet(path)
    parts = nodes.filter("node is not null")
    ends = parts.select("node", F.explode("ends").alias("end")).repartition("node").sortWithinPartitions("node", "end")
    parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"),
        F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in _SUMS),
    ).join(ends.mapInArrow(_end_digests, "node binary, ends_sha256 string"), "node", "left").write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.filter("node is null").select(*columns, "parent").unionByName(
        merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*columns, "parent"))
    over_border = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv_id"))
    return whole.join(over_border, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("_parent_conv_id", "parent_conv_id")).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), *columns[2:])
