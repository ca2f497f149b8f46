"""How quality filters interact: what each removes, alone and after others, in every order they can run.

Each document fails some subset of the filters. Documents of the same subset are one cell, so a part of
the corpus (a language, a source) is at most ``2 ** k`` counts for ``k`` filters, which Spark adds up in
one aggregate. A walk over all subsets of filters in Gray-code order then toggles one filter at a time: every
cell counts how many active filters it fails, and joins or leaves the running survivors when that count
leaves or reaches 0. The survivors of each subset are stored, and any step of any order is the difference
of two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import permutations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Most filters in one audit; it returns every order of them.
MAX_FILTERS = 6
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def surviving(cells: dict[int, np.ndarray], k: int) -> np.ndarray:
    """Sums over the cells that no filter of a subset removes, for every subset of ``k`` filters.

    ``cells`` maps the set of failed filters, as bits, to a vector of counts. Row ``s`` of the result
    belongs to the subset with bits ``s``.
    """
    running = np.array(reduce(add, cells.values()))
    states = np.empty((1 << k, len(running)), dtype=np.int64)
    states[0] = running
    failed_now = dict.fromkeys(cells, 0)
    active = 0
    for step in range(1, 1 << k):
        toggled = step & -step
        active ^= toggled
        change = 1 if active & toggled else -1
        for mask, counts in cells.items():
            if mask & toggled:
                if not failed_now[mask]:
                    running = running - counts
                failed_now[mask] += change
                if not failed_now[mask]:
                    running = running + counts
        states[active] = running
    return states


def _steps(names: list[str], extra: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``part, cells`` to one row per part, order and step."""
    k = len(names)
    orders = np.array(list(permutations(range(k))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1).ravel()
    bits, own = bits.ravel(), orders.ravel()
    before = after - bits
    labels = np.repeat(["".join(names[f] for f in order) for order in orders], k)
    everything = (1 << k) - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0), batch.column(1).to_pylist()):
                states = surviving({c["mask"]: np.array(c["counts"], dtype=np.int64) for c in cells}, k)
                lost = states[before] - states[after]
                removed, failing = lost[:, 0], states[0, 0] - states[bits, 0]
                total = np.zeros(k, dtype=np.int64)
                np.add.at(total, own, removed)
                columns = [pa.array([part.as_py()] * len(own), pa.string()), pa.array(labels, pa.string()),
                           pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))),
                           states[after, 0], removed, failing - removed,
                           states[everything ^ bits, 0] - states[everything, 0],
                           *(lost[:, 1 + i] for i in range(extra)), total[own]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[str(i) for i in range(len(columns))])

    return rows


def filter_interactions(
    docs: DataFrame, part: Column, failures: dict[str, Column], losses: dict[str, Column] | None = None
) -> DataFrame:
    """One row per part, order of all filters and step of that order.

    ``failures`` maps a one-letter name to the condition under which a row fails that filter; ``losses``
    names further conditions to count among the rows a step removes. A null condition is false, a null
    part is the empty string. Returns ``part, filter_order, step`` and the counts ``kept`` (rows left after
    the step), ``removed``, ``redundant`` (fail the filter, but went earlier), ``unique_fails`` (fail this
    filter only), one column per loss, and ``shapley`` (removed by the filter, summed over all orders).
    A part without rows has no result, nor has an empty table. Repeated rows count each time.
    """
    losses = losses or {}
    if not 1 <= len(failures) <= MAX_FILTERS or any(len(name) != 1 for name in failures):
        raise ValueError(f"name 1 to {MAX_FILTERS} filters by one letter each")
    mask = reduce(add, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())))
    cells = docs.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
        *(F.when(lost, 1).otherwise(0).alias(f"loss{i}") for i, lost in enumerate(losses.values())),
    ).groupBy("part", "mask").agg(
        F.array(F.count(F.lit(1)), *(F.sum(f"loss{i}") for i in range(len(losses)))).alias("counts"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "counts")).alias("cells"))
    counts = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in counts)
    return parts.mapInArrow(_steps(list(failures), len(losses)), schema)


def _text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on a text alone (null: false)."""
    words = F.filter(F.split(text, _WHITE_SPACE), lambda w: w != "")
    return {
        "short": F.size(words) < 100,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "capitals": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def text_checks(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and five failures: short, repetitive, capitals, symbols, repeated.

    A text is short under 100 words, repetitive if fewer than 80 % of its words are distinct, and
    repeated if a row of smaller ``doc_id`` holds the same text; more than 10 % of its characters may not
    be capitals A-Z, and none of ``#$%&*|`` may occur. A null text is an empty one. Texts are read once
    and compared by their SHA-256 digests. A row without ``doc_id`` repeats nothing.
    """
    text = F.coalesce("text", F.lit(""))
    path = scratch_path(docs.sparkSession, "text-checks")
    docs.select("doc_id", *keep, *(c.alias(name) for name, c in _text_failures(text).items()),
                F.unhex(F.sha2(text, 256)).alias("_digest")).write.parquet(path)
    checks = docs.sparkSession.read.parquet(path)
    # Joined by id and digest, so that rows of one text that many repeat stay spread.
    first = checks.groupBy("_digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return checks.join(first, ["doc_id", "_digest"], "left").withColumn(
        "repeated", F.col("doc_id").isNotNull() & F.col("_first").isNull()).drop("_digest", "_first")


def quality_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, what five quality filters remove in each of their 120 orders.

    A to E are the checks of :func:`text_checks` in their order; also counted are removed documents labelled as good
    and as toxic. A document with several labels counts as good or toxic if any of them says so.
    """
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")).filter("good or toxic")
    checks = text_checks(read_table(spark, data_dir, "documents"), "lang").join(labels, "doc_id", "left")
    names = zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "repeated"))
    return filter_interactions(
        checks, F.col("lang"), {letter: F.col(name) for letter, name in names},
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
