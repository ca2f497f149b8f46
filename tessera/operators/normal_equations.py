"""Per-group sufficient statistics of a linear model in one distributed pass.

Each task folds its Arrow batches into running NumPy sums per group
(``n, sum b, b'b, sum a, A'b`` and the upper triangle of ``A'A``). It emits
them packed into one vector, cut into short arrays. The arrays of all tasks
are then added part by part, so a group that holds a third of all rows is
still summed by every task in parallel, wide matrices are added by many
tasks, and nothing that grows with the row count is gathered in one place.
Only the final statistics (size fixed by the width D) are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numbers in one shuffled array: adding the partial sums of 1,000 tasks then takes 32 MB at most.
PART_LENGTH = 4096

# Numbers that a task holds for its groups before it passes their sums on and starts anew (128 MB).
HELD_NUMBERS = 1 << 24


def _rows_by_group(batch: pa.RecordBatch, by: list[str]) -> list[tuple[tuple, np.ndarray | slice]]:
    """The batch's groups: the values of ``by`` (nulls are a value) and the positions of their rows."""
    code = np.zeros(batch.num_rows, dtype=np.int64)
    for name in by:
        values = batch.column(name).dictionary_encode(null_encoding="encode")
        code = code * len(values.dictionary) + values.indices.to_numpy()
        code = np.unique(code, return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.diff(code[order], prepend=-1))
    parts = [slice(None)] if len(starts) == 1 else np.split(order, starts[1:])
    return [(tuple(batch.column(c)[int(order[at])].as_py() for c in by), rows) for at, rows in zip(starts, parts)]


def _list_column(vectors: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(v) for v in vectors])
    return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(np.concatenate(vectors)))


def _partial_sums(by: list[str], features: str, label: str):
    """Task side: ``(by..., dim, part, sums)`` rows for every group that the task has met."""

    def packed(groups: dict, dim: int, key_types: dict) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(dim)
        for key, (sums, gram) in groups.items():
            vector = np.concatenate([sums, gram[upper]])
            parts = [vector[at:at + PART_LENGTH] for at in range(0, len(vector), PART_LENGTH)]
            # Key columns keep the input's Arrow types, as the declared schema expects.
            cols = {c: pa.array([v] * len(parts), type=key_types[c]) for c, v in zip(by, key)}
            cols["dim"] = pa.array([dim] * len(parts), type=pa.int32())
            cols["part"] = pa.array(range(len(parts)), type=pa.int32())
            cols["sums"] = _list_column(parts)
            yield pa.RecordBatch.from_pydict(cols)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        dim, key_types = None, {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch.column(features)
            widths = np.diff(lists.offsets.to_numpy())
            if dim is None:
                dim = int(widths[0])
                key_types = {c: batch.schema.field(c).type for c in by}
            if np.any(widths != dim):
                raise ValueError("feature vectors differ in width")
            x = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, dim)
            y = np.asarray(batch.column(label).to_numpy(zero_copy_only=False), dtype=float)
            for key, rows in _rows_by_group(batch, by):
                xs, ys = x[rows], y[rows]
                sums = np.concatenate([[len(ys), ys.sum(), ys @ ys], xs.sum(axis=0), ys @ xs])
                if key in groups:
                    groups[key][0] += sums
                    groups[key][1] += xs.T @ xs
                else:
                    groups[key] = [sums, xs.T @ xs]
            if len(groups) > max(1, HELD_NUMBERS // (dim * dim + 1)):
                yield from packed(groups, dim, key_types)
                groups = {}
        if groups:
            yield from packed(groups, dim, key_types)

    return fold


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the equal parts of one group that different tasks have sent."""
    first, total = None, 0.0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if first is None:
            first = batch.slice(0, 1)
        if np.any(batch.column("dim").to_numpy() != first.column("dim")[0].as_py()):
            raise ValueError("feature vectors differ in width")
        total = total + batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
    at = first.schema.get_field_index("sums")
    yield first.set_column(at, "sums", _list_column([total]))


def _unpack_parts(by: list[str]):
    """Put the summed parts of one group together and mirror the triangle."""

    def unpack(table: pa.Table) -> pa.Table:
        table = table.sort_by("part").combine_chunks()
        dim = table.column("dim")[0].as_py()
        vector = np.concatenate([part.values.to_numpy() for part in table.column("sums")])
        gram = np.zeros((dim, dim))
        gram[np.triu_indices(dim)] = vector[3 + 2 * dim:]
        gram += np.triu(gram, 1).T
        cols = {c: table.column(c).slice(0, 1) for c in by}
        cols["n"] = pa.array([int(vector[0])], type=pa.int64())
        cols["sum_b"] = pa.array(vector[1:2])
        cols["btb"] = pa.array(vector[2:3])
        cols["sum_a"] = _list_column([vector[3:3 + dim]])
        cols["atb"] = _list_column([vector[3 + dim:3 + 2 * dim]])
        cols["gram_flat"] = _list_column([gram.ravel()])
        cols["dim"] = pa.array([dim], type=pa.int32())
        return pa.table(cols)

    return unpack


def usable_rows(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Rows with a non-null feature vector and a non-null label."""
    return df.filter(F.col(features).isNotNull() & F.col(label).isNotNull())


def gram_statistics(
    df: DataFrame,
    by: list[str] | tuple[str, ...] = (),
    features: str = "features",
    label: str = "label",
) -> DataFrame:
    """One row per group: ``n, sum_b, btb, sum_a, atb, gram_flat`` (row-major D*D), ``dim``.

    Rows must already be usable (see :func:`usable_rows`) and of one width,
    whatever it is. Repeated rows count each time; no rows give no groups.
    The width is read inside the tasks, so the table is scanned once.
    """
    by = list(by)
    rows = df.select(
        *by, F.col(features).cast("array<double>").alias(features), F.col(label).cast("double").alias(label)
    )
    keys = [rows.schema[c] for c in by]
    numbers = T.ArrayType(T.DoubleType())
    parts = T.StructType(
        keys + [T.StructField("dim", T.IntegerType()), T.StructField("part", T.IntegerType()), T.StructField("sums", numbers)]
    )
    statistics = T.StructType(
        keys
        + [T.StructField("n", T.LongType()), T.StructField("sum_b", T.DoubleType()), T.StructField("btb", T.DoubleType())]
        + [T.StructField(c, numbers) for c in ("sum_a", "atb", "gram_flat")]
        + [T.StructField("dim", T.IntegerType())]
    )
    partial = rows.mapInArrow(_partial_sums(by, features, label), parts)
    summed = partial.groupBy(*by, "part").applyInArrow(_add_parts, parts)
    return summed.groupBy(*by).applyInArrow(_unpack_parts(by), statistics)


def normal_equations(
    df: DataFrame, by: list[str] | tuple[str, ...] = (), features: str = "features", label: str = "label"
) -> DataFrame:
    """Gram matrix (as rows), cross products, count and label energy per group."""
    stats = gram_statistics(usable_rows(df, features, label), by, features, label)
    dim = F.col("dim")
    rows_of = F.transform(
        F.sequence(F.lit(0), dim - 1), lambda i: F.slice("gram_flat", i * dim + 1, dim)
    )
    return stats.select(*by, "n", rows_of.alias("gram"), "atb", "btb")
