"""Apply decisions on document ids to whole rows, moving few of the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: Bits in the map of ids that goes to every task: 8 MB, however many ids there are.
_MAP_BITS = 1 << 26
#: Bits in one row of the map, as Spark's bitmap functions have them.
_ROW_BITS = 1 << 15


def _place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(_MAP_BITS))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` may be in ``ids``, and those that surely aren't; columns as they came.

    Ids are looked up in a map of fixed size, so no text is shuffled for it. The first part has all rows with a
    listed id and, by chance, some others; a join tells them apart. The more ids, the more such others. A null
    ``doc_id`` is in the second part. ``ids`` has one column and is read once for each part.
    """
    rows = ids.select(_place(F.col(ids.columns[0])).alias("place")).select(
        F.floor(F.col("place") / _ROW_BITS).alias("_map_row"), F.pmod("place", F.lit(_ROW_BITS)).alias("place"))
    # Dealt by row first: otherwise every task would send its own, nearly empty copy of the whole map.
    rows = rows.filter("place is not null").repartition("_map_row").groupBy("_map_row").agg(F.bitmap_construct_agg("place").alias("_map_bits"))
    place = _place(docs["doc_id"])
    bit = F.pmod(place, F.lit(_ROW_BITS))
    byte = F.conv(F.hex(F.substring(rows["_map_bits"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    listed = docs["doc_id"].isNotNull() & F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    looked_up = docs.join(F.broadcast(rows), F.floor(place / _ROW_BITS) == rows["_map_row"], "left")
    return looked_up.filter(listed).select(docs["*"]), looked_up.filter(~listed).select(docs["*"])


def listed_parts(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` surely is in ``ids``, and those for which a join has to tell; columns as they came.

    Ids that :func:`split_by_ids` takes for listed by chance are found among the ids alone and get a map of their own.
    What this second map doesn't hold is surely listed, so few texts are in doubt. ``ids`` has one column.
    """
    path = scratch_path(docs.sparkSession, "ids-by-chance")
    maybe, _ = split_by_ids(docs, ids)
    split_by_ids(docs.select("doc_id"), ids)[0].distinct().join(
        ids.toDF("doc_id"), "doc_id", "left_anti").write.parquet(path)
    doubtful, listed = split_by_ids(maybe, docs.sparkSession.read.parquet(path))
    return listed, doubtful


def select_documents(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``keep``) or is not in ``ids``; columns as they came.

    The ids are written first. Only documents that may be listed are joined with them; the others stay where
    they are. A null ``doc_id`` is in no list.
    """
    path = scratch_path(docs.sparkSession, "selected-ids")
    ids.select(F.col("doc_id").alias("_selected")).filter("_selected is not null").distinct().write.parquet(path)
    chosen = docs.sparkSession.read.parquet(path)
    maybe, others = split_by_ids(docs, chosen)
    found = maybe.join(chosen, maybe["doc_id"] == chosen["_selected"], "left_semi" if keep else "left_anti")
    return found if keep else others.union(found)
