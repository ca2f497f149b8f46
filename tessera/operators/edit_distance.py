"""Unit-cost edit distance over string tables.

* :func:`edit_distance` scores a table of pairs with Spark's built-in
  ``levenshtein`` (JVM, code points, case-sensitive).
* :func:`long_sequence_distance` does the same for pairs of any length:
  short pairs stay on the built-in, long pairs (quadratic cells in the
  millions) go to the bit-parallel kernel through an Arrow-batched UDF and
  are hash-spread over many tasks so that no task holds more than a few.
* :func:`near_texts` finds every pair of different texts within distance k with
  the Pass-Join partition scheme: each string is cut into k + 1 segments, and
  any string within k edits must contain one segment unchanged. Counting the
  edits on both sides of that segment leaves few places to look for it: 26
  substrings a string for k = 3. Texts with an equal ``(length, segment number,
  hash of segment text)`` meet in a cell. Only ids travel until it is known which cells
  hold two texts. Large cells are cut into blocks, so a text is sent once a
  block and not once a pair, and tasks compare blocks in batches.
* :func:`edit_distance_join` lists the pairs of rows that hold such texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.bitparallel import levenshtein as _bitparallel
from tessera.functions.near_texts import comparing
from tessera.operators.partitioning import spread
from tessera.session import scratch_path

# Pairs whose longer string reaches this many characters use the bit-parallel kernel.
LONG_PAIR_CHARS = 2000


@F.pandas_udf(T.IntegerType())
def bitparallel_distance(left: pd.Series, right: pd.Series) -> pd.Series:
    out = [
        None if (a is None or b is None) else _bitparallel(a, b)
        for a, b in zip(left.tolist(), right.tolist())
    ]
    return pd.Series(out, dtype="Int32")


def edit_distance(pairs: DataFrame, left: str = "source", right: str = "target", out: str = "distance") -> DataFrame:
    """Add the Levenshtein distance of two string columns; null in, null out."""
    return pairs.withColumn(out, F.levenshtein(F.col(left), F.col(right)))


def long_sequence_distance(
    pairs: DataFrame, key: str = "pair_id", left: str = "source", right: str = "target",
    out: str = "distance", long_chars: int = LONG_PAIR_CHARS, spread: int | None = None,
) -> DataFrame:
    """Levenshtein distance for pairs of any length, long pairs spread across tasks."""
    longest = F.greatest(F.coalesce(F.length(left), F.lit(0)), F.coalesce(F.length(right), F.lit(0)))
    short = pairs.filter(longest < long_chars).withColumn(out, F.levenshtein(F.col(left), F.col(right)))
    n = spread or int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    long_ = (
        pairs.filter(longest >= long_chars)
        .repartition(n, F.col(key))
        .withColumn(out, bitparallel_distance(F.col(left), F.col(right)))
    )
    return short.unionByName(long_)


def _segments(length: Column, k: int) -> Column:
    """Array of (seg, start, len) for the k + 1 Pass-Join segments of a string of ``length``.

    With q = length div (k+1) and r = length mod (k+1), the first k+1-r
    segments have length q and the rest q+1; starts are 1-based.
    """
    parts = k + 1
    q = F.floor(length / parts).cast("int")
    r = (length % parts).cast("int")
    short = parts - r

    def seg(i):
        extra = F.greatest(F.lit(0), F.lit(i) - short)
        start = F.lit(1) + q * i + extra
        size = q + F.when(F.lit(i) >= short, 1).otherwise(0)
        return F.struct(F.lit(i).alias("seg"), start.alias("start"), size.alias("size"))

    return F.array(*[seg(i) for i in range(parts)])


def probe_substrings(rows: DataFrame, k: int) -> DataFrame:
    """The substrings by which a string ``s`` of length ``n`` finds strings at most ``k`` edits away and not longer.

    For every length from ``n - k`` to ``n`` and each of its segments, one row for each start that has to be
    looked at: ``(len, seg, h, longer, probe_id)``. Among the segments that the edits leave whole, one (number i,
    from 0) always has i edits before it and at most ``k - i`` after it. Both bound how far it can have moved.
    """
    lens = rows.select("id", "n", "s", F.explode(F.sequence(F.greatest(F.col("n") - k, F.lit(0)), F.col("n"))).alias("len"))
    segs = lens.select("id", "n", "s", "len", F.explode(_segments(F.col("len"), k)).alias("g"))
    i, start, moved = F.col("g.seg"), F.col("g.start"), F.col("n") - F.col("len")
    first = F.greatest(start - i, start + moved - (F.lit(k) - i), F.lit(1))
    last = F.least(start + i, start + moved + (F.lit(k) - i), F.col("n") - F.col("g.size") + 1)
    return segs.select("id", "n", "s", "len", "g", F.explode(F.sequence(first, last)).alias("pos")).select(
        "len", F.col("g.seg").alias("seg"), F.xxhash64(F.substring(F.col("s"), F.col("pos"), F.col("g.size"))).alias("h"),
        (F.col("n") > F.col("len")).alias("longer"), F.col("id").alias("probe_id"),
    )


def _meeting_hashes(k: int) -> Column:
    """Hashes of the pieces by which texts of length ``len`` and ``n`` can meet, in the same places for both sides.

    An index row repeats the hash of its segment for every place where a probe looks for it. Places outside a
    probe's range repeat the nearest one.
    """
    segs, moved, out = _segments(F.col("len"), k), F.col("n") - F.col("len"), []
    for i in range(k + 1):
        start, size = segs[i]["start"], segs[i]["size"]
        first = F.greatest(start - i, start + moved - (k - i), F.lit(1))
        last = F.least(start + i, start + moved + (k - i), F.col("n") - size + 1)
        for step in range(2 * min(i, k - i) + 1):
            pos = F.when(F.col("asks"), F.least(first + step, last)).otherwise(start)
            out.append(F.xxhash64(F.substring(F.col("s"), pos, size)))
    return F.array(*out)


def near_texts(
    texts: DataFrame, k: int = 3, key: str = "id", col: str = "text", spanning: bool = False,
    salts: int = 16, hot_rows: int = 10_000,
) -> DataFrame:
    """Pairs ``left_id < right_id`` of different texts within distance ``k``, with their ``distance``.

    Every text stands in one row and has its own id; nulls never pair. With ``spanning``, only as many links are
    returned as connect the same texts, and ``distance`` has no meaning. Cells with more than ``hot_rows`` rows of a side are
    cut into at least ``salts`` blocks; blocks hold 1,024 texts at most, fewer if the texts are long.
    """
    base = texts.filter(F.col(col).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(col).alias("s"))
    # Each string expands into many substrings: spread before expanding.
    with_len = spread(base).withColumn("n", F.length("s"))
    index = with_len.select("id", "n", "s", F.explode(_segments(F.col("n"), k)).alias("g")).select(
        F.col("n").alias("len"), F.col("g.seg").alias("seg"),
        F.xxhash64(F.substring(F.col("s"), F.col("g.start"), F.col("g.size"))).alias("h"), "id", F.lit(False).alias("asks"))
    probe = probe_substrings(with_len, k).select("len", "seg", "h", F.col("probe_id").alias("id"), F.lit(True).alias("asks"))
    rows, cell = index.unionByName(probe), ["len", "seg", "h"]

    def blocks(n: Column) -> Column:
        filled = F.ceil(n * F.greatest(F.col("len"), F.lit(2048)) / F.lit(2048 * 1024))
        return F.greatest(filled, F.when(n > hot_rows, salts).otherwise(1)).cast("long")

    met = rows.groupBy(*cell).agg(
        F.count_if(~F.col("asks")).alias("n_index"), F.count_if("asks").alias("n_probe"), F.min("id").alias("_a"), F.max("id").alias("_b")
    ).filter("n_index > 0 AND _a < _b").select(
        *cell, blocks(F.col("n_index")).alias("index_blocks"), blocks(F.col("n_probe")).alias("probe_blocks"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("probe_blocks")).otherwise(F.col("index_blocks")))
    others = F.when(F.col("asks"), F.col("index_blocks")).otherwise(F.col("probe_blocks"))
    dealt = rows.join(met, cell).select(
        *cell, "id", "asks", own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("_other")
    ).select(
        *cell, "id", "asks", F.when(F.col("asks"), F.col("_other")).otherwise(F.col("_own")).alias("index_block"),
        F.when(F.col("asks"), F.col("_own")).otherwise(F.col("_other")).alias("probe_block"))
    place = [*cell, "index_block", "probe_block"]
    # Comparing costs far more than its bytes suggest, so the number of tasks is given and kept.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sent = dealt.join(base.withColumn("n", F.length("s")), "id").repartition(tasks, *place).sortWithinPartitions(*place, "asks", "id")
    return sent.select(*place, "asks", "id", "n", "s", _meeting_hashes(k).alias("hashes")).mapInArrow(
        comparing(k, spanning), "left_id long, right_id long, distance int")


def edit_distance_join(
    rows: DataFrame, k: int = 3, key: str = "seq_id", col: str = "seq",
    salts: int = 16, hot_rows: int = 10_000,
) -> DataFrame:
    """All unordered pairs of rows (``left_id < right_id``) whose strings are within distance ``k``.

    Strings are compared as stored; identical strings under different ids
    pair at distance 0; null strings never pair. Each different text is compared
    once, however many rows hold it.
    """
    spark = rows.sparkSession
    base = rows.filter(F.col(col).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(col).alias("s"))
    path = scratch_path(spark, "texts")
    base.groupBy("s").agg(F.count(F.lit(1)).alias("copies")).withColumn("text_id", F.monotonically_increasing_id()).write.parquet(path)
    texts = spark.read.parquet(path)
    # The ids of a text's rows, in parts of about a thousand.
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / 1000))
    holders = base.join(texts, "s").groupBy("text_id", part.alias("part")).agg(F.collect_list("id").alias("ids"))
    copies = texts.filter("copies > 1").select(F.col("text_id").alias("left_id"), F.col("text_id").alias("right_id"), F.lit(0).alias("distance"))
    pairs = near_texts(texts, k, "text_id", "s", salts=salts, hot_rows=hot_rows).unionByName(copies)
    for side in ("left", "right"):
        pairs = pairs.join(holders.select(F.col("text_id").alias(f"{side}_id"), F.col("ids").alias(f"{side}_ids")), f"{side}_id")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    each = pairs.repartition(tasks).select(
        (F.col("left_id") == F.col("right_id")).alias("same"), "distance", "right_ids", F.explode("left_ids").alias("a")
    ).select("same", "distance", "a", F.explode("right_ids").alias("b"))
    return each.filter((F.col("a") < F.col("b")) | ~F.col("same") & (F.col("a") > F.col("b"))).select(
        F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id"), "distance")


def duplicate_groups(rows: DataFrame, key: str = "seq_id", col: str = "seq") -> DataFrame:
    """Strings stored more than once: ``first_seq_id, n_copies, seq_len`` per group."""
    return (
        rows.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.min(key).alias("first_seq_id"), F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select("first_seq_id", "n_copies", F.length(col).alias("seq_len"))
    )
