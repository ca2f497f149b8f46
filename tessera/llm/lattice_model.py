"""Text likelihood under a subword unigram model, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways. Its probability is the sum over all of them,
found by a forward recursion in log space over the lattice of pieces. Piece probabilities start from the
vocabulary file's own scores and are re-estimated on the training texts by expectation-maximisation: the
expected use of each piece, over all segmentations of all training words, weighted by word counts.

A word that training texts have is also a piece of its own, with its share of the training words less a
discount. The discounts together are the chance of a word that is spelled from the vocabulary's pieces.

The lattice is solved once for each distinct word of the corpus, not for each occurrence. Word tables are
joined back to the documents by word; the most frequent words, a fixed number that every task can hold,
are looked up in place, so no common word becomes a hot join key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WHITE, Spans, lower, span_ids, split_words, text_slices
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Words that every task looks up in place.
_FREQUENT = 1 << 17
#: Rounds of expectation-maximisation.
ROUNDS = 3
#: Taken off the count of every training word, for words that are spelled from pieces.
DISCOUNT = 0.75
_CELLS = 400_000
_FLOOR = -1e30
_LOW = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: ids of the pieces' bytes in ascending order, and log probabilities, and the longest piece."""

    ids: np.ndarray
    log_p: np.ndarray
    longest: int

    def with_counts(self, counts: np.ndarray, ends: float) -> tuple[Pieces, float]:
        """Probabilities from expected counts and the number of text ends; nothing gets zero."""
        total = counts.sum() + 0.01 * len(counts) + ends + 1
        return Pieces(self.ids, np.log((counts + 0.01) / total), self.longest), float(np.log((ends + 1) / total))


def load_pieces(vocabulary: str) -> Pieces:
    """Read a vocabulary file. Its scores order the pieces; the n-th best starts with weight 1 / (n + 1).

    Byte pieces cover what no other piece does, so every text has a segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    found: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            found.setdefault(bytes([int(model.id_to_piece(i)[3:5], 16)]), -float(model.get_piece_size()))
        elif not (model.is_control(i) or model.is_unknown(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            found[piece] = max(model.get_score(i), found.get(piece, _FLOOR))
    for b in range(256):
        found.setdefault(bytes([b]), -float(model.get_piece_size()))
    best = sorted(found, key=lambda p: (-found[p], p))
    weights = 1 / np.arange(2, len(best) + 2)
    data = np.frombuffer(b"".join(best), np.uint8)
    ends = np.cumsum([len(p) for p in best])
    ids = span_ids(data, np.append(0, ends[:-1]), ends)
    order = np.argsort(ids)
    return Pieces(ids[order], np.log(weights / weights.sum())[order], max(map(len, best)))


def _lattice(pieces: Pieces, words: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
    """For each end position, the pieces that end there: their length, the rows that have one, and which."""
    n, size = words.shape
    spans = Spans(words.ravel())
    maybe = np.zeros(1 << 20, dtype=bool)  # most strings are no pieces; a look at 20 bits rules them out
    maybe[pieces.ids & _LOW] = True
    base = np.arange(n) * size
    out: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(size + 1)]
    for length in range(1, min(size, pieces.longest) + 1):
        starts = (base[:, None] + np.arange(size - length + 1)).ravel()
        ids = spans.ids(starts, starts + length)
        likely = np.flatnonzero(maybe[ids & _LOW])
        found = np.searchsorted(pieces.ids, ids[likely])
        found[found == len(pieces.ids)] = 0
        real = pieces.ids[found] == ids[likely]
        hit, at = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=np.int64)
        hit[likely[real]], at[likely[real]] = True, found[real]
        hit, at = hit.reshape(n, -1), at.reshape(n, -1)
        for begin in range(size - length + 1):
            if len(rows := np.flatnonzero(hit[:, begin])):
                out[begin + length].append((length, rows, at[rows, begin]))
    return out


def _forward(pieces: Pieces, lattice: list, n: int) -> np.ndarray:
    """Log probability of every prefix, over all its segmentations."""
    ahead = np.full((len(lattice), n), _FLOOR)
    ahead[0] = 0
    for end in range(1, len(lattice)):
        for length, rows, which in lattice[end]:
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[end - length, rows] + pieces.log_p[which])
    return ahead


def _expected(pieces: Pieces, lattice: list, n: int, weights: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of the words, each counted ``weights`` times."""
    ahead = _forward(pieces, lattice, n)
    behind = np.full_like(ahead, _FLOOR)
    behind[-1] = 0
    counts = np.zeros(len(pieces.ids))
    for end in range(len(lattice) - 1, 0, -1):
        for length, rows, which in lattice[end]:
            through = behind[end, rows] + pieces.log_p[which]
            behind[end - length, rows] = np.logaddexp(behind[end - length, rows], through)
            use = np.exp(through + ahead[end - length, rows] - ahead[-1, rows]) * weights[rows]
            counts += np.bincount(which, weights=use, minlength=len(counts))
    return counts


def _same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as byte matrices of one length, with a space in front, and their rows."""
    for texts in text_slices(words, 1 << 30):
        sizes = np.diff(texts.borders)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, -(-len(rows) * int(size + 1) // _CELLS)):
                matrix = np.full((len(part), size + 1), 0x20, dtype=np.uint8)
                matrix[:, 1:] = texts.data[texts.borders[part][:, None] + np.arange(size)]
                yield part, matrix


def _expected_rows(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.ids))
        for batch in batches:
            weights = batch.column(1).to_numpy().astype(float)
            for at, matrix in _same_length(batch.column(0)):
                counts += _expected(pieces, _lattice(pieces, matrix), len(at), weights[at])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": counts[used]})

    return rows


def _word_scores(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for at, matrix in _same_length(batch.column(1)):
                out[at] = _forward(pieces, _lattice(pieces, matrix), len(at))[-1] / np.log(10)
            yield pa.RecordBatch.from_pydict({"word_id": batch.column(0), "n": batch.column(2), "log10_p": out})

    return rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice: id, bytes, and how often training texts have them."""
    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for texts in text_slices(batch.column(0), 8 << 20):
            data = lower(texts.data)
            words = split_words(data, texts.borders, WHITE)
            counted = np.repeat(train[texts.first_row : texts.first_row + len(texts)], np.diff(words.borders))
            ids, first, which = np.unique(words.ids, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "word_id": ids.view(np.int64), "n": np.bincount(which[counted], minlength=len(ids)),
                "word": pa.array([data[a:b].tobytes() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], pa.binary())})


def _document_rows(frequent: np.ndarray, values: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: sums over its frequent words in one row, and a row for each distinct other word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                n = len(texts)
                words = split_words(lower(texts.data), texts.borders, WHITE)
                doc = np.repeat(np.arange(n), np.diff(words.borders))
                at = np.searchsorted(frequent, words.ids)
                at[at == len(frequent)] = 0
                known = frequent[at] == words.ids if len(frequent) else np.zeros(len(at), dtype=bool)
                sums = [np.bincount(doc[known], weights=v[at[known]], minlength=n) for v in values]
                doc, ids = doc[~known], words.ids[~known]
                order = np.lexsort((ids, doc))
                doc, ids = doc[order], ids[order]
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (ids[1:] != ids[:-1])
                heads = np.flatnonzero(new)
                rest = np.append(np.ones(n, dtype=bool), np.zeros(len(heads), dtype=bool))
                own = docs[texts.first_row : texts.first_row + n]
                none = np.zeros(len(heads))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.append(own, own[doc[heads]]),
                    "word_id": pa.array(np.append(np.zeros(n, np.int64), ids[heads].view(np.int64)), mask=rest),
                    "times": np.append(np.diff(words.borders), np.diff(np.append(heads, len(ids)))),
                    **{k: np.append(v, none) for k, v in zip(("known", "base", "score"), sums)}})

    return rows


def text_likelihood(docs: DataFrame, train: Column, vocabulary: str) -> DataFrame:
    """Log10 probability of every whole text under the subword model and under a plain word model.

    Texts with ``train`` true are learned from. A-Z are lower-cased; tokens are words between ASCII white
    space and one end for each text. The plain model gives a token (count + 1) / (all + distinct + 1).

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score, score``.
    Null and empty texts have the end only. Rows that repeat a ``doc_id`` are scored together, as texts of
    one document. Rows with a null ``doc_id`` are left out of everything. Without training texts, pieces
    keep the weights of the vocabulary file. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    where = {k: scratch_path(spark, k) for k in ("words", "scores", "documents")}
    docs.select("text", "train").mapInArrow(_count_words, "word_id long, n long, word binary").groupBy("word_id", "word").agg(
        F.sum("n").alias("n")).write.parquet(where["words"])
    words = spark.read.parquet(where["words"])
    ends = docs.filter("train").count()
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    n_all, distinct = seen["all"] + ends, seen["distinct"] + (ends > 0)

    pieces = load_pieces(vocabulary)
    pieces, log_end = pieces.with_counts(np.exp(pieces.log_p) * 1e6, 1e5)
    for _ in range(ROUNDS if ends else 0):
        counts = np.zeros(len(pieces.ids))
        used = words.filter("n > 0").select("word", "n").mapInArrow(_expected_rows(pieces), "piece long, n double")
        for r in used.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row for each vocabulary piece at most
            counts[r.piece] = r.n
        pieces, log_end = pieces.with_counts(counts, ends)

    spelled = DISCOUNT * distinct / n_all if n_all else 1.0
    whole_word = F.log10((F.col("n") - DISCOUNT) / F.lit(float(max(n_all, 1))) + F.lit(spelled) * F.pow(F.lit(10.0), "log10_p"))
    words.select("word_id", "word", "n").mapInArrow(_word_scores(pieces), "word_id long, n long, log10_p double").select(
        "word_id", (F.col("n") > 0).cast("double").alias("w_known"),
        F.log10((F.col("n") + 1) / F.lit(float(n_all + distinct + 1))).alias("w_base"),
        F.when(F.col("n") > 0, whole_word).otherwise(F.col("log10_p") + float(np.log10(spelled))).alias("w_score"), "n",
    ).write.parquet(where["scores"])
    scores = spark.read.parquet(where["scores"])
    top = scores.orderBy(F.desc("n"), "word_id").limit(_FREQUENT).toPandas()
    ids = top.word_id.to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(ids)
    values = top[["w_known", "w_base", "w_score"]].to_numpy(dtype=float).T[:, order]
    parts = docs.select("doc_id", "text").mapInArrow(
        _document_rows(ids[order], values), "doc_id long, word_id long, times long, known double, base double, score double")
    parts.write.parquet(where["documents"])
    parts = spark.read.parquet(where["documents"])
    sums = ["known", "base", "score"]
    rare = parts.filter("word_id is not null").join(scores.drop("n"), "word_id").select(
        "doc_id", F.lit(0).cast("long").alias("texts"), F.lit(0).cast("long").alias("times"), *((F.col("times") * F.col(f"w_{c}")).alias(c) for c in sums))
    whole = parts.filter("word_id is null").select("doc_id", F.lit(1).cast("long").alias("texts"), "times", *sums)
    totals = whole.unionByName(rare).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("texts", "times", *sums)))
    score_end = float(np.log10(max(ends - DISCOUNT, 0) / max(n_all, 1) + spelled * np.exp(log_end)))
    base_end = float(np.log10((ends + 1) / (n_all + distinct + 1)))
    return totals.select(
        "doc_id", (F.col("times") + F.col("texts")).alias("n_tokens"),
        (F.round("known").cast("long") + (F.col("texts") if ends else F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("texts") * base_end).alias("base_score"),
        (F.col("score") + F.col("texts") * score_end).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Likelihood of every document; a seventh of the ids, by checksum, is held out from learning."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = text_likelihood(read_table(spark, data_dir, "documents"), ~held_out, vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
