"""Store a corpus as token ids in packs of separately compressed documents.

A pack is a binary record of up to 1,000 documents in ascending id order: a header with the hash of
the shared dictionary, an index of document ids, token counts and end offsets, then one zstandard
frame for each document. One document is read by its offset, without unpacking its neighbours. The
dictionary is trained on serialized id arrays, so that short documents compress well on their own.

Packs are rows of a Parquet table with the range of ids they hold, which lets Spark write them to any
store and readers skip all packs but one. Files are made in id order by range partitioning; only one
token total for each partition is needed to number tokens over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import text_slices
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Documents whose ids train the dictionary, their greatest length in characters, and the dictionary's size.
TRAINING_DOCS, TRAINING_CHARS, DICTIONARY_BYTES = 1000, 50_000, 64 << 10
_PACK_DOCS, _PACK_BYTES = 1000, 4 << 20
_HEADER = struct.Struct("<4sII32s")
_MAGIC = b"TKP1"
#: Bytes of text that are cut into pieces together.
_SLICE_BYTES = 8 << 20
#: White space as Python's ``str`` has it: single bytes, and longer characters as numbers.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[c for c in range(128) if chr(c).isspace()]] = True
_LONG_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in range(128, 0x10000) if chr(c).isspace()])


def _lone_spaces(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where spaces stand between two visible characters of one text."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[borders] = True
    at = np.flatnonzero(data == 0x20)
    at = at[~edge[at] & ~edge[at + 1]]
    at = at[~_SPACE[data[at - 1]] & ~_SPACE[data[at + 1]]]
    wide = np.flatnonzero((data[at - 1] >= 0x80) | (data[at + 1] >= 0x80))
    before, after = (data.take(at[wide, None] + steps, mode="clip").astype(np.int64) for steps in ([-3, -2, -1], [1, 2, 3]))
    loose = np.zeros(len(at), dtype=bool)
    for two, three in ((before[:, 1:], before), (after[:, :2], after)):
        loose[wide] |= np.isin(two @ [256, 1], _LONG_SPACES) | np.isin(three @ [65536, 256, 1], _LONG_SPACES)
    return at[~loose]


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The vocabulary's tokens never reach over a space that stands between two visible characters, except
    that they may begin with it. Texts are cut there, and each distinct piece of a slice is looked up once.
    """

    def __init__(self, vocabulary: str, end_id: int | None = 0):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._end = b"" if end_id is None else struct.pack("<I", end_id)
        tokens = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self._after_space[[k for token, k in tokens.items() if token.startswith("\u0120")]] = True  # a space, in byte-level spelling
        self._pieces = _Pieces(self._ids)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; few texts at a time, as the tokenizer's results take far more memory than the ids."""
        return [np.array(e.ids, "<u4") for k in range(0, len(texts), 50)
                for e in self._tokenizer.encode_batch_fast(texts[k : k + 50], add_special_tokens=False)]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece. Single words after a space are encoded as common texts, in which each space starts a new piece."""
        texts = [p.decode() for p in pieces]
        words = [k for k, text in enumerate(texts) if text[0] == " " and text.split() == [text[1:]]]
        found: list[bytes | None] = [None] * len(texts)
        groups = [words[k : k + 100] for k in range(0, len(words), 100)]
        for group, ids in zip(groups, self._encode(["".join([texts[k] for k in group]) for group in groups])):
            starts = (4 * np.flatnonzero(self._after_space[ids])).tolist()
            if len(starts) == len(group):
                data = ids.tobytes()
                for k, start, end in zip(group, starts, [*starts[1:], len(data)]):
                    found[k] = data[start:end]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, self._encode([texts[k] for k in others])):
            found[k] = ids.tobytes()
        return found

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every text, in order; null counts as empty."""
        for some in text_slices(texts, _SLICE_BYTES):
            head = np.zeros(len(some.data) + 1, dtype=bool)
            head[some.borders] = head[_lone_spaces(some.data, some.borders)] = True
            starts = np.flatnonzero(head[:-1])
            offsets = np.append(starts, len(some.data)).astype(np.int64)
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(some.data)]).dictionary_encode()
            codes, at = pieces.indices.to_numpy(), np.searchsorted(starts, some.borders).tolist()
            ids = self._pieces.of(pieces.dictionary.to_pylist(), np.bincount(codes).tolist())
            for begin, end in zip(at, at[1:]):
                yield b"".join([*map(ids.__getitem__, codes[begin:end].tolist()), self._end])

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string())))


class _Pieces(dict):
    """Ids of pieces; remembers up to ``limit`` short ones that stood more than once in a slice, then starts anew.

    Frequent pieces are soon known again, and memory doesn't grow with the number of different words.
    """

    limit = 1 << 18

    def __init__(self, ids: Callable[[list[bytes]], list[bytes]]):
        super().__init__()
        self._ids = ids

    def of(self, pieces: list[bytes], counts: list[int]) -> list[bytes]:
        found = list(map(self.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self._ids([pieces[k] for k in new])):
            found[k] = ids
            if counts[k] > 1 and len(pieces[k]) < 40:
                if len(self) >= self.limit:
                    self.clear()
                self[pieces[k]] = ids
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, end_id: int) -> Encoder:
    """One encoder for each Python process, so that later tasks know the pieces of earlier ones."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
    return Encoder(vocabulary, end_id)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary; empty where the samples are too few or too short to train one."""
    samples = [s for s in samples if len(s) >= 8]
    if len(samples) < 10 or sum(map(len, samples)) < 16 * 1024:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(kind: type, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


def make_pack(doc_ids: list[int], ids: list[bytes], dictionary: bytes) -> bytes:
    """Serialize documents; ``ids`` are their tokens as 4-byte integers."""
    compressor = _codec(zstandard.ZstdCompressor, dictionary)
    frames = [compressor.compress(x) for x in ids]
    index = [np.array(doc_ids, "<i8"), np.array([len(x) // 4 for x in ids], "<i8"), np.cumsum([len(f) for f in frames]).astype("<i8")]
    header = _HEADER.pack(_MAGIC, 1, len(doc_ids), hashlib.sha256(dictionary).digest())
    return b"".join([header, *(x.tobytes() for x in index), *frames])


class Pack:
    """Reads one pack; raises ``ValueError`` if it was written with another dictionary."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, version, n, digest = _HEADER.unpack_from(data)
        if magic != _MAGIC or version != 1:
            raise ValueError("not a token pack")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the pack was written with another dictionary")
        self.doc_ids, self.n_tokens, self._ends = np.frombuffer(data, "<i8", 3 * n, _HEADER.size).reshape(3, n)
        self._frames = memoryview(data)[_HEADER.size + 24 * n :]
        self._decompressor = _codec(zstandard.ZstdDecompressor, dictionary)

    def read(self, k: int) -> bytes:
        """Token ids of the pack's k-th document."""
        begin = self._ends[k - 1] if k else 0
        return self._decompressor.decompress(self._frames[begin : self._ends[k]])


@dataclass(frozen=True)
class TokenFiles:
    """Where a written corpus is: ``{path}/packs`` and ``{path}/dictionary``."""

    path: str

    def dictionary(self, spark: SparkSession) -> bytes:
        return bytes(spark.read.parquet(f"{self.path}/dictionary").first().dictionary)


def _write(vocabulary: str, end_id: int, dictionary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(vocabulary, end_id), TaskContext.get().partitionId(), 0
        docs: list[int] = []
        held: list[bytes] = []

        def out() -> pa.RecordBatch:
            n = sum(map(len, held)) // 4
            return pa.RecordBatch.from_pydict({
                "part": [part], "first_doc": [docs[0]], "last_doc": [docs[-1]], "before": [before], "n_tokens": [n],
                "pack": pa.array([make_pack(docs, held, dictionary)], pa.binary())})

        size = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                docs.append(doc)
                held.append(ids)
                size += len(held[-1])
                if len(docs) == _PACK_DOCS or size >= _PACK_BYTES:
                    yield out()
                    before += size // 4
                    docs, held, size = [], [], 0
        if docs:
            yield out()

    return rows


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> TokenFiles:
    """Encode every whole text, end it with ``end_id``, and write packs in ascending ``doc_id`` order.

    ``vocabulary`` is a tokenizer file with byte-level pieces. The dictionary is trained on
    ``TRAINING_DOCS`` documents, chosen by a hash of their ids. A null or empty text has the end id only.
    Rows that repeat a ``doc_id`` are all stored, side by side. Rows with a null ``doc_id`` have no place
    in the order and are left out. An empty table gives a corpus without packs.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    encoder = Encoder(vocabulary, end_id)
    sample = docs.filter(F.length("text") <= TRAINING_CHARS).select(F.xxhash64("doc_id").alias("h"), "text")
    dictionary = train_dictionary([encoder.encode(r.text) for r in sample.orderBy("h", "text").limit(TRAINING_DOCS).toLocalIterator()])
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "sha256 string, dictionary binary"
                          ).write.parquet(f"{path}/dictionary")
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        _write(vocabulary, end_id, dictionary),
        "part long, first_doc long, last_doc long, before long, n_tokens long, pack binary").write.parquet(f"{path}/packs")
    return TokenFiles(path)


def _read(dictionary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                pack = Pack(data.as_buffer().to_pybytes(), dictionary)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pack.doc_ids, "start": start + np.cumsum(pack.n_tokens) - pack.n_tokens, "n_tokens": pack.n_tokens,
                    "ids": pa.array([pack.read(k) for k in range(len(pack.doc_ids))], pa.binary())})

    return rows


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Every document: ``doc_id, start`` (tokens before it in the corpus), ``n_tokens, ids`` (4 bytes each)."""
    packs = spark.read.parquet(f"{files.path}/packs")
    totals = packs.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each partition
    starts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("first"))
    return packs.join(starts, "part").select((F.col("first") + F.col("before")).alias("start"), "pack").mapInArrow(
        _read(files.dictionary(spark)), "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, files: TokenFiles, doc_id: int) -> np.ndarray | None:
    """Token ids of one document, by its pack's range and offset index; None if it is not stored."""
    row = spark.read.parquet(f"{files.path}/packs").filter(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))).first()
    if row is None:
        return None
    pack = Pack(bytes(row.pack), files.dictionary(spark))
    at = np.flatnonzero(pack.doc_ids == doc_id)
    return np.frombuffer(pack.read(int(at[0])), "<u4") if len(at) else None


def token_index(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and list what they hold, read back from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, scratch_path(docs.sparkSession, "token-files"), vocabulary)
    return read_token_files(docs.sparkSession, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where its tokens start in the written corpus, how many there are, and their checksum."""
    return token_index(read_table(spark, data_dir, "documents"))
