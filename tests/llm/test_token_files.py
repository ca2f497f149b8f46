import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_files import Encoder, Pack, _Pieces, make_pack, read_document, token_index, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def odd_texts():
    """Invented texts with white space of all kinds, contractions and a special token's name."""
    rng = random.Random(4)
    pieces = ["it's", "Don'T", "naïve", "12,5", "--", "<|endoftext|>", " ", "\x1c", "\x85", " x", "日本", "\n", "\r\n ", "\t", "", "", "a", "é", "🙂"]
    return ["", " ", "  ", " a", "a ", " a  b \n c", *("".join(rng.choice(pieces) + rng.choice([" ", " ", "", "  "]) for _ in range(rng.randint(1, 30))) for _ in range(500))]


def test_encodes_as_the_tokenizer_does(tokenizer):
    encoder = Encoder(VOCABULARY, None)
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_in_id_order(spark, documents, tokenizer, tmp_path):
    docs = [(i * 7 % 600, t) for i, t in enumerate(odd_texts())] + [(900, None), (None, "x"), (901, "far " * 40_000)]
    got = {r.doc_id: r for r in token_index(documents(docs), VOCABULARY).collect()}
    start = 0
    for i, text in sorted((d for d in docs if d[0] is not None)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = write_token_files(documents(docs), str(tmp_path / "corpus"), VOCABULARY)
    assert read_document(spark, files, 901).tolist() == [*tokenizer.encode("far " * 40_000).ids, 0]
    assert read_document(spark, files, 5000) is None


def test_empty_table_repeated_rows_and_wrong_dictionary(documents):
    assert token_index(documents([]), VOCABULARY).count() == 0
    rows = token_index(documents([(1, "a"), (1, "a"), (2, "b")]), VOCABULARY).collect()
    assert sorted((r.doc_id, r.start) for r in rows) == [(1, 0), (1, 2), (2, 4)]
    with pytest.raises(ValueError, match="another dictionary"):
        Pack(make_pack([1], [b"\0\0\0\0"], b""), b"other")


def test_remembered_pieces_stay_few_and_recent():
    pieces = _Pieces(lambda new: [p.upper() for p in new])
    pieces.limit = 100
    assert [pieces.of([b" w%d" % i], [2])[0] for i in range(1000)] == [b" W%d" % i for i in range(1000)]
    assert len(pieces) <= 100 and b" w999" in pieces


def test_new_words_are_encoded_together(tokenizer):
    encoder, calls = Encoder(VOCABULARY, None), []
    encode = encoder._encode
    encoder._encode = lambda texts: calls.extend(texts) or encode(texts)
    texts = [f"{i} " + " ".join(f"word{i * 50 + k}" for k in range(50)) for i in range(100)]
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(pa.array(texts))]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) == 150  # 5,000 words by hundreds, and the first piece of each text


def test_texts_of_one_batch_stay_apart(tokenizer):
    texts = [*odd_texts(), None, "a\u3000 b", "é\u00a0 ü", "é ü", "x \u2003y"]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(VOCABULARY, None).encode_all(pa.array(texts))]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
