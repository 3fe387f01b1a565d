import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trestle.llm import bpe, token_planes
from trestle.llm.words import RecentWords
from trestle.session import new_work_dir

PIECES = ["a", "the", "ing", "'s", "'S", "<|endoftext|>", "<|end", " ", "\n", "\t", "　", "\x85", "\x1c",
          "É", "é", "ΑΣ", "İ", "ß", "日本", "😀", "½", "_", "!!", "</w>", "abab", "\x00", "ą́"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeinthsrdog", k=pick.randint(1, 25))) for _ in range(3000)]
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 15))) for _ in range(3000)] + words + ["a" * 9999, ""]


def test_backtracking_equals_the_library(library):
    encoder = bpe.PairEncoder(bpe.tokenizer_spec(bpe.default_tokenizer()))
    decoder = bpe.OffsetDecoder(bpe.tokenizer_spec(bpe.default_tokenizer()))
    found = encoder.encode(pa.array(texts())).to_pylist()
    for text, ids, wanted in zip(texts(), found, library.encode_batch(texts(), add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, text
        assert decoder.decode(ids).decode() == library.decode(wanted.ids, skip_special_tokens=False)


def test_word_table_equals_the_library(library):
    odd = [*texts(), "a|b |", "||", "word, word. Word;word", "x.<|endoftext|>,y", "a.\u0301 é, e\u0301!"]
    found = token_planes.table_of(bpe.tokenizer_spec(bpe.default_tokenizer())).encode(pa.array(odd)).to_pylist()
    for text, ids, wanted in zip(odd, found, library.encode_batch(odd, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, text


def test_recent_words_return_from_the_older_table():
    words = RecentWords(limit=2)
    words.update(a=b"1", b=b"2")
    asked = []
    assert words.recall(["a", "c"], lambda new: asked.extend(new) or [b"3"]) == [b"1", b"3"]
    assert asked == ["c"] and dict(words) == {"a": b"1", "c": b"3"}


def test_encode_and_decode_odd_rows(odd_docs, no_docs, library):
    path = bpe.default_tokenizer()
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs, path), path).collect()
    assert len(rows) == odd_docs.count()
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, path).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    assert (token_planes.from_planes(token_planes.to_planes(ids, bits), len(ids)) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_hold_all_ids_in_document_order(spark, odd_docs, library, bits):
    folder = new_work_dir(spark, "token-test")
    manifest = token_planes.write_token_files(odd_docs, folder, bpe.default_tokenizer(), 1, bits=bits, file_ids=5000)
    assert manifest.count() > 1
    rows = sorted(token_planes.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    wanted = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for row, doc in zip(rows, wanted, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_makes_no_token_files(spark, no_docs):
    folder = new_work_dir(spark, "token-test")
    token_planes.write_token_files(no_docs, folder, bpe.default_tokenizer(), 1)
    assert token_planes.read_token_files(spark, folder).count() == 0
