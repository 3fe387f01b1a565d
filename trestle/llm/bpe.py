"""Exact byte-pair encoding and decoding of whole texts.

The encoder never replays the merges of a word.  One Aho-Corasick pass finds
the longest vocabulary token starting at every position; the encoder then
walks left to right, takes the longest token that may stand beside the token
before it, and steps back when a position turns out to be a dead end.  Two
tokens may stand side by side exactly when merging their joined text gives
those two tokens again; a sequence whose neighbours are all compatible is the
result of the merges, and there is only one, so every position is left at most
once and the work is linear in the length of the word.  Compatibility answers
are kept in a table.

Decoding gathers token texts out of one byte buffer by an offset table.

Supported files: JSON tokenizers with a BPE model with word-end suffix, white
space dropped between words and no decoder (decoded tokens are joined by a
space).  Null texts count as empty and give no ids; control strings declared
as added tokens (``<|endoftext|>``) become their own id wherever they occur.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trestle.llm.batches import keyed_texts, slices
from trestle.llm.words import RecentWords, encode_by_words, keeps_marks_apart

#: Entries kept by a worker for words and token pairs seen before; a full table starts anew.
KEPT_WORDS, KEPT_PAIRS = 250_000, 500_000

#: Bytes of text encoded at once; numbering their words takes many times that.
ENCODED_BYTES = 1 << 20

#: The last symbol of a word is another symbol than the same character inside it.
WORD_END_SHIFT = 0xE000

#: The characters with the Unicode property White_Space, in the notation of Arrow's expressions.
WHITE_SPACE = r"[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

ENCODED = "doc_id bigint, n_tokens bigint, token_ids binary"
DECODED = "doc_id bigint, n_tokens bigint, token_ids binary, decoded string"


class PairEncoder:
    """Backtracking encoder for one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("a BPE model with a word-end suffix is needed")
        suffix = model["end_of_word_suffix"]
        library = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.marks_apart = keeps_marks_apart(library)
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if any(part.isspace() for text in self.added for part in text):
            raise ValueError("control strings with white space are not supported")
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, self.added)) or '(?!)'})")

        def symbols(token: str) -> str:
            if token.endswith(suffix) and token != suffix:
                token = token.removesuffix(suffix)
                return token[:-1] + chr(ord(token[-1]) + WORD_END_SHIFT)
            return token

        self.ids = {symbols(token): i for token, i in model["vocab"].items()}
        self.texts = {i: text for text, i in self.ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {}
        for rank, (left, right) in enumerate(pairs):
            left, right = symbols(left), symbols(right)
            self.ranks[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.longest_tokens = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.longest_tokens.add_word(text, (len(text), i))
        self.longest_tokens.make_automaton()
        self.lengths = {i: len(text) for i, text in self.texts.items()}
        self.shorter = {i: next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
                        for i, text in self.texts.items()}
        self.pairs: dict[int, bool] = {}
        self.words = RecentWords(KEPT_WORDS)

    def merged(self, text: str) -> list[int]:
        """The ids of a word by its definition: the best-ranked pair merges first, leftmost on ties."""
        parts = [self.ids[symbol] for symbol in text]
        while len(parts) > 1:
            (_, new), at = min((self.ranks.get(pair, (1 << 30, 0)), k)
                               for k, pair in enumerate(zip(parts, parts[1:])))
            if not new:
                break
            parts[at:at + 2] = [new]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their texts stand side by side (left -1: word start)."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        alone = left < 0
        text = self.texts[right] if alone else self.texts[left] + self.texts[right]
        known = self.pairs[left << 32 | right] = self.merged(text) == ([right] if alone else [left, right])
        return known

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-tokenized word in byte symbols."""
        text = piece[:-1] + chr(ord(piece[-1]) + WORD_END_SHIFT)
        size = len(text)
        longest = [-1] * (size + 1)
        for end, (length, token) in self.longest_tokens.iter(text):
            longest[end - length + 1] = token
        pairs, lengths, shorter = self.pairs, self.lengths, self.shorter
        taken, dead = [-1], set()
        at, token, last = 0, longest[0], -1
        while at < size:
            while token >= 0:
                end = at + lengths[token]
                if end not in dead:
                    fits = pairs.get(last << 32 | token)
                    if self.compatible(last, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at, last, token = end, token, longest[end]
            else:
                dead.add(at)
                token = taken.pop()
                at, last, token = at - lengths[token], taken[-1], shorter[token]
        return pack(f"<{len(taken) - 1}I", *taken[1:])

    def encode_plain(self, words: list[str]) -> list[bytes]:
        """Ids of words without white space and control strings, none of them empty, splitting them all at once."""
        if not words:
            return []
        plain = self.normalizer.normalize_str(" ".join(words))
        ends = list(accumulate(len(w) + 1 for w in plain.split(" ")))
        if len(ends) != len(words):
            raise ValueError("a word holds white space")
        found: list[list[bytes]] = [[] for _ in words]
        pieces: dict[str, bytes] = {}
        at = 0
        for piece, (start, _) in self.pre_tokenizer.pre_tokenize_str(plain):
            while start >= ends[at]:
                at += 1
            ids = pieces.get(piece)
            if ids is None:
                ids = pieces[piece] = self.encode_piece(piece)
            found[at].append(ids)
        return list(map(b"".join, found))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words without white space; control strings in them become their own ids."""
        parts = [[part for part in self.added_pattern.split(word) if part] for word in words]
        plain = iter(self.encode_plain([part for word in parts for part in word if part not in self.added]))
        return [b"".join(pack("<I", self.added[part]) if part in self.added else next(plain) for part in word)
                for word in parts]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        return encode_by_words(texts, WHITE_SPACE, self.marks_apart, self.words, self.encode_words)


class OffsetDecoder:
    """Token texts in one buffer, each behind a space, found by an offset table."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        if parsed["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder, whose tokens are joined by spaces")
        texts = {i: t for t, i in parsed["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"] for t in parsed["added_tokens"]}
        pieces = [b" " + texts[i].encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of little-endian unsigned 32-bit ids; ids outside the vocabulary are skipped."""
        tokens = np.frombuffer(ids, "<u4")
        tokens = tokens[tokens < len(self.offsets) - 1]
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        index = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.buffer[index].tobytes()[1:]


@lru_cache(maxsize=2)
def encoder_of(spec: str) -> PairEncoder:
    """A worker keeps its encoder, and the words it has met, from task to task."""
    return PairEncoder(spec)


@lru_cache(maxsize=2)
def decoder_of(spec: str) -> OffsetDecoder:
    return OffsetDecoder(spec)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_spec(path: str) -> str:
    """A tokenizer file's JSON text, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  One row comes
    out for every row in, repeated rows included; null and empty texts give no
    ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for part in slices(batches, "text", ENCODED_BYTES):
            ids = encoder.encode(part.column("text"))
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()),
                "n_tokens": pc.divide(pc.binary_length(ids), 4).cast(pa.int64()),
                "token_ids": ids})

    return keyed_texts(docs, id_col, text_col).mapInArrow(encode, ENCODED)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``decoded`` text to rows of :func:`encode_texts`; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(shared.value)
        for part in slices(batches, "token_ids"):
            texts = [decoder.decode(ids or b"") for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(decode, DECODED)


def encoded_documents(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every row of ``documents``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or default_tokenizer()
    found = decode_ids(encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path), path)
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
