"""Token ids in binary files of compressed planes.

Ids are cut into blocks of fixed size.  A block is transposed into planes, one
for each byte (or bit) of the ids, so that the planes of high bits are almost
constant, and every plane is compressed by itself.  Behind the blocks lies an
index of their places and of the documents, so a reader can open any block.

    magic | planes of block 0 | planes of block 1 | ... | index | length of index (8 bytes) | magic

Documents are range-sorted by id before they are encoded, so the files taken
in order hold all ids in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trestle.llm.batches import keyed_texts, slices
from trestle.llm.bpe import KEPT_WORDS, default_tokenizer, tokenizer_spec
from trestle.llm.files import commit, new_file, read_manifest, stored_file
from trestle.llm.words import RecentWords, encode_by_words, keeps_marks_apart
from trestle.session import new_work_dir

#: Stands between words that are encoded together.
BAR = "|"

MAGIC, BLOCK_IDS, FILE_IDS, LEVEL = b"TOKPLANE", 1 << 16, 1 << 27, 3

MANIFEST = "file string, documents bigint, tokens bigint, bytes bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


class WordTable:
    """The tokenizers library, asked once for each word (a run between spaces) that a worker meets."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = RecentWords(2 * KEPT_WORDS)
        self.marks_apart = keeps_marks_apart(self.library)
        bar = self.library.encode(BAR, add_special_tokens=False).ids
        self.bar = bar[0] if self.marks_apart and len(bar) == 1 else None

    def encode_apart(self, words: list[str]) -> list[bytes]:
        """Ids of each word, told apart by the library's own account of its words."""
        found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        data = np.array(found.ids, "<u4").tobytes()
        edges = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)).tolist()
        return [data[4 * a:4 * b] for a, b in zip(edges, edges[1:])]

    def encode_joined(self, words: list[str]) -> list[bytes]:
        """Ids of each word from one text with bars between them, for which the library keeps no account."""
        found, = self.library.encode_batch_fast([f" {BAR} ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        data, bars = ids.tobytes(), np.flatnonzero(ids == self.bar).tolist()
        return [data[4 * a + 4:4 * b] for a, b in zip([-1, *bars], [*bars, len(ids)])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        apart = [self.bar is None or BAR in word for word in words]
        slow = iter(self.encode_apart(list(compress(words, apart))))
        fast = iter(self.encode_joined([word for word, alone in zip(words, apart) if not alone]))
        return [next(slow if alone else fast) for alone in apart]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        return encode_by_words(texts, "\n", self.marks_apart, self.words, self.encode_words)


@lru_cache(maxsize=2)
def table_of(spec: str) -> WordTable:
    """A worker keeps its table from task to task."""
    return WordTable(spec)


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of a block of unsigned 32-bit ids, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(columns, axis=1, bitorder="little").T]
    return [plane.tobytes() for plane in columns.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    columns = np.array([np.frombuffer(plane, np.uint8) for plane in planes])
    if len(planes) == 32:
        columns = np.packbits(np.unpackbits(columns, axis=1, count=count), axis=0, bitorder="little")
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


class PlaneWriter:
    """Appends documents to an open file; :meth:`close` writes the index."""

    def __init__(self, out, bits: bool = False, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_bytes = out, bits, 4 * block_ids
        self.pending, self.blocks, self.documents = bytearray(), [], []
        self.at = self.out.write(MAGIC)
        self.tokens, self.compressor = 0, zstandard.ZstdCompressor(level=LEVEL)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.tokens += len(ids) // 4
        self.pending += ids
        while len(self.pending) >= self.block_bytes:
            self.flush(self.block_bytes)

    def flush(self, size: int) -> None:
        planes = [self.compressor.compress(p) for p in to_planes(np.frombuffer(self.pending[:size], "<u4"), self.bits)]
        self.blocks.append((self.at, size // 4, [len(p) for p in planes]))
        self.at += self.out.write(b"".join(planes))
        del self.pending[:size]

    def close(self) -> None:
        if self.pending:
            self.flush(len(self.pending))
        sink = pa.BufferOutputStream()
        index = pa.record_batch({
            "blocks": pa.array([[{"at": a, "ids": n, "planes": p} for a, n, p in self.blocks]],
                               pa.list_(pa.struct({"at": pa.int64(), "ids": pa.int64(), "planes": pa.list_(pa.int64())}))),
            "doc_ids": pa.array([[d for d, _ in self.documents]], pa.list_(pa.int64())),
            "lengths": pa.array([[n for _, n in self.documents]], pa.list_(pa.int64()))})
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        data = self.compressor.compress(sink.getvalue().to_pybytes())
        self.at += self.out.write(data + len(data).to_bytes(8, "little") + MAGIC)


def read_documents(file) -> Iterator[tuple[int | None, int, bytes]]:
    """``doc_id``, place of the first id in the file, and ids of every document in an open file."""
    size = file.size()
    file.seek(size - 16)
    length = int.from_bytes(file.read(8), "little")
    if file.read(8) != MAGIC:
        raise ValueError("not a complete token file")
    file.seek(size - 16 - length)
    plain = zstandard.ZstdDecompressor()
    index = pa.ipc.open_stream(plain.decompress(file.read(length))).read_all().to_pylist()[0]
    blocks, held, start = iter(index["blocks"]), bytearray(), 0
    for doc_id, count in zip(index["doc_ids"], index["lengths"]):
        while len(held) < 4 * count:
            block = next(blocks)
            file.seek(block["at"])
            held += from_planes([plain.decompress(file.read(n)) for n in block["planes"]], block["ids"]).tobytes()
        yield doc_id, start, bytes(held[:4 * count])
        del held[:4 * count]
        start += count


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", bits: bool = False, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode whole texts and write them with ``end_id`` behind each; returns the manifest, one row per file.

    Null and empty texts are the end id alone; rows that repeat a document are
    all written, ordered by their text.  Rows without an id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, partition, number = table_of(shared.value), TaskContext.get().partitionId(), 0
        rows = (row for part in slices(batches, "text")
                for row in zip(part.column("doc_id").to_pylist(), table.encode(part.column("text")).to_pylist()))
        more = next(rows, None)
        while more:
            name = f"part-{partition:06d}-{number:04d}.tokens"
            with new_file(folder, name) as out:
                writer = PlaneWriter(out, bits)
                while more and writer.tokens < file_ids:
                    writer.add(more[0], more[1] + end)
                    more = next(rows, None)
                writer.close()
            number += 1
            yield pa.record_batch({"file": [name], "documents": [len(writer.documents)], "tokens": [writer.tokens],
                                   "bytes": [writer.at]})

    ordered = keyed_texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return commit(ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                  .mapInArrow(write, MANIFEST), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every stored document; ``start`` counts all ids before it."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = read_manifest(spark, folder).select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with stored_file(folder, entry["file"], seekable=True) as file:
                rows, held = [], 0
                for doc_id, start, ids in read_documents(file):
                    rows.append((doc_id, entry["start"] + start, len(ids) // 4, ids))
                    held += len(ids)
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, DOCUMENTS)


def stored_documents(spark, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ``documents`` table as token files below the shared folder and list what they hold."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder,
                      tokenizer_path or default_tokenizer(), end_id)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
