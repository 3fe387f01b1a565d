"""Vector code compression: product quantisation in exact integers.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its codebook.  Codebooks are learned by k-means over all
vectors.  Everything is computed in integers, so the same vectors give the same
codes on any machine and in any order.

Distances need the products of all parts with all entries.  Matrix products are
fast only in floating point, which is exact below 2**53, so integers are broken
into limbs that keep every product below that, and the products of limbs are put
together in 64-bit integers (``limb_products``).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.session import new_work_dir

#: Codebooks, entries in each (at most 256, for two hex digits), and rounds of k-means.
PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Components are multiplied by this and rounded down.
SCALE = 1024

#: Vectors compared at once inside a task.
BLOCK_ROWS = 4096


def limb_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of two integer matrices, exact wherever the result fits 64 bits."""
    bits = (53 - (max(left.shape[1], 1) - 1).bit_length()) // 2

    def limbs(matrix: np.ndarray) -> Iterator[np.ndarray]:
        while matrix.size and (matrix.max() >= 1 << bits or matrix.min() <= -(1 << bits)):
            yield (matrix & ((1 << bits) - 1)).astype(np.float64)
            matrix = matrix >> bits
        yield matrix.astype(np.float64)

    total, of_right = np.zeros((len(left), len(right)), np.int64), list(limbs(right))
    for i, a in enumerate(limbs(left)):
        for j, b in enumerate(of_right):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(vectors: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every vector and part (the lower one on ties), and the squared distances summed over parts."""
    codes, errors, start = np.zeros((len(vectors), len(books)), np.int64), np.zeros(len(vectors), np.int64), 0
    for k, book in enumerate(books):
        part = vectors[:, start:start + book.shape[1]]
        start += book.shape[1]
        distances = (book * book).sum(1) - 2 * limb_products(part, book)
        codes[:, k] = distances.argmin(1)
        errors += (part * part).sum(1) + distances[np.arange(len(part)), codes[:, k]]
    return codes, errors


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, vector, label`` with scaled integer components, without unusable rows, stored once.

    Unusable are null and empty vectors and those with null or non-finite
    components, or with such large ones that squared distances exceed 64 bits.
    """
    x = F.col("vector")
    room = F.lit(2.0 ** 30 / SCALE) / F.sqrt(F.size(x))
    usable = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < room), F.lit(False)))
    path = new_work_dir(vectors.sparkSession, "vectors")
    (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
     .filter(x.isNotNull() & (F.size(x) > 0)).filter(usable)
     .withColumn("vector", F.transform(x, lambda v: F.floor(v * SCALE))).write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_codebooks(stored: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks of ``stored`` (see ``integer_vectors``), one integer matrix for each part.

    They start as the parts of the vectors with the smallest ids.  In each round
    all vectors choose their nearest entries; every task adds up its own, and
    Spark adds one row per task and component.  Entries become the mean of their
    parts, rounded down; those that nobody chose stay.
    """
    first = stored.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    start = np.array([row.vector for row in first if len(row.vector) == len(first[0].vector)], np.int64)
    width = start.shape[1]
    edges = [width * k // parts for k in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    same = stored.filter(F.size("vector") == width).select("vector")

    def round_sums(books: list[np.ndarray]):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
            for _, vectors in _blocks(batches, width):
                codes, _ = nearest(vectors, books)
                for k, total in enumerate(sums):
                    order = np.argsort(codes[:, k], kind="stable")
                    used, begins, times = np.unique(codes[order, k], return_index=True, return_counts=True)
                    total[used, :-1] += np.add.reduceat(vectors[order, edges[k]:edges[k + 1]], begins, axis=0)
                    total[used, -1] += times
            flat = np.concatenate([total.ravel() for total in sums])
            yield pa.record_batch({"place": np.flatnonzero(flat), "total": flat[flat != 0]})
        return add_up

    for _ in range(rounds):
        found = same.mapInArrow(round_sums(books), "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        flat = np.zeros(sum(book.size + len(book) for book in books), np.int64)
        flat[found.place] = found.total
        cuts = np.cumsum([book.size + len(book) for book in books])[:-1]
        totals = [part.reshape(len(book), -1) for part, book in zip(np.split(flat, cuts), books)]
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), book) for t, book in zip(totals, books)]
    return books


def encode_vectors(stored: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: entry numbers as hex digits, and the squared distance to the entries."""
    width = sum(book.shape[1] for book in books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _blocks(batches, width):
            codes, errors = nearest(vectors, books)
            digits, size = codes.astype(np.uint8).tobytes().hex(), 2 * len(books)
            yield pa.record_batch({"vec_id": part.column("vec_id"), "label": part.column("label"),
                                   "code": pa.array([digits[k:k + size] for k in range(0, len(digits), size)], pa.string()),
                                   "error": pa.array(errors)})

    kinds = dict(stored.dtypes)
    return stored.filter(F.size("vector") == width).mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")


def decode_vector(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in the original scale."""
    return np.concatenate([book[number] for number, book in zip(bytes.fromhex(code), books)]) / SCALE


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors with ``error`` and ``label_error`` (summed over the label), and the codebooks.

    Unusable vectors (see ``integer_vectors``) and those with another length than
    the vector of the smallest id are left out.  Repeated rows are coded each,
    null labels count as one label, and an empty table gives no rows.
    """
    stored = integer_vectors(vectors, id_col, vector_col, label_col)
    books = fit_codebooks(stored)
    path = new_work_dir(vectors.sparkSession, "vector-codes")
    encode_vectors(stored, books).write.parquet(path)
    coded = vectors.sparkSession.read.parquet(path)
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), books


def coded_embeddings(spark, tables_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with a digest of the codebooks they refer to."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
