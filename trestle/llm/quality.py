"""Quality rules: counts per document and a hashed n-gram likelihood ratio.

Two multinomials over hashed word n-grams are counted: one over documents
trusted to be good, one over the raw corpus.  A document's score is the mean
log ratio of the two over its n-grams, so length does not matter.  Documents
whose score lies below a threshold are dropped; the threshold is the score that
all but a small share of held-out trusted documents reach, the same for every
document and every run.

Both counts, scores and the threshold cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.batches import keyed_texts, slices
from trestle.session import new_work_dir

#: Hash buckets of the multinomials, as a power of two, and the longest n-gram in words.
BUCKET_BITS, NGRAM_WORDS = 16, 2

#: Share of held-out trusted documents that may score below the threshold.
TRUSTED_LOSS = 0.002

#: Scores are compared in steps of this size when the threshold is sought.
SCORE_STEP = 0.001

#: Ids of trusted documents sent to every task in one pass over the documents.
TRUSTED_IDS = 4_000_000

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

WHITE_SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _word_numbers(text: str) -> tuple[np.ndarray, list[bytes]]:
    """Each word of the text as its position in the list of distinct words."""
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(w, len(known)) for w in text.encode("utf-8", "surrogatepass").split()]
    return np.array(numbers, np.int64), list(known)


def repeated_words(numbers: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(numbers) < 4:
        return 0
    _, pairs = np.unique(numbers[:-1] * distinct + numbers[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * distinct + numbers[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: str, numbers: np.ndarray, distinct: int) -> list[int]:
    """The values of ``COUNTS`` for one text."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return [len(numbers), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(numbers, distinct)]


def hashed_ngrams(numbers: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Bucket of every n-gram of up to ``NGRAM_WORDS`` lower-cased words, repeats included."""
    hashes = np.array([crc32(w.lower()) for w in words], np.uint64)[numbers] if words else np.zeros(0, np.uint64)
    grams, found = hashes, []
    for n in range(NGRAM_WORDS):
        if n:
            grams = grams[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[n:]
        found.append(grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64)


def _in_model(id_col: str = "doc_id"):
    """Half of the labelled documents build the trusted model, the others set the threshold."""
    return F.pmod(F.xxhash64(id_col), F.lit(2)) == 0


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for every bucket.

    ``docs`` has ``doc_id, text``; ``trusted`` has the ids of good documents.
    These are sent to the tasks, so no text is shuffled; more than
    ``TRUSTED_IDS`` of them take further passes over the documents.  Each task sums
    its own documents, and Spark adds up one row per task and bucket.
    Bucket probabilities of the trusted model are drawn towards the raw corpus
    by as many pseudo-counts as there are buckets.
    """
    size, spark = 1 << BUCKET_BITS, docs.sparkSession
    chosen = trusted.filter(_in_model()).select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    passes = max(1, -(-chosen.count() // TRUSTED_IDS))

    def count_with(ids, all_count: bool):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, raw, good = ids.value, np.zeros(size, np.int64), np.zeros(size, np.int64)
            for part in slices(batches, "text"):
                numbers = part.column("doc_id").cast(pa.int64())
                places = np.searchsorted(known, numbers.fill_null(0).to_numpy())
                trusted = (np.append(known, 0)[places] == numbers.fill_null(0).to_numpy()) & (places < len(known))
                trusted &= numbers.is_valid().to_numpy(zero_copy_only=False)
                for text, is_good in zip(part.column("text").to_pylist(), trusted.tolist()):
                    if all_count or is_good:
                        grams = np.bincount(hashed_ngrams(*_word_numbers(text)), minlength=size)
                        raw += grams
                        if is_good:
                            good += grams
            seen = np.flatnonzero(raw)
            yield pa.record_batch({"bucket": seen, "raw": raw[seen] * all_count, "good": good[seen]})
        return count

    counted = []
    for number in range(passes):
        ids = chosen.filter(F.pmod(F.hash("doc_id"), F.lit(passes)) == number).toPandas().doc_id.to_numpy(np.int64)
        counted.append(docs.mapInArrow(count_with(spark.sparkContext.broadcast(np.sort(ids)), number == 0),
                                       "bucket bigint, raw bigint, good bigint"))
    sums = (reduce(DataFrame.unionByName, counted)
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))).toPandas()
    raw, good = np.zeros(size), np.zeros(size)
    raw[sums.bucket], good[sums.bucket] = sums.raw, sums.good
    if not good.sum():
        return np.zeros(size)
    share = (raw + 1) / (raw.sum() + size)
    return np.log((good + size * share) / (good.sum() + size) / share)


def score_documents(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, the counts and the ``score`` (0 for a text without words) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, scores = [], []
            for text in part.column("text").to_pylist():
                numbers, words = _word_numbers(text)
                counts.append(text_counts(text, numbers, len(words)))
                scores.append(float(shared.value[hashed_ngrams(numbers, words)].mean()) if words else 0.0)
            columns = zip(*counts) if counts else [[]] * len(COUNTS)
            yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()),
                                   **{name: pa.array(c, pa.int64()) for name, c in zip(COUNTS, columns)},
                                   "score": pa.array(scores, pa.float64())})

    return docs.mapInArrow(measure, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", score double")


def score_threshold(scored: DataFrame, trusted: DataFrame, loss: float = TRUSTED_LOSS) -> float:
    """The score below which at most a share ``loss`` of the held-out trusted documents lie.

    Without held-out documents nothing is dropped (minus infinity).
    """
    steps = (scored.filter((F.col("n_words") >= MIN_WORDS) & ~_in_model())
             .join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
             .groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).count().orderBy("step").toPandas())
    below = steps["count"].cumsum() - steps["count"]
    allowed = steps.step[below <= loss * steps["count"].sum()]
    return float(allowed.max() * SCORE_STEP) if len(allowed) else float("-inf")


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``score`` for every row of ``docs``.

    ``trusted`` names good documents by ``doc_id``.  Null and empty texts have
    no words and fail the base rules, as does any text of under ``MIN_WORDS``
    words or one whose repeated windows hold over half of its words.  The
    scored rows are written once below the shared folder and read from there.
    """
    texts = keyed_texts(docs, id_col, text_col)
    path = new_work_dir(docs.sparkSession, "quality")
    score_documents(texts, log_ratios(texts, trusted)).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    threshold = score_threshold(scored, trusted)
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality verdicts of the ``documents`` table; good, non-toxic rows of ``labels`` are trusted."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            labels.filter("quality = 1 AND toxic = 0").select("doc_id"))
