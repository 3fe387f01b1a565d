"""Language-model scores of texts from a bigram model over word classes.

The probability of a text is the product, over its words and a final end mark, of
the chance that the word's class follows the class before it and the chance of
the word within its class.  Classes are learned by exchange clustering: every
word in turn moves to the class that makes the corpus most likely.

* Words are counted over the whole corpus.  The more frequent ones form the
  vocabulary, which fits a task; the others are one class of their own, whose word
  counts are joined, so every count is exact however many words there are.
* The most frequent words are clustered on the counts of their neighbours
  (``exchange_classes``), whose number is bounded by the square of that of words.
* Each further word of the vocabulary then joins the class that fits its neighbours
  best, all words side by side.

Words and bigrams are counted over every document that is not held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.batches import slices
from trestle.llm.terms import byte_table, split_words
from trestle.session import new_work_dir

WORD_BYTES = byte_table(b"\t\n\x0b\x0c\r ")

#: Most words that are sent to every task, and the count that a word needs to be among them.
VOCABULARY, MIN_COUNT = 1 << 16, 5

#: Learned classes, the words that exchange clustering moves, and how often it goes through them at most.
CLASSES, CLUSTERED, ROUNDS = 64, 1024, 12

#: Longer words are known by a digest, which bounds what a vocabulary weighs.
LONGEST_WORD = 64

#: Text counted at once, and tokens handled at once.
COUNTED_BYTES, BLOCK_TOKENS = 8 << 20, 1 << 19


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words and their texts; a digest behind a space, which no word holds, stands for a long word."""
    words, text = split_words(texts, WORD_BYTES)
    long = pc.greater(pc.binary_length(words), LONGEST_WORD)
    if pc.any(long).as_py():
        digests = [b" " + sha256(w).digest() for w in words.filter(long).to_pylist()]
        words = pc.replace_with_mask(words, long, pa.array(digests, pa.binary()))
    return words, text


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all ``text`` values, stored once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", COUNTED_BYTES):
            found = _words(part.column("text"))[0].value_counts()
            yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    path = new_work_dir(texts.sparkSession, "word-counts")
    texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _size_class() -> Column:
    """Grows with the count; few values however large counts are."""
    return F.floor(F.log2("n") * 64)


def vocabulary_limit(counts: DataFrame, most: int, min_count: int) -> int:
    """The least size class from which on at most ``most`` words are as frequent, and seen ``min_count`` times."""
    sizes = counts.filter(F.col("n") >= min_count).groupBy(_size_class().alias("size")).count().orderBy(F.desc("size")).toPandas()
    fits = sizes["size"][sizes["count"].cumsum() <= most]
    return int(fits.min()) if len(fits) else 1 << 30


def number_words(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """The token numbers of every text, and its words outside the vocabulary, stored once.

    Numbers are places in ``vocabulary``; the next number stands for any other
    word, and the one behind it ends each text.  ``row`` tells rows apart.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches, "text"):
            words, text = _words(part.column("text"))
            found = pc.fill_null(pc.index_in(words, value_set=known), len(known)).to_numpy()
            rows = np.arange(part.num_rows + 1)
            starts, other = np.searchsorted(text, rows), found == len(known)
            ids = np.insert(found, starts[1:], len(known) + 1)
            yield pa.record_batch({
                "row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "ids": pa.ListArray.from_arrays(pa.array(starts + rows, pa.int32()), pa.array(ids, pa.int32())),
                "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(text[other], rows), pa.int32()),
                                                   words.filter(pa.array(other)))})

    path = new_work_dir(texts.sparkSession, "numbered-words")
    (texts.withColumn("row", F.monotonically_increasing_id())
     .mapInArrow(number, f"row bigint, doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, ids array<int>, others array<binary>")
     .write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows, their token numbers in one array, and where each row ends in it."""
    for batch in batches:
        ends, start = np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_TOKENS)))
            part = batch.slice(start, stop - start)
            yield part, pc.list_flatten(part.column("ids")).to_numpy(), ends[start:stop] - before
            start = stop


def pair_counts(numbered: DataFrame, kinds: np.ndarray) -> np.ndarray:
    """How often each kind of token follows each other, over all texts; ``kinds`` has the kind of every number.

    The last kind must be that of the end mark, which also stands before each text.
    """
    size = int(kinds[-1]) + 1
    shared = numbered.sparkSession.sparkContext.broadcast(kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, ids, _ in _token_blocks(batches):
            kind = shared.value[ids]
            total += np.bincount(np.concatenate([[size - 1], kind[:-1]]) * size + kind, minlength=size * size)
        yield pa.record_batch({"pair": np.flatnonzero(total), "n": total[total > 0]})

    sums = (numbered.select("ids").mapInArrow(count, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size * size, np.int64)
    counts[sums.pair] = sums.n
    return counts.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def class_gains(pairs: np.ndarray, after: np.ndarray, before: np.ndarray, itself: float, classes: int) -> np.ndarray:
    """What the corpus gains in log-likelihood if a word joins each of the first ``classes`` classes.

    ``pairs`` counts class pairs without the word, ``after`` and ``before`` the
    classes on its right and left, ``itself`` how often it follows itself.
    """
    gain = np.zeros(classes)
    for rows, around in ((pairs[:classes], after), (pairs[:, :classes].T, before)):
        met = np.flatnonzero(around)
        gain += (_xlogx(rows[:, met] + around[met]) - _xlogx(rows[:, met])).sum(1)
    # Of the pairs within a class, both sides change at once.
    own, right, left = pairs.diagonal()[:classes], after[:classes], before[:classes]
    gain += _xlogx(own + right + left + itself) - _xlogx(own + right) - _xlogx(own + left) + _xlogx(own)
    word = after.sum() + itself
    for size in (pairs[:classes].sum(1) + left, pairs[:, :classes].sum(0) + right):
        gain -= _xlogx(size + word) - _xlogx(size)
    return gain


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for every word of a matrix of word pairs, whose last two words (others, end) keep classes of their own.

    Words start dealt out by frequency.  Each moves to the class that makes the
    pairs most likely, until none moves or ``rounds`` have passed.
    """
    words = len(pairs) - 2
    kind = np.concatenate([np.arange(words) % classes, [classes, classes + 1]])
    counts, turned = pairs.astype(np.float64), np.ascontiguousarray(pairs.T, np.float64)
    member = np.eye(classes + 2)[kind]
    after, before = counts @ member, turned @ member
    between = member.T @ after
    for _ in range(rounds):
        moved = 0
        for word in range(words):
            old, itself = kind[word], counts[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= itself
            left[old] -= itself
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= itself
            gains = class_gains(between, right, left, itself, classes)
            new = int(gains.argmax())
            new = new if gains[new] > gains[old] + 1e-6 else old
            between[new] += right
            between[:, new] += left
            between[new, new] += itself
            if new != old:
                kind[word], moved = new, moved + 1
                after[:, old] -= turned[word]
                after[:, new] += turned[word]
                before[:, old] -= counts[word]
                before[:, new] += counts[word]
        if not moved:
            break
    return kind


def join_classes(numbered: DataFrame, kinds: np.ndarray, classes: int, first: int) -> np.ndarray:
    """Give words from number ``first`` on, so far in the class of others, the classes that fit their neighbours best.

    A word next to itself counts as next to another word without a class.
    """
    if first >= len(kinds) - 2:
        return kinds
    size, spark = classes + 2, numbered.sparkSession
    shared = spark.sparkContext.broadcast((kinds, pair_counts(numbered, kinds).astype(np.float64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, _ = shared.value
        for _, ids, _ in _token_blocks(batches):
            ids = ids.astype(np.int64)
            last = np.concatenate([[len(kinds) - 1], ids[:-1]])
            mine = (ids >= first) & (ids < len(kinds) - 2) & (ids != last)
            with_left = ids[mine] * 2 * size + kinds[last[mine]]
            mine = (last >= first) & (last < len(kinds) - 2)
            with_right = last[mine] * 2 * size + size + kinds[ids[mine]]
            slot, n = np.unique(np.concatenate([with_left, with_right]), return_counts=True)
            yield pa.record_batch({"word": slot // (2 * size), "side": slot % (2 * size), "n": n})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, between = shared.value
        for batch in batches:
            chosen = []
            for sides, times in zip(batch.column("sides").to_pylist(), batch.column("times").to_pylist()):
                around = np.zeros(2 * size)
                around[sides] = times
                before, after, rest = around[:size], around[size:], between.copy()
                rest[classes] -= after
                rest[:, classes] -= before
                chosen.append(int(class_gains(rest, after, before, 0, classes).argmax()))
            yield pa.record_batch({"word": batch.column("word"), "kind": pa.array(chosen, pa.int64())})

    found = (numbered.select("ids").mapInArrow(count, "word bigint, side bigint, n bigint")
             .groupBy("word", "side").agg(F.sum("n").alias("n"))
             .groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("around"))
             .select("word", F.col("around.side").alias("sides"), F.col("around.n").alias("times"))
             .mapInArrow(choose, "word bigint, kind bigint").toPandas())
    kinds = kinds.copy()
    kinds[found.word] = found.kind
    return kinds


@dataclass
class ClassModel:
    """Base-10 logarithms by token number (``emits``, ``base``) and by pairs of classes (``follows``).

    For words outside the vocabulary, the logarithm of their count, raised by one, is to be added.
    """

    kinds: np.ndarray
    follows: np.ndarray
    emits: np.ndarray
    base: np.ndarray
    known: np.ndarray
    tokens: int


def fit_model(training: DataFrame, counts: np.ndarray, other_tokens: int, other_words: int,
              classes: int = CLASSES, clustered: int = CLUSTERED) -> ClassModel:
    """Learn classes and probabilities from numbered texts (see ``number_words``).

    ``counts`` has those of the vocabulary, ``other_tokens`` and ``other_words``
    the number of all and of distinct words outside it.  Chances of classes are
    drawn towards how common each is, by the weight of one token.
    """
    first = min(clustered, len(counts))
    kinds = np.concatenate([np.minimum(np.arange(len(counts)), first), [first, first + 1]])
    kinds = exchange_classes(pair_counts(training, kinds), classes)[kinds]
    kinds = join_classes(training, kinds, classes, first)
    pairs = pair_counts(training, kinds)
    sizes, ends = pairs.sum(0), int(pairs[:, -1].sum())
    tokens, distinct = int(sizes.sum()), len(counts) + other_words + (ends > 0)
    share = (sizes + 1) / (tokens + len(sizes))
    n = np.concatenate([counts, [0, ends]])
    return ClassModel(
        kinds, np.log10((pairs + share) / (pairs.sum(1, keepdims=True) + 1)),
        np.concatenate([np.log10(counts / np.maximum(sizes[kinds[:-2]], 1)), [-np.log10(other_tokens + other_words + 1), 0]]),
        np.log10((n + 1) / (tokens + distinct + 1)), n > 0, tokens)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                classes: int = CLASSES, clustered: int = CLUSTERED, vocabulary: int = VOCABULARY) -> DataFrame:
    """Scores of every row of ``docs``; the model learns from the rows where ``held_out`` is not true.

    Columns: ``doc_id, held_out, n_tokens`` (words and the end mark), ``n_known``
    (tokens seen in learning), ``train_tokens, base_score`` (a model of single
    words, each count raised by one), ``score`` (the class model) and its
    ``perplexity``.  Scores are base-10 logarithms of the text's probability.
    Null, empty and blank texts hold the end mark alone; repeated rows are scored
    and learned from each; without rows to learn from all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.filter(~F.col("held_out"))
    counts = word_counts(learned.select("text"))
    limit = vocabulary_limit(counts, vocabulary, MIN_COUNT)
    frequent = (F.col("n") >= MIN_COUNT) & (_size_class() >= limit)
    others = counts.filter(~frequent)
    words = counts.filter(frequent).toPandas()
    words["word"] = words.word.map(bytes)
    words = words.sort_values(["n", "word"], ascending=[False, True])
    other_tokens, other_words = others.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    numbered = number_words(texts, pa.array(words.word.tolist(), pa.binary()))
    model = fit_model(numbered.filter(~F.col("held_out")), words.n.to_numpy(np.int64), other_tokens, other_words, classes, clustered)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part, ids, stops in _token_blocks(batches):
            kind, starts = m.kinds[ids], np.concatenate([[0], stops[:-1]])
            logs = m.follows[np.concatenate([[len(m.follows) - 1], kind[:-1]]), kind] + m.emits[ids]
            yield pa.record_batch({
                "row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": stops - starts, "n_known": np.add.reduceat(m.known[ids].astype(np.int64), starts),
                "base_score": np.add.reduceat(m.base[ids], starts), "score": np.add.reduceat(logs, starts)})

    scored = numbered.select("row", "doc_id", "held_out", "ids").mapInArrow(
        score, f"row bigint, doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    # Both models raise the count of a word outside the vocabulary by one, so one sum serves them.
    more = (numbered.select(F.col("row").alias("of_row"), F.explode("others").alias("word")).join(others, "word")
            .groupBy("of_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("met")))
    extra = F.coalesce("more", F.lit(0.0))
    return (scored.join(more, F.col("row") == F.col("of_row"), "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("bigint").alias("train_tokens"), (F.col("base_score") + extra).alias("base_score"),
                    (F.col("score") + extra).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of its documents, chosen by their ids, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
