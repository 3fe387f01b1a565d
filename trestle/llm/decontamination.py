"""Benchmark decontamination: find test items inside training texts.

The test items form an inverted index with BM25 weights.  Every passage of
every text is a query against it, and all items that score above a threshold
are retrieved by block-max WAND: an item's possible score is bounded first by
the largest weight of each of the passage's words, then by the largest weight
within the item's block, and only items that can still reach the threshold are
scored.  Weights are divided by what the item scores against itself, so one
threshold suits short and long items.  A retrieved item counts as leaked when
both its question and its answer overlap the text around one of the passages that
retrieve it.  The score ignores the order of words, so every such passage is
checked, the best first, until one holds the item.

Passages overlap by half, so that an item lies whole in one of them; items
longer than half a passage are indexed in parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.batches import keep_rows, keyed_texts, slices

#: Words of a passage; a new one starts every half.
PASSAGE_WORDS = 128

#: BM25 score, relative to the item's own, from which an item is retrieved.
MIN_SCORE = 0.6

#: Share of the word shingles of question and of answer that the text must hold.
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.5

#: Items in one index, which is sent to every task; more items make more indexes, searched in turn.
INDEX_ITEMS = 1_000

K1, B, BLOCK = 1.2, 0.75, 3

#: Bounds are kept in single precision.
ROUNDING = 1e-3

WORD = re.compile(r"\w+")

LEAKS = ("doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, "
         "start bigint, end bigint")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[k:] for k in range(n))))


def cut_item(text: str) -> tuple[str, str]:
    """Question and answer of an item kept as one text: the answer is the last sentence,
    or the last third of the words when that leaves either side under three words."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    question, answer = " ".join(sentences[:-1]), sentences[-1]
    if min(len(words_of(question)), len(words_of(answer))) < 3:
        words = text.split()
        cut = ceil(len(words) * 2 / 3)
        question, answer = " ".join(words[:cut]), " ".join(words[cut:])
    return question, answer


class ItemIndex:
    """Inverted index over test items, given as ``(item_id, question, answer)``."""

    def __init__(self, items: list[tuple[int, str, str]]):
        self.items, units = [], []
        for item_id, question, answer in items:
            sides = words_of(question), words_of(answer)
            words = sides[0] + sides[1]
            if not words:
                continue
            parts = ceil(len(words) / (PASSAGE_WORDS // 2))
            size = ceil(len(words) / parts)
            units += [(words[k:k + size], len(self.items)) for k in range(0, len(words), size)]
            self.items.append((item_id, *map(self.side, sides), len(words)))
        units.sort(key=lambda unit: (len(unit[0]), unit[1]))
        self.item_of = [item for _, item in units]
        holders = Counter(word for words, _ in units for word in set(words))
        mean = sum(len(words) for words, _ in units) / max(len(units), 1)
        postings = defaultdict(list)
        for unit, (words, _) in enumerate(units):
            weights = {w: log(1 + (len(units) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * len(words) / mean)) for w, n in Counter(words).items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((unit, weight / own))
        self.numbers = {word: k for k, word in enumerate(postings, 1)}
        self.units, self.weights = [[]], [[]]
        self.block_tops = np.zeros((len(postings) + 1, ceil(len(units) / BLOCK)), np.float32)
        for number, found in enumerate(postings.values(), 1):
            self.units.append([unit for unit, _ in found])
            self.weights.append([weight for _, weight in found])
            np.maximum.at(self.block_tops[number], np.array(self.units[number]) // BLOCK, self.weights[number])
        self.tops = self.block_tops.max(axis=1, initial=0)

    @staticmethod
    def side(words: list[str]) -> tuple[int, set]:
        """Shingles of a question or an answer; short ones have shorter shingles."""
        n = max(1, min(SHINGLE_WORDS, len(words) // 3))
        return n, set(shingles(words, n))

    def retrieve(self, words: list[int]) -> dict[int, float]:
        """All units scoring at least ``MIN_SCORE`` for the distinct known words of a passage."""
        found: dict[int, float] = {}
        at = {word: 0 for word in words}
        while True:
            order = sorted((self.units[w][k], w) for w, k in at.items() if k < len(self.units[w]))
            bound, pivot = 0.0, None
            for unit, word in order:
                bound += self.tops[word]
                if bound >= MIN_SCORE - ROUNDING:
                    pivot = unit
                    break
            if pivot is None:
                return found
            ahead = [word for unit, word in order if unit <= pivot]
            block = pivot // BLOCK
            if self.block_tops[ahead, block].sum() < MIN_SCORE - ROUNDING:
                beyond = min([unit for unit, _ in order if unit > pivot] + [(block + 1) * BLOCK])
            else:
                score = 0.0
                for word in ahead:
                    k = at[word] = bisect_left(self.units[word], pivot, at[word])
                    if k < len(self.units[word]) and self.units[word][k] == pivot:
                        score += self.weights[word][k]
                if score >= MIN_SCORE:
                    found[pivot] = score
                beyond = pivot + 1
            for word in ahead:
                at[word] = bisect_left(self.units[word], beyond, at[word])

    def passages(self, numbers: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Start and distinct known words of each passage that can reach the threshold in some block."""
        half = PASSAGE_WORDS // 2
        keys = np.unique(np.arange(len(numbers)) // half * len(self.tops) + numbers)
        part, word = np.divmod(keys, len(self.tops))
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.add.reduceat(self.block_tops[word], edges)
        bounds[:-1] += bounds[1:]
        edges = np.append(edges, [len(word)] * 2)
        for k in np.flatnonzero(bounds.max(axis=1, initial=0) >= MIN_SCORE - ROUNDING):
            known = np.unique(word[edges[k]:edges[k + 2]])
            if self.block_tops[known].sum(axis=0).max() >= MIN_SCORE - ROUNDING:
                yield int(k) * half, known[known > 0].tolist()

    def overlap(self, item: int, words: list[str], start: int) -> tuple[list[float], list[int]]:
        """Shares of the item's question and answer in the text around a passage, and the places of shared words."""
        _, *sides, length = self.items[item]
        first = max(0, start - length)
        around = words[first:start + PASSAGE_WORDS + length]
        overlaps, shared = [], []
        for n, wanted in sides:
            places = [k for k, shingle in enumerate(shingles(around, n)) if shingle in wanted]
            overlaps.append(len({tuple(around[k:k + n]) for k in places}) / len(wanted) if wanted else 1.0)
            if n > 1:
                shared += [first + k + step for k in places for step in (0, n - 1)]
        return overlaps, shared or [start, min(start + PASSAGE_WORDS, len(words)) - 1]

    def leaks(self, text: str) -> list[tuple]:
        """``(item_id, score, question overlap, answer overlap, start, end)`` of every leaked item.

        Start and end are code points around the words that the text shares with the item.
        """
        words = words_of(text)
        numbers = np.fromiter(map(partial(self.numbers.get), words, [0] * len(words)), np.int64, len(words))
        passages = defaultdict(dict)
        for start, known in self.passages(numbers) if words else ():
            for unit, score in self.retrieve(known).items():
                at = passages[self.item_of[unit]]
                at[start] = max(at.get(start, 0.0), score)
        leaked, spans = [], None
        for item, at in sorted(passages.items()):
            for score, start in sorted(((score, start) for start, score in at.items()), reverse=True):
                overlaps, shared = self.overlap(item, words, start)
                if min(overlaps) >= MIN_OVERLAP:
                    spans = spans or [m.span() for m in WORD.finditer(text.lower())]
                    leaked.append((self.items[item][0], score, *overlaps, spans[min(shared)][0], spans[max(shared)][1]))
                    break
        return leaked


def item_indexes(benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes over all test items, each of at most ``index_items`` items.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer`` or one
    ``text``, which is cut.  Nulls count as empty; items without words are left out.
    """
    if "question" not in benchmark.columns:
        benchmark = benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).alias("answer"))
    rows = benchmark.select("item_id", "question", "answer").orderBy("item_id", "question", "answer")
    batch = []
    for row in rows.toLocalIterator():
        batch.append((row.item_id, row.question or "", row.answer) if row.answer is not None
                     else (row.item_id, *cut_item(row.question or "")))
        if len(batch) == index_items:
            yield ItemIndex(batch)
            batch = []
    if batch:
        yield ItemIndex(batch)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row for every test item found in a text, with scores, overlaps and its place in the text.

    Null and empty texts hold no items.  Repeated rows are each reported, and
    so are items with equal texts.  Documents are never shuffled.
    """
    texts = keyed_texts(docs, id_col, text_col)
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAKS)
    for index in item_indexes(benchmark, index_items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                rows = [(doc_id, *leak) for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                                                part.column("text").to_pylist())
                        for leak in shared.value.leaks(text)]
                columns = zip(*rows) if rows else [[]] * 7
                kinds = [pa.int64()] * 2 + [pa.float64()] * 3 + [pa.int64()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                                 [column.split()[0] for column in LEAKS.split(", ")])

        found = found.unionByName(texts.mapInArrow(search, LEAKS))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                index_items: int = INDEX_ITEMS) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for index in item_indexes(benchmark, index_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = keep_rows(docs, text_col, lambda texts, shared=shared: [not shared.value.leaks(t) for t in texts])
    return docs


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
