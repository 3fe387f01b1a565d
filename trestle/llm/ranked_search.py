"""Ranked lexical search of many queries over all documents by the Best Position Algorithm.

A first pass over the texts keeps, for every document, how often it holds the
words of the queries, and gives the statistics that word weights depend on.
Search then works on segments of documents that fit a task.  In a segment every
word has an impact list: its documents by falling contribution to a score.  A
query reads the lists of its words from the top.  Each document found is looked
up in the other lists at once, and the places where it stands there count as
seen.  Behind the places seen without a gap, no unseen document can contribute
more than the next place does, so the sum of those next places bounds all unseen
documents.  Reading stops when it lies strictly below the score in the last rank.

Results of earlier segments of a task count as well, so later segments stop sooner.
Every task hands on at most one ranking for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.batches import keyed_texts, slices
from trestle.llm.terms import byte_table, split_words
from trestle.session import new_work_dir

#: Words are runs of ASCII digits and letters and of all characters beyond ASCII.
TERM_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

TOP_K = 10

#: Pairs of query and word searched in one pass over the documents; more queries take more passes.
QUERY_TERMS = 1_000_000

#: Entries of the impact lists that a task holds at once.
SEGMENT_ENTRIES = 1_000_000

#: Places read from each list at first; doubled each time.
FIRST_STEP = 4


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id, term`` (bytes), each pair once; queries that repeat an id are one query."""
    texts = keyed_texts(queries.filter(F.col(id_col).isNotNull()), id_col, text_col)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, text = split_words(part.column("text"), TERM_BYTES)
            yield pa.record_batch({"item_id": part.column("doc_id").take(pa.array(text)), "term": words})

    return texts.mapInArrow(split, f"item_id {dict(texts.dtypes)['doc_id']}, term binary").distinct()


def count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id``, length ``n`` in words, and the numbers in ``terms`` of the known words with their counts; stored once."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches, "text"):
            words, text = split_words(part.column("text"), TERM_BYTES)
            number = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            found, times = np.unique((text * len(known) + number)[number >= 0], return_counts=True)
            edges = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(known)), pa.int32())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n": np.bincount(text, minlength=part.num_rows),
                "terms": pa.ListArray.from_arrays(edges, pa.array(found % max(len(known), 1), pa.int32())),
                "times": pa.ListArray.from_arrays(edges, pa.array(times, pa.int64()))})

    path = new_work_dir(docs.sparkSession, "term-counts")
    docs.mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n bigint, terms array<int>, times array<bigint>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Segment:
    """Impact lists of some documents, which can also be entered by document."""

    def __init__(self, edges: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.edges, self.terms, self.impacts = edges, terms, impacts
        self.doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        self.order = np.lexsort((-impacts, terms))
        self.starts = np.searchsorted(terms[self.order], np.arange(n_terms + 1))
        self.place = np.empty(len(terms), np.int64)
        self.place[self.order] = np.arange(len(terms)) - self.starts[terms[self.order]]

    def best(self, query: np.ndarray, slot: np.ndarray, top: list[tuple[int, int]], ids: np.ndarray,
             k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``top`` and this segment's documents, as pairs of negative score and id.

        ``slot`` is an array of -1 for all words, which is used and given back.
        """
        lists = [self.order[self.starts[t]:self.starts[t + 1]] for t in query]
        lists = [found for found in lists if len(found)]
        sizes = np.array([len(found) for found in lists], np.int64)
        offsets = np.cumsum(sizes) - sizes
        for number, found in enumerate(lists):
            slot[self.terms[found[0]]] = number
        seen, position, step = np.zeros(sizes.sum(), bool), [0] * len(lists), FIRST_STEP
        met = np.zeros(0, np.int64)
        while True:
            bound = sum(int(self.impacts[found[at]]) for found, at in zip(lists, position) if at < len(found))
            if not bound or len(top) == k and bound < -top[-1][0]:
                break
            ahead = [found[at:at + step][~seen[start + at:start + min(at + step, len(found))]]
                     for found, at, start in zip(lists, position, offsets)]
            docs = np.unique(self.doc[np.concatenate(ahead)])
            begins, lengths = self.edges[docs], self.edges[docs + 1] - self.edges[docs]
            ends = np.cumsum(lengths)
            entries = np.arange(ends[-1]) + np.repeat(begins - ends + lengths, lengths)
            number = slot[self.terms[entries]]
            mine = number >= 0
            seen[offsets[number[mine]] + self.place[entries[mine]]] = True
            sums = np.concatenate([[0], np.cumsum(np.where(mine, self.impacts[entries], 0))])
            scores = sums[ends] - sums[ends - lengths]
            if len(top) == k:
                docs, scores = docs[scores >= -top[-1][0]], scores[scores >= -top[-1][0]]
            elif len(docs) > k:
                least = np.partition(scores, -k)[-k]
                docs, scores = docs[scores >= least], scores[scores >= least]
            top = sorted([*top, *((-s, d) for s, d in zip(scores.tolist(), ids[docs].tolist()) if s > 0)])[:k]
            for number, (found, start) in enumerate(zip(lists, offsets)):
                behind = seen[start + position[number]:start + len(found)]
                position[number] += int(behind.argmin()) if len(behind) and not behind.all() else len(behind)
            step *= 2
        slot[query] = -1
        return top


def search_block(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents of every task for the queries in ``pairs`` (item_id, term)."""
    spark = docs.sparkSession
    found = pairs.toPandas()
    terms = pa.array(sorted(set(found.term.map(bytes))), pa.binary())
    counts = count_terms(docs, terms)
    n_docs, length = counts.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    df = dict(zip(held.term.tolist(), held["count"].tolist()))
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    found["number"] = pc.index_in(pa.array(found.term.map(bytes), pa.binary()), value_set=terms).to_numpy(zero_copy_only=False)
    queries = {item: np.sort(own.to_numpy(np.int64)) for item, own in found.groupby("item_id")["number"]}
    shared = spark.sparkContext.broadcast((weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        tops, slot = {item: [] for item in queries}, np.full(len(weights), -1)
        for rows in _segments(batches):
            sizes = pc.list_value_length(rows.column("terms")).to_numpy()
            term, tf = (pc.list_flatten(rows.column(c)).to_numpy().astype(np.int64) for c in ("terms", "times"))
            m = np.array([10 + 90 * n * n_docs // length for n in rows.column("n").to_pylist()], np.int64)
            impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
            segment = Segment(np.concatenate([[0], np.cumsum(sizes)]), term, impacts, len(weights))
            ids = rows.column("doc_id").to_numpy()
            for item, query in queries.items():
                tops[item] = segment.best(query, slot, tops[item], ids, k)
        rows = [(item, doc, -score) for item, top in tops.items() for score, doc in top]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                              ["item_id", "doc_id", "score"])

    return counts.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(pc.list_flatten(batch.column("terms")))
        if entries >= SEGMENT_ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if entries:
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP_K, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", block_terms: int = QUERY_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest score above 0 for every query.

    Ids are integers.  Equal scores rank by doc_id.  Null texts hold no words;
    documents without an id count in the statistics but are not ranked; repeated
    documents rank each.  Queries without known words have no rows.
    """
    pairs = query_terms(queries, query_id_col, query_text_col)
    path = new_work_dir(docs.sparkSession, "query-terms")
    pairs.write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path)
    texts = keyed_texts(docs, id_col, text_col)
    blocks = max(1, ceil(pairs.count() / block_terms))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [search_block(texts, pairs.filter(block == number), k) for number in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    by_rank = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(by_rank)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The ten documents of the ``documents`` table closest to each item of ``benchmark``."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
