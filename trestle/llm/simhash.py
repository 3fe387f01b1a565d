"""Near-duplicate documents by SimHash fingerprints, pivot distance tables and connected components.

Every text gets a 64-bit fingerprint; two fingerprints are linked when few
bits differ, and linked documents form groups.  Equal fingerprints collapse to
one row first, so copies cost nothing afterwards.

Candidates for links come from an equality join: with the 64 bits cut into
blocks, two fingerprints that differ in at most ``max_bits`` bits agree on all
but ``max_bits`` of the blocks, so every choice of that many blocks serves as
a join key.  Each fingerprint also carries its Hamming distances to many
reference fingerprints (pivots).  A distance to a pivot changes by at most one
for every differing bit, so a candidate pair whose distances to any pivot lie
further apart than ``max_bits`` is discarded, and only the survivors have their
own distance computed.

A join key held by very many fingerprints would make a quadratic number of
pairs.  Such dense keys are linked another exact way: two fingerprints differ
in at most two bits when some 64-bit value lies within one bit of both, and a
value has at most 65 fingerprints within one bit of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.batches import keyed_texts, slices
from trestle.session import new_work_dir

SHINGLE_WORDS, MAX_BITS = 3, 2
PIVOTS, BLOCKS = 16, 5

#: Fingerprints that may share one join key before the key counts as dense.
DENSE = 200

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set when it is set in over half of the text's shingle hashes; no words give zero.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    and repeated shingles count each time.  A text with fewer words than a
    shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), np.uint64)
    bits = np.zeros(64, np.int64)
    for part in np.split(hashes, range(255, len(hashes), 255)):
        bits += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long.  Null texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "fp": found.view(np.int64)})

    return keyed_texts(docs, id_col, text_col).mapInArrow(compute, "doc_id bigint, fp bigint")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _block_keys(max_bits: int) -> Column:
    """One hash key for each choice of blocks on which two linked fingerprints may agree."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1)
              for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(k), *chosen)
                     for k, chosen in enumerate(combinations(blocks, BLOCKS - max_bits))])


def links(nodes: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints in ``nodes`` (column ``fp``), enough to connect all
    that differ in at most ``max_bits`` (0 to 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints link at up to two differing bits")
    spark = nodes.sparkSession
    pivots = F.array(*[_distance(F.col("fp"), F.xxhash64(F.lit(k))).cast("tinyint") for k in range(PIVOTS)])
    keyed = nodes.select("fp", pivots.alias("pivots"), F.explode(_block_keys(max_bits)).alias("key"))
    sizes = nodes.select(F.explode(_block_keys(max_bits)).alias("key")).groupBy("key").count()
    shared = keyed.join(sizes.filter(F.col("count").between(2, dense)).select("key"), "key")

    left = shared.select("key", F.col("fp").alias("a"), F.col("pivots").alias("of_a"))
    right = shared.select("key", F.col("fp").alias("b"), F.col("pivots").alias("of_b"))
    near = reduce(Column.__and__, [F.abs(F.get("of_a", F.lit(k)) - F.get("of_b", F.lit(k))) <= max_bits
                                   for k in range(PIVOTS)])
    sparse_links = (left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & near
                              & (_distance(F.col("a"), F.col("b")) <= max_bits))
                    .select("a", "b"))

    crowded = (nodes.select("fp", F.explode(_block_keys(max_bits)).alias("key"))
               .join(sizes.filter(F.col("count") > dense).select("key"), "key", "left_semi")
               .select("fp").distinct())
    reach = [F.lit(0), *[F.shiftleft(F.lit(1).cast("long"), k) for k in range(64)]][:65 if max_bits else 1]
    around = crowded.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(bit) for bit in reach])).alias("point"))
    near_point = around.groupBy("point").agg(F.collect_set("fp").alias("fps")).filter(F.size("fps") > 1)
    # At one bit a link needs the point itself among the fingerprints, at two any of them will do.
    centre = F.array_min("fps") if max_bits == 2 else F.when(F.array_contains("fps", F.col("point")), F.col("point"))
    stars = near_point.select(centre.alias("a"), F.explode("fps").alias("b")).filter("a <> b")
    found = sparse_links.unionByName(stars).distinct()
    path = new_work_dir(spark, "simhash-links")
    found.write.parquet(path)
    return spark.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller neighbours.  The
    number of steps grows with the logarithm of the longest chain.  Each step
    is written to the shared folder, so a lost executor costs one step.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    step, before, now = 0, None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.filter("a > b").distinct(), f"large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"small-{step}")
        step, before, now = step + 1, now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for every row; the component is named by its smallest doc_id.

    Null, empty and blank texts share the fingerprint zero and so one group
    (with any text whose fingerprint is near zero).  Rows that repeat a doc_id
    are all kept.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(path)
    marked = spark.read.parquet(path)
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(nodes, max_bits)).withColumnRenamed("node", "fp")
    grouped = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all its columns.

    Of rows that repeat this id one stays.  Rows without an id cannot be told
    apart and are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.filter("doc_id > component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
    repeated = (groups.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("_repeated")).count()
                .filter("count > 1").select("_repeated"))
    if repeated.isEmpty():
        return kept
    again = kept[id_col] == F.col("_repeated")
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates([id_col]))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: ``doc_id, fingerprint (hex), component_id``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
