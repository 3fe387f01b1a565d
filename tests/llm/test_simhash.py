import random

from pyspark.sql import functions as F

from trestle.llm import simhash


def groups(values, linked):
    """Smallest member reachable from each value, by trying all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_links_connect_what_all_pairs_connect(spark):
    pick = random.Random(2)
    fps = {0, -1}
    for _ in range(12):
        centre = pick.getrandbits(64)
        fps |= {(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3)))) - (1 << 63) for _ in range(15)}
    fps = sorted(fps)
    nodes = spark.createDataFrame([(v,) for v in fps], "fp long")
    for max_bits in (0, 1, 2):
        wanted = groups(fps, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
        for dense in (200, 1):
            found = {r.node: r.root for r in simhash.components(simhash.links(nodes, max_bits, dense)).collect()}
            assert {v: found.get(v, v) for v in fps} == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)]
    found = {r.node: r.root for r in simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(found.values()) == {1, 100} and found[160] == 100 and len(found) == 110


def test_fingerprint_follows_its_definition():
    text = "A b  c\td B c d"
    words = text.lower().split()
    hashes = [simhash.xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(5)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(text) == wanted
    assert simhash.fingerprint("A b") == simhash.xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(" \n") == 0


def test_odd_rows_and_first_of_groups(odd_docs, no_docs):
    found = simhash.near_duplicate_groups(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.component_id for r in found.filter("doc_id IN (1, 2, 3)").collect()} == {1}
    kept = simhash.keep_first_of_groups(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.filter(F.col("doc_id").isNotNull()).collect()) == [1, 4, 5, 6, 7]
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.keep_first_of_groups(no_docs).count() == 0
