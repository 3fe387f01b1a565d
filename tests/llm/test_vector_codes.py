import numpy as np
from pyspark.sql import functions as F

from trestle.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<float>, label int, error string, code string"


def codes_by_hand(rows, entries=256):
    """Plain k-means over Python integers: codes and errors by id, and the codebooks."""
    kept = sorted((i, [int(np.floor(float(np.float32(x)) * 1024)) for x in vector]) for i, vector in rows)
    size = len(kept[0][1]) // 4
    parts = [[vector[k * size:(k + 1) * size] for _, vector in kept] for k in range(4)]
    books = [part[:entries] for part in parts]

    def choose(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(4):
        for k, part in enumerate(parts):
            chosen = [choose(x, books[k])[1] for x in part]
            groups = [[x for x, at in zip(part, chosen) if at == number] for number in range(len(books[k]))]
            books[k] = [[sum(c) // len(c) for c in zip(*g)] if g else old for g, old in zip(groups, books[k])]
    final = [[choose(x, book) for x in part] for part, book in zip(parts, books)]
    return {i: ("".join(f"{f[at][1]:02x}" for f in final), sum(f[at][0] for f in final))
            for at, (i, _) in enumerate(kept)}, books


def test_limbs_give_exact_products():
    random = np.random.default_rng(1)
    for top in (3, 1 << 20, 1 << 28):
        a, b = random.integers(-top, top, (50, 33)), random.integers(-top, top, (40, 33))
        assert (v.limb_products(a, b) == [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]).all()


def test_codes_equal_plain_clustering(spark):
    random = np.random.default_rng(2)
    rows = [(int(i), random.normal(size=8).round(1).tolist()) for i in random.permutation(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(50)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] + [0.0] * 7), (-4, [float("inf")] + [0.0] * 7), (-5, []),
           (-6, [1e30] * 8)]
    table = spark.createDataFrame([(i, x, None if i % 5 == 0 else i % 5, "e", "c") for i, x in rows + odd], SCHEMA).repartition(5)
    coded, books = v.compress_vectors(table)
    expected, expected_books = codes_by_hand(rows)
    found = coded.collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(rows)
    assert [book.tolist() for book in books] == expected_books
    sums = {r.label: r.total for r in coded.groupBy("label").agg(F.sum("error").alias("total")).collect()}
    assert all(r.label_error == sums[r.label] for r in found) and len(sums) == 5
    decoded = v.decode_vector(found[0].code, books)
    assert decoded.shape == (8,) and abs(decoded - np.array(dict(rows)[found[0].vec_id])).max() < 3


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0, 2.0, 3.0], 1, "", ""), (2, [0.5, 1.0], 1, "", "")], SCHEMA)
    assert [tuple(r) for r in v.compress_vectors(few)[0].select("vec_id", "code", "error").collect()] == [(1, "00000000", 0)]
    assert v.compress_vectors(few.filter("false"))[0].count() == 0
