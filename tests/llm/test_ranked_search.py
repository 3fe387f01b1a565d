import random
import re
from collections import Counter
from math import floor, log

from trestle.llm import ranked_search as s

PICK = random.Random(8)
WORDS = ["".join(PICK.choices("abcdeñ9", k=PICK.randint(1, 4))) for _ in range(300)]


def prose(n):
    """Made-up words, common ones often."""
    return " ".join(WORDS[int(300 * PICK.random() ** 3)] for _ in range(n)) + PICK.choice([".", "", "\n\t-"])


def ranking_by_hand(docs, items, k=10):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(i, Counter(terms(text))) for i, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * total // length
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return ranked


def test_rankings_equal_scoring_every_document(spark, monkeypatch):
    docs = [(i, prose(PICK.randint(1, 120))) for i in range(600)]
    docs += [(1000 + i, docs[i][1].upper()) for i in range(100)] + [(2000, None), (2001, ""), (2002, " .-\x00"), (None, prose(9))]
    items = [(i, prose(PICK.randint(1, 40))) for i in range(30)] + [(50, None), (51, "zzzz unknown"), (52, "Ñ É")]
    expected = ranking_by_hand(docs, items)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "'y' AS n").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in s.rank_documents(table, queries).collect()) == expected
    assert sorted(tuple(r) for r in s.rank_documents(table, queries, block_terms=100).collect()) == expected


def test_later_segments_change_nothing():
    """Searching many small segments in turn ranks as one large segment does."""
    import numpy as np

    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 20, 400)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    terms = np.concatenate([np.sort(rng.choice(40, n, replace=False)) for n in sizes])
    impacts, ids = rng.integers(0, 6, len(terms)), rng.permutation(400)
    for query in (np.arange(0, 40, 3), np.array([5]), np.arange(40)):
        whole = s.Segment(edges, terms, impacts, 40).best(query, np.full(40, -1), [], ids, 10)
        top, slot = [], np.full(40, -1)
        for a in range(0, 400, 37):
            b = min(a + 37, 400)
            part = slice(edges[a], edges[b])
            top = s.Segment(edges[a:b + 1] - edges[a], terms[part], impacts[part], 40).best(query, slot, top, ids[a:b], 10)
        scores = [(-impacts[edges[d]:edges[d + 1]][np.isin(terms[edges[d]:edges[d + 1]], query)].sum(), ids[d]) for d in range(400)]
        assert top == whole == sorted(x for x in scores if x[0] < 0)[:10]
        assert (slot == -1).all()


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "same words 12"), (1, "four")], "item_id long, text string")
    found = s.rank_documents(odd_docs, queries).collect()
    assert [r.doc_id for r in found if r.rank < 3] and {r.doc_id for r in found} == {4, 6, 7}
    assert s.rank_documents(no_docs, queries).count() == 0 and s.rank_documents(odd_docs, queries.filter("false")).count() == 0
