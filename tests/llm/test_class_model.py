import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trestle.llm import class_model as c

PICK = random.Random(6)
NOUNS, VERBS = [f"n{k}" for k in range(30)], [f"V{k}" for k in range(30)]


def sentence(n):
    """Made-up text in which words of two kinds take turns."""
    return " ".join(PICK.choice((NOUNS, VERBS)[k % 2]) for k in range(n))


def likelihood(pairs, kind):
    member = np.eye(kind.max() + 1)[kind]
    between = member.T @ pairs @ member
    return (between * np.log(np.maximum(between, 1))).sum() - 2 * (between.sum(1) * np.log(np.maximum(between.sum(1), 1))).sum()


def pairs_of(sequence, size):
    pairs = np.zeros((size, size))
    np.add.at(pairs, (np.roll(sequence, 1), sequence), 1)
    return pairs


def test_gain_is_the_change_in_likelihood():
    rng = np.random.default_rng(1)
    pairs, kind = pairs_of(rng.integers(0, 12, 900), 12), np.concatenate([np.arange(10) % 3, [3, 4]])
    for word in range(10):
        member = np.eye(5)[kind]
        member[word] = 0
        gains = c.class_gains(member.T @ pairs @ member, pairs[word] @ member, pairs[:, word] @ member, pairs[word, word], 3)
        moved = [likelihood(pairs, np.where(np.arange(12) == word, new, kind)) for new in range(3)]
        assert np.allclose(gains - gains[0], np.array(moved) - moved[0])


def test_exchange_finds_classes_that_take_turns():
    sequence = np.random.default_rng(2).integers(0, 20, 8000) * 2 + np.arange(8000) % 2
    pairs = np.zeros((42, 42))
    pairs[:40, :40] = pairs_of(sequence, 40)
    shuffled = np.random.default_rng(3).permutation(40)
    kind = c.exchange_classes(pairs[np.ix_([*shuffled, 40, 41], [*shuffled, 40, 41])], classes=2)
    assert len(set(kind[:40][shuffled % 2 == 0])) == 1 and len(set(kind[:40])) == 2 and list(kind[40:]) == [2, 3]


def test_counts_and_base_scores_equal_plain_counting(spark):
    texts = [(k, sentence(PICK.randint(0, 60)) + PICK.choice(["", "\x0b rare%d" % k, " É é"])) for k in range(200)]
    texts += [(k, text) for k, text in texts[:20]] + [(300, None), (301, "unseen N1 x"), (302, "y" * 500), (303, "y" * 500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'s' AS score", "'r' AS row").repartition(3)

    def tokens(text):
        lowered = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]

    counts = Counter(t for k, text in texts if k % 3 and k != 301 for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    expected = sorted((k, len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                       round(sum(log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(text)), 6)) for k, text in texts)
    for vocabulary, clustered in ((1 << 16, 1024), (40, 20)):
        found = c.score_texts(docs, F.expr("doc_id % 3 = 0 OR doc_id = 301"), classes=4, clustered=clustered, vocabulary=vocabulary).collect()
        assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
        held = [r for r in found if r.held_out and r.doc_id < 300 and r.n_tokens > 10]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_add_up_to_one(spark):
    texts = spark.createDataFrame([(k, sentence(30), False) for k in range(60)], "doc_id long, text string, held_out boolean")
    counts = Counter(w.lower() for row in texts.collect() for w in row.text.split())
    words = sorted(counts, key=lambda w: (-counts[w], w))[:50]
    n, others = np.array([counts[w] for w in words]), [k for w, k in counts.items() if w not in words]
    numbered = c.number_words(texts, pa.array([w.encode() for w in words]))
    model = c.fit_model(numbered, n, sum(others), len(others), classes=3, clustered=40)
    assert np.allclose((10 ** model.follows).sum(1), 1)
    within = np.bincount(model.kinds, 10 ** model.emits)
    assert np.allclose(within[[0, 1, 2, 4]], 1)
    assert np.isclose(within[3] * (sum(k + 1 for k in others) + 1), 1)


def test_held_out_documents_are_likelier_than_by_single_words(spark, sf):
    held = c.document_scores(spark, sf).filter("held_out")
    score, base, n = held.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score / n > base / n + 0.1


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    found = c.score_texts(odd_docs, F.lit(False))
    assert found.count() == odd_docs.count() and found.filter("score > 0 OR isnan(score) OR score IS NULL").count() == 0
    assert {r.n_tokens for r in found.filter("doc_id <= 3").collect()} == {1}
    assert c.score_texts(no_docs, F.lit(False)).count() == 0
    unlearned = c.score_texts(odd_docs, F.lit(True))
    assert unlearned.filter("n_known = 0 AND base_score = 0 AND score <= 0").count() == odd_docs.count()
