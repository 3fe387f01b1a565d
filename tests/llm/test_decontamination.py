import random

from trestle.llm import decontamination as d

PICK = random.Random(4)
WORDS = ["".join(PICK.choices("abcdefghij", k=PICK.randint(2, 7))) for _ in range(900)]


def prose(n):
    """Made-up words, common ones often."""
    return " ".join(WORDS[int(900 * PICK.random() ** 3)] for _ in range(n))


ITEMS = [(k, f"{prose(PICK.randint(8, 40))}? {prose(PICK.randint(3, 12))}.") for k in range(150)] + [(150, prose(400))]


def test_retrieval_equals_scoring_every_item():
    index = d.ItemIndex([(k, *d.cut_item(text)) for k, text in ITEMS])
    for text in [f"{prose(40)} {ITEMS[k][1]} {prose(30)}" for k in range(0, 150, 5)]:
        known = sorted({index.numbers[w] for w in d.words_of(text) if w in index.numbers})
        scores = {}
        for word in known:
            for unit, weight in zip(index.units[word], index.weights[word]):
                scores[unit] = scores.get(unit, 0) + weight
        found = index.retrieve(known)
        assert found.keys() == {u for u, s in scores.items() if s >= d.MIN_SCORE} and found


def test_leaks_are_found_whole_and_clean_texts_left(spark, odd_docs, no_docs):
    clean = [(k, prose(500)) for k in range(40)]
    dirty = [(100 + k, f"{prose(PICK.randint(0, 300))} {text.upper() if k % 2 else text} {prose(50)}")
             for k, text in ITEMS]
    docs = spark.createDataFrame(clean + dirty, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (1000, 40):
        found = {(r.doc_id, r.item_id) for r in d.find_leaks(docs, items, index_items=size).collect()}
        assert found == {(100 + k, k) for k, _ in ITEMS}
    assert {r.doc_id for r in d.drop_leaked(docs, items).collect()} == set(range(40))
    assert d.find_leaks(odd_docs, items).count() == 0 and d.find_leaks(no_docs, items).count() == 0
    assert d.drop_leaked(odd_docs, items.filter("false")).count() == odd_docs.count()


def test_question_without_its_answer_is_no_leak(spark):
    items = spark.createDataFrame([(1, prose(30), prose(12)), (2, None, None)], "item_id long, question string, answer string")
    question = items.first().question
    docs = spark.createDataFrame([(1, question), (2, f"{question} {items.first().answer}")], "doc_id long, text string")
    assert [r.doc_id for r in d.find_leaks(docs, items).collect()] == [2]


def test_a_copy_is_found_beside_passages_with_the_same_words():
    pick = random.Random(5)
    index = d.ItemIndex([(k, *d.cut_item(text)) for k, text in ITEMS])
    for k in (3, 40, 77):
        words = d.words_of(ITEMS[k][1])
        mixed = " ".join(pick.sample(words, len(words)))
        gap = " ".join(["zzz"] * 400)
        for text in (f"{ITEMS[k][1]} {gap} {mixed}", f"{mixed} {gap} {ITEMS[k][1]}"):
            (leak,) = [leak for leak in index.leaks(text) if leak[0] == k]
            assert leak[2:4] == (1.0, 1.0) and text[leak[4]:leak[5]] == ITEMS[k][1].rstrip(".")
        assert not [leak for leak in index.leaks(f"{mixed} {gap} {mixed}") if leak[0] == k]
