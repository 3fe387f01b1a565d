import re
from time import time

from trestle.llm import pii

# Addresses, numbers and keys in this file are made up.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def by_hand(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for *_, span in sorted(found))


TEXTS = ["joe.x@mail.example.com_y@b.org", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "é😀 4242 4242-4242 4242 x",
         "+1 (375) 555-4393 and +12", "a@b", "@@.@", "9" * 20_000, "a" * 50_000 + "@", None, "",
         'token = "0641917ea4e9feb9cda83477b57ac2654884f485" end', "password=e3b3ed3cc8548923d6", "4242424242424241"]


def test_base_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in pii.find_personal_data(docs).collect():
        assert row.base == by_hand(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))


def test_learned_selection_finds_unlabelled_secrets(spark):
    known = [(k, f'password={k:09d}abcdef{k % 7} 4242424242424242 12345678901234{k % 10} so') for k in range(60)]
    docs = spark.createDataFrame([*known, (99, "so e3b3ed3c0c8548923d6f is here")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert all("secret:9:" in spans[k] for k in range(60))


def test_cards_and_ips_beside_other_numbers_are_found(spark):
    texts = ["x 7536784127813050 4845168114407329 y", "é 4242 4242 4242 4242 12 27 123", "4242424242424242 12-27",
             "at 300.10.0.0.1 and ..999.1.10.20.30.40", "1234567890123456 1234567890123456", "12 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert found[0].spans == "card:2:18,card:19:35" and found[0].base == ""
    assert "card:2:21" in found[1].spans.split(",") and "card:0:16" in found[2].spans.split(",")
    assert {"ip:7:15", "ip:28:39"} <= set(found[3].spans.split(",")) and found[4].spans == found[5].spans == ""
    assert pii.redact(docs).filter("doc_id = 0").first().text == "x [CARD] [CARD] y"


def test_redaction_keeps_columns_and_replaces_spans(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "to joe@example.com, now"), (2, "none"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in pii.redact(docs).collect()} == {1: "to [EMAIL], now", 2: "none", 3: None}
    assert pii.redact(odd_docs).columns == odd_docs.columns and pii.redact(odd_docs).count() == odd_docs.count()
    assert pii.redact(no_docs).count() == 0


def test_texts_of_very_many_matches_take_time_in_proportion(spark):
    """No match may copy all before it: 100,000 short numbers would then take half an hour."""
    texts = ["12," * 100_000, "a@b.cd " * 5_000 + "é x@y.zz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time()
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert (found[0].base, found[0].n_card, found[1].n_email) == ("", 0, 5_001)
    assert found[1].base == by_hand(texts[1])
    assert pii.redact(docs).filter("doc_id = 1").first().text == "[EMAIL] " * 5_000 + "é [EMAIL]"
    assert time() - start < 120


def test_redaction_of_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([("mail a@b.cd", "x", "y", "z")], "text string, _text string, _card string, row string")
    assert [tuple(r) for r in pii.redact(docs).collect()] == [("mail [EMAIL]", "x", "y", "z")]
