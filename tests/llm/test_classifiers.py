import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trestle.llm import language_id, quality


def test_language_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    found = language_id.document_languages(spark, sf).filter("held_out").join(docs, "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_language_of_odd_rows(odd_docs, no_docs, spark):
    labelled = spark.createDataFrame([(1, "der und die", "de"), (2, "the and of", "en"), (3, None, "en")],
                                     "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_language(odd_docs, labelled).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (1, 2, 3))
    assert found[4].lang_pred in ("de", "en") and 0 <= found[4].score <= 1
    kept = language_id.drop_unknown_language(odd_docs, odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, None}
    assert language_id.predict_language(no_docs, no_docs).count() == 0


def counts_by_hand(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text).split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + s for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for s in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_plain_counting(spark, odd_docs, no_docs):
    texts = ["a b c d a b c", "a a a a", "x\nx\n\n \n x\nx", "é* # b c\r\nd", "", "1 2 3 1 2 3 4 1 2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.quality_verdicts(docs, docs.filter("false")).collect():
        assert [row[name] for name in quality.COUNTS] == counts_by_hand(texts[row.doc_id])
    assert quality.quality_verdicts(odd_docs, odd_docs.select("doc_id")).count() == odd_docs.count()
    assert quality.quality_verdicts(no_docs, no_docs).count() == 0


def test_junk_is_dropped_and_good_documents_stay(spark, sf):
    labels = spark.read.parquet(os.path.join(sf, "labels.parquet"))
    found = quality.document_quality(spark, sf).filter("NOT base_failed").join(labels, "doc_id")
    kept = {r.good: r.kept for r in found.groupBy((F.col("quality") == 1).alias("good"))
            .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] > 0.98 and kept[False] < 0.4


def test_missing_languages_are_filled_in(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").filter("lang IS NOT NULL AND length(text) > 500")
    blank = docs.withColumn("lang", F.when(~language_id.held_out(), F.col("lang")))
    named = language_id.drop_unknown_language(blank, blank).select("doc_id", F.col("lang").alias("named"))
    rows = named.join(docs, "doc_id").select("named", "lang").collect()
    assert rows and sum(r.named == r.lang for r in rows) > 0.98 * len(rows)


def test_every_trusted_document_counts(spark, monkeypatch):
    docs = spark.range(104_000).selectExpr("id AS doc_id", "concat('w', id) AS text").filter(quality._in_model())
    size = 1 << quality.BUCKET_BITS
    grams = [quality.hashed_ngrams(*quality._word_numbers(row.text)) for row in docs.collect()]
    counts = np.bincount(np.concatenate(grams), minlength=size)
    share = (counts + 1) / (counts.sum() + size)
    assert len(grams) > 50_000
    assert np.allclose(quality.log_ratios(docs, docs), np.log((counts + size * share) / (counts.sum() + size) / share))
    monkeypatch.setattr(quality, "TRUSTED_IDS", 20_000)
    good = docs.filter("doc_id % 3 = 0")
    in_passes = quality.log_ratios(docs, good)
    monkeypatch.undo()
    assert np.array_equal(in_passes, quality.log_ratios(docs, good))
