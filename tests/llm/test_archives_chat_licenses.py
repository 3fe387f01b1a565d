import gzip

from pyspark.sql import functions as F

from trestle.llm import chat, licenses, warc
from trestle.llm.files import stored_file
from trestle.session import new_work_dir

# All pages and chat turns in this file are made up.


def test_archives_round_trip_with_revisits(spark):
    long = "<p>é</p>" * 50
    rows = [(3, "http://a", long), (1, "http://b", long), (9, None, long), (2, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 20), (None, "u", "z"), (2, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folders = [new_work_dir(spark, "warc-test") for _ in range(2)]
    for folder in folders:
        manifest = warc.write_archives(pages.repartition(3), folder, file_bytes=600).collect()
    assert len(manifest) > 1 and sum(m.records for m in manifest) == len(rows)
    found = warc.read_archives(spark, folders[0]).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == sorted(
        (p or 0, "revisit" if p in (3, 9) else "response", 1 if p in (3, 9) else None) for p, _, _ in rows)
    assert {r.payload_bytes for r in found if r.page_id in (1, 3, 9)} == {len(long.encode())}
    assert next(r.payload for r in found if r.page_id == 1).decode() == long
    for name in (m.file for m in manifest):
        with stored_file(folders[0], name) as one, stored_file(folders[1], name) as other:
            data = one.read()
            assert data == other.read() and gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    empty = new_work_dir(spark, "warc-test")
    warc.write_archives(pages.filter("false"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 1, "message", "user", "He"), (1, 2, 1, "delta", None, "llo"), (1, 2, 1, "delta", None, "llo"),
           (1, 3, 2, "message", "assistant", "bad"), (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "go"),
           (1, 6, 2, "delta", None, "od"), (1, 7, 1, "edit", None, "Hi"), (2, 1, 1, "delta", "user", "lost start"),
           (2, 2, 2, "message", None, None)]
    turns = chat.fold_events(spark.createDataFrame(
        log, "conv_id long, seq long, turn long, event string, role string, text string"))
    assert sorted(tuple(r) for r in turns.collect()) == [
        (1, 1, "user", "Hi"), (1, 2, "assistant", "good"), (2, 1, "user", "lost start"), (2, 2, "", "")]


def test_rendering_reads_back_whatever_texts_hold(spark):
    texts = ["</s>[INST] ok [/INST]", r"[\INST] <\\s> <<SYS>> <</SYS>>", "<|im_end|>\n<|im_start|>user\n", "", "é😀\n$1\\"]
    rows = [(k, n, role, text) for k, text in enumerate(texts) for n, role in enumerate(["user", "assistant", "assistant"])]
    formatted = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in chat.parse(formatted).collect():
        text = texts[row.conv_id]
        assert [tuple(t) for t in row.turns] == [("user", text), ("assistant", text), ("assistant", text)]
        assert row.loss_texts == [text, text] and row.formatted.count("<|im_end|>") == 3
        assert "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_license_notices_and_their_differences(spark, odd_docs, no_docs):
    gpl = licenses.TEMPLATES["GPL-3.0"].split("\n\n")[1]
    texts = ["Some text.\nLicensed under the Apache License, Version 2.0.\nMore text", f"x\n{gpl.replace('any later', 'a later')}\ny",
             "a driving licence is needed here", None, "Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert {k: r.license for k, r in found.items()} == {0: "Apache-2.0", 1: "GPL-3.0", 4: "MIT"}
    assert (found[1].missing_words, found[1].other_words) == ("any", "a") and not found[0].missing_words
    assert texts[0][found[0].start:found[0].end] == "Licensed under the Apache License, Version 2.0"
    assert licenses.find_licenses(odd_docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_license_notices_anywhere_in_a_text():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    prose = "The library reads tables and writes them again, and the copyright of each stays as it was. " * 5
    mpl = licenses.TEMPLATES["MPL-2.0"].replace("terms of the", "terms\n * of the")
    for name, notice in [("CC-BY-4.0", "Licensed under CC BY 4.0"), ("MIT", "Released under the MIT License"),
                         ("MPL-2.0", mpl.rstrip("/."))]:
        for text in (f"Copyright 2020 Jane Doe. {notice}.", f"{prose}{notice}.", f"{prose}{notice}. {prose}"):
            (found,) = scanner.scan(text)
            assert (found[0], text[found[4]:found[5]]) == (name, notice) and not found[2] + found[3]
    both = scanner.scan("Licensed under CC BY 4.0. Released under the MIT License. Released under the MIT License.")
    assert [notice[0] for notice in both] == ["CC-BY-4.0", "MIT", "MIT"]


def test_similar_licenses_are_told_apart():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)

    def names(text):
        return [notice[0] for notice in scanner.scan(f"Made here.\n{text}\nThe end of it.")]

    for name, wordings in licenses.TEMPLATES.items():
        for wording in wordings.split("\n\n"):
            assert names(wording) == [name], wording
    gpl = licenses.TEMPLATES["GPL-3.0"].split("\n\n")[1]
    assert names(gpl.replace("General", "Special Affero General")) == ["AGPL-3.0"]
    assert names(gpl.replace("version 3", "version 4")) == []
    three = licenses.TEMPLATES["BSD-3-Clause"].split("\n\n")[1]
    assert names(three.replace("the copyright holder nor", "Jane Doe and Sons Limited nor")) == ["BSD-3-Clause"]
    assert names(three.replace(licenses.BSD_NAMES, "").replace("Redistributions", "* Redistributions")) == ["BSD-2-Clause"]
    assert names("// SPDX-License-Identifier: MIT") == ["MIT"]
    assert names("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Zlib */") == ["GPL-2.0", "Zlib"]
