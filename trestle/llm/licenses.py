"""License scans by conditional compression.

A block of text that repeats a license notice compresses much better when the
compressor already knows the notice.  Around each word that speaks of licensing
lies a candidate block for every template, long enough for the notice to start
or end there; it is compressed alone and with the template as zstandard's raw
dictionary.  Templates that save on the block are confirmed by comparing words, which
finds where the notice starts and ends: the result names the words of the
template that the text lacks and the words it has instead, and a template with
too many differences, or a difference in a word that names the license or its
version, is turned down.  Of several the one that shares most words, less its
differences, counts.  Lines with SPDX identifiers name their licenses themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trestle.llm.batches import keyed_texts, slices

BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."""

BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software."""


def gnu_notices(name: str, version: str, work: str = "program", marks: str = ";;") -> str:
    """The short and the usual notice of a GNU license; ``marks`` follow "free software" and "Foundation"."""
    return f"""This work is licensed under the GNU {name}, version {version}.

This {work} is free software{marks[0]} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{marks[1]} either version {version} of the License, or (at your option) any later version."""


#: Public license notices by SPDX identifier; a name may have several wordings, parted by a blank line.
TEMPLATES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": f"""Released under the MIT License.

Licensed under the MIT License.

{MIT_GRANT}

{MIT_GRANT} {MIT_DISCLAIMER}""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "GPL-2.0": gnu_notices("General Public License", "2"),
    "GPL-3.0": gnu_notices("General Public License", "3", marks=":,"),
    "LGPL-2.0": gnu_notices("Library General Public License", "2", "library"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3", marks=":,"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3", marks=":,"),
    "BSD-2-Clause": f"{BSD_SOURCE} {BSD_DISCLAIMER}",
    "BSD-3-Clause": f"""{BSD_SOURCE} {BSD_NAMES}

{BSD_SOURCE} {BSD_NAMES} {BSD_DISCLAIMER}""",
    "BSD-4-Clause": f"""{BSD_SOURCE} {BSD_ADVERTISING} {BSD_NAMES}

{BSD_SOURCE} {BSD_ADVERTISING} {BSD_NAMES} {BSD_DISCLAIMER}""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": """Licensed under CC BY 4.0.

This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.

This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.

This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
}

CUE = re.compile(r"licen[sc]|copyright|permission is hereby|permission to use|redistribution and use|free software", re.I)
WORD = re.compile(r"\w+(?:[.-]\w+)*")

#: Words that tell one license from another; a notice that lacks one or has another in its place is no match.
NAMING = re.compile(r"affero|lesser|gnu|apache|mit|mozilla|mpl|creative|commons|cc|by(-\w+)+|attribution(-\w+)*")
VERSION = re.compile(r"v?\d+(\.\d+)*")

#: A line that names licenses by their identifiers, joined by AND, OR and WITH (an exception).
SPDX_ID = r"[A-Za-z0-9]+(?:[.-]+[A-Za-z0-9]+)*\+?"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID}\)*)*)")
SPDX_PART = re.compile(rf"(?:WITH[ \t]+)?{SPDX_ID}")

#: Smallest share of its compressed size that a notice must save, and of a template's words that it must hold.
#: A block need save only half of that, since the other text in it packs now better, now worse.
MIN_SAVED, MIN_WORDS = 0.3, 0.85

#: Lower levels miss most of a short notice that starts in the middle of a block.
LEVEL = 15

FOUND = ("doc_id bigint, license string, saved double, missing_words string, other_words string, "
         "start bigint, end bigint")


class LicenseScanner:
    def __init__(self, templates: dict[str, str]):
        self.templates = []
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        for name, wordings in templates.items():
            for wording in wordings.split("\n\n"):
                known = zstandard.ZstdCompressionDict(wording.lower().encode(), zstandard.DICT_TYPE_RAWCONTENT)
                given = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
                alone = len(self.plain.compress(wording.lower().encode()))
                self.templates.append((name, len(wording) + len(wording) // 4, WORD.findall(wording.lower()), given, alone))

    def saved(self, text: str, given: zstandard.ZstdCompressor, alone: int = 0) -> float:
        """What knowing the template saves, as a share of the compressed size of the text, or of ``alone`` bytes."""
        data = text.lower().encode()
        size = len(self.plain.compress(data))
        return (size - len(given.compress(data))) / (alone or size)

    def compare(self, block: str, words: list[str]) -> tuple[list[str], list[str], int, int]:
        """Words of the template that the notice lacks, words in their place, and the notice's start and end.

        The notice is the run of shared words with the fewest differences; words shared by chance before or
        behind it stay out.
        """
        places = list(WORD.finditer(block.lower()))
        shared = SequenceMatcher(None, words, [m[0] for m in places], autojunk=False).get_matching_blocks()[:-1]
        best, gain, first = (0, 0, 0), 0, 0
        for k, run in enumerate(shared):
            gap = run.b - shared[k - 1].b - shared[k - 1].size if k else 0
            if gain <= gap:
                gain, first = 0, k
            else:
                gain -= gap
            gain += run.size
            best = max(best, (gain, -first, k + 1))
        notice = shared[-best[1]:best[2]]
        if not notice:
            return words, [], 0, 0
        held = {k for run in notice for k in range(run.a, run.a + run.size)}
        same = {k for run in notice for k in range(run.b, run.b + run.size)}
        low, high = min(same), max(same)
        return ([w for k, w in enumerate(words) if k not in held],
                [places[k][0] for k in range(low, high) if k not in same], places[low].start(), places[high].end())

    @staticmethod
    def same_license(words: list[str], differing: list[str]) -> bool:
        """Whether no differing word names a license, or a version where the template has one."""
        versioned = any(map(VERSION.fullmatch, words))
        return not any(NAMING.fullmatch(w) or versioned and VERSION.fullmatch(w) for w in differing)

    @staticmethod
    def identifiers(line: re.Match) -> list[tuple]:
        """A notice for every license that an identifier line names; the line is its own template."""
        parts = [part for part in SPDX_PART.finditer(line[0], line.start(1) - line.start())
                 if part[0] not in ("AND", "OR", "NONE", "NOASSERTION") and not part[0].startswith("WITH")]
        return [(re.sub(r"(-only|-or-later|\+)$", "", part[0]), 1.0, "", "",
                 line.start() + (part.start() if k else 0), line.start() + part.end()) for k, part in enumerate(parts)]

    def scan(self, text: str) -> list[tuple]:
        """``(license, saved, missing, other, start, end)`` of every notice in a text, without overlaps."""
        found, at, free = [], 0, 0
        while cue := CUE.search(text, at):
            at = cue.end()
            if line := SPDX_LINE.match(text, max(cue.start() - len("SPDX-"), 0)):
                found += self.identifiers(line)
                at = free = line.end()
                continue
            confirmed = []
            for name, reach, words, given, alone in self.templates:
                start = max(cue.start() - reach, free)
                block = text[start:cue.end() + reach]
                if self.saved(block, given, alone) < MIN_SAVED / 2:
                    continue
                missing, other, low, high = self.compare(block, words)
                differences = len(missing) + len(other)
                if differences > (1 - MIN_WORDS) * len(words) or not self.same_license(words, missing + other) or not (
                        start + low < cue.end() and cue.start() < start + high):
                    continue
                saved = self.saved(block[low:high], given)
                if saved >= MIN_SAVED:
                    confirmed.append((2 * differences - len(words), -saved, name, missing, other, start + low, start + high))
            if confirmed:
                _, saved, name, missing, other, start, end = min(confirmed)
                found.append((name, -saved, " ".join(missing), " ".join(other), start, end))
                at = free = max(at, end)
        return found


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row for every license notice in a text, with its place and its exact wording differences.

    Null and empty texts have none; repeated rows are each reported.
    """
    templates = templates or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates)
        kinds = [pa.int64(), pa.string(), pa.float64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        for part in slices(batches, "text"):
            rows = [(doc_id, *notice) for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                                              part.column("text").to_pylist())
                    for notice in scanner.scan(text)]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             [column.split()[0] for column in FOUND.split(", ")])

    return keyed_texts(docs, id_col, text_col).mapInArrow(scan, FOUND)


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
