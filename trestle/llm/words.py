"""Token ids of whole texts, put together from the ids of their distinct words.

Words repeat far more often than they are new.  The words of a slice of texts
are split and numbered by Arrow, each distinct one is looked up once in a table
that the worker keeps, and the ids of the texts are gathered by offsets.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


#: A mark behind a letter starts a piece of its own in tokenizers that keep letters and marks apart.
MARK = r"([A-Za-zà-öø-ÿ])([.,;:!?])"


def keeps_marks_apart(tokenizer: Tokenizer) -> bool:
    """Whether a space between a letter and the mark behind it changes no ids."""
    controls = "\n".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return (not re.search(MARK, controls) and tokenizer.pre_tokenizer is not None
            and [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a, a")] == ["a", ",", "a"])


class RecentWords(dict):
    """Ids of words met lately: when the table is full it becomes the older one, and words still in use return."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.older = limit, {}

    def recall(self, words: list[str], learn: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Ids of distinct words; ``learn`` gives those of words in neither table."""
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        known = list(map(self.get, words))
        missing = [at for at, ids in enumerate(known) if ids is None]
        if new := [words[at] for at in missing if words[at] not in self.older]:
            self.update(zip(new, learn(new)))
        for at in missing:
            word = words[at]
            if word not in self:
                self[word] = self.older[word]
            known[at] = self[word]
        return known


def encode_by_words(texts: pa.Array, white_space: str, marks_apart: bool, table: RecentWords,
                    learn: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """Ids of every text as little-endian unsigned 32-bit integers, one binary value for each text.

    ``white_space`` is a regular expression for characters that separate words
    and have no ids themselves; ``marks_apart`` makes words of the marks behind
    letters too, which leaves fewer distinct words; ``learn`` gives the ids of
    words not met before.
    """
    spaced = pc.replace_substring_regex(texts, white_space, " ")
    if marks_apart:
        spaced = pc.replace_substring_regex(spaced, MARK, r"\1 \2")
    words = pc.split_pattern(spaced, " ")
    numbered = words.flatten().dictionary_encode()
    known = table.recall(numbered.dictionary.to_pylist(), learn)
    ids = np.frombuffer(b"".join(known), "<u4")
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    places = np.cumsum(sizes) - sizes
    word = numbered.indices.to_numpy()
    lengths = sizes[word]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    found = ids[np.arange(ends[-1]) + np.repeat(places[word] - ends[:-1], lengths)]
    edges = 4 * ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(found)]
    ).cast(pa.binary())
