"""Words of many texts at once, split by Arrow on bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(separators: bytes) -> bytes:
    """For ``bytes.translate``: separators become spaces, A to Z lower case, all other bytes stay."""
    lowered = bytearray(bytes(range(256)).lower())
    for byte in separators:
        lowered[byte] = 32
    return bytes(lowered)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and for each word the number of its text.

    ``table`` (see ``byte_table``) says which bytes separate words; as these are
    ASCII, letters of several bytes stay whole.  Texts must not be null.
    """
    raw = texts.cast(pa.binary())
    edges = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int32)
    data = raw.buffers()[2].slice(edges[0], edges[-1] - edges[0]).to_pybytes() if edges[-1] > edges[0] else b""
    clean = pa.BinaryArray.from_buffers(pa.binary(), len(raw), [None, pa.py_buffer(edges - edges[0]),
                                                                pa.py_buffer(data.translate(table))])
    parts = pc.split_pattern(clean, " ")
    words, text = parts.flatten(), np.repeat(np.arange(len(raw)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
