"""Arrow batches of texts cut to a bounded size, for functions run by ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` in each slice stay near ``limit`` bytes.

    What a task builds from a slice (token ids, decoded text, feature
    matrices) is then bounded however long the texts of a batch are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start = held = 0
        for row, size in enumerate(sizes.to_pylist()):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, null texts as empty, so other columns cannot clash or cost."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def keep_rows(docs: DataFrame, text_col: str, decide: Callable[[list[str]], list[bool]]) -> DataFrame:
    """Rows for whose text ``decide`` says true, all columns unchanged and nothing shuffled.

    ``decide`` gets the texts of one slice, null texts as empty.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts = [text or "" for text in part.column(text_col).to_pylist()]
            yield part.filter(pa.array(decide(texts), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
