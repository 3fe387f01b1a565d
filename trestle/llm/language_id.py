"""Language identification by string kernels.

Two texts are similar when they share many character n-grams: the kernel
counts the n-grams of one to four characters present in both (a blended
spectrum), divided by the root of the product of their numbers.  A bounded
set of labelled text blocks serves as landmarks.  The Nyström map turns the
kernel values of a block with the landmarks into plain features, on which one
ridge regression per language is fitted against all others.

Whole texts are scored.  A text is cut into blocks of equal length, since the
presence of n-grams says little once a text is so long that it holds nearly
all of them; its score for a language is the mean over its blocks, weighted by
their lengths.  N-grams are hashed, and kernel values and scores of many
blocks come from two matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.batches import keyed_texts, slices

UNKNOWN = "und"
BLOCK_CHARS, NGRAM_CHARS, BUCKET_BITS = 1024, 4, 12

#: Labelled blocks taken for each language: all are fitted on, the first ones are landmarks.
SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 40

#: Strength of the ridge penalty, relative to the number of fitted blocks.
RIDGE = 1e-3

#: Blocks scored in one matrix product.
BATCH_BLOCKS = 256

LETTER = re.compile(r"[^\W\d_]")


def presence(text: str) -> np.ndarray:
    """Hash buckets of the n-grams of one to ``NGRAM_CHARS`` characters present in a block of text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    grams, found = codes, []
    for n in range(NGRAM_CHARS):
        if n:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
        found.append((grams + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def presence_rows(blocks: list[str]) -> np.ndarray:
    """One row of n-gram presence per block, scaled to length one, so that row products are kernel values."""
    rows = np.zeros((len(blocks), 1 << BUCKET_BITS), np.float32)
    for row, block in zip(rows, blocks):
        row[presence(block)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class KernelClassifier:
    """Landmark rows, and the weights that turn kernel values into one score per language."""

    def __init__(self, blocks: list[str], languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE):
        self.languages = sorted(set(languages))
        labels = np.array([self.languages.index(x) for x in languages])
        rows = presence_rows(blocks)
        chosen = np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(self.languages))])
        self.landmarks = rows[chosen].T.copy()
        values, vectors = np.linalg.eigh((rows[chosen] @ self.landmarks).astype(np.float64))
        solid = values > 1e-6 * values.max()
        to_features = vectors[:, solid] / np.sqrt(values[solid])
        features = np.column_stack([rows @ self.landmarks @ to_features, np.ones(len(rows))])
        targets = np.eye(len(self.languages))[labels]
        balance = 1 / np.bincount(labels)[labels][:, None]
        normal = features.T @ (features * balance) + RIDGE * len(self.languages) * np.eye(features.shape[1])
        weights = np.linalg.solve(normal, features.T @ (targets * balance))
        self.weights, self.bias = (to_features @ weights[:-1]).astype(np.float32), weights[-1].astype(np.float32)

    def scores(self, blocks: list[str]) -> np.ndarray:
        return np.clip(presence_rows(blocks) @ self.landmarks @ self.weights + self.bias, 0, 1)

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Scores of whole texts, one column per language."""
        total = np.zeros((len(texts), len(self.languages)))
        pending: list[tuple[int, str]] = []

        def flush() -> None:
            found = self.scores([block for _, block in pending])
            np.add.at(total, [k for k, _ in pending], found * [[len(block)] for _, block in pending])
            pending.clear()

        for k, text in enumerate(texts):
            for start in range(0, len(text), BLOCK_CHARS):
                pending.append((k, text[start:start + BLOCK_CHARS]))
                if len(pending) == BATCH_BLOCKS:
                    flush()
        if pending:
            flush()
        return total / np.maximum([[len(t)] for t in texts], 1)


def labelled_blocks(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` blocks for each value of ``lang``, one per document, and their languages.

    The documents with the smallest id hashes are taken, so every run finds the
    same; a block starts at a place in the text that the hash picks.  Spark
    keeps only the best ids of each task and language, and the small list of
    ids is sent to the tasks that read texts.
    """
    chosen = labelled.selectExpr("doc_id", "lang", "row_number() OVER (PARTITION BY lang ORDER BY "
                                 "xxhash64(doc_id), doc_id) AS place").filter(F.col("place") <= per_language)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - BLOCK_CHARS)).cast("int") + 1
    found = (labelled.select("doc_id", "text").filter(F.col("text").rlike(r"\p{L}"))
             .join(F.broadcast(chosen), "doc_id")
             .select("lang", "place", F.substring("text", start, F.lit(BLOCK_CHARS)).alias("block"))
             .orderBy("lang", "place", "block").toPandas())
    return found.block.tolist(), found.lang.tolist()


def fit_classifier(labelled: DataFrame) -> KernelClassifier | None:
    """A classifier learned from ``doc_id, text, lang``; ``None`` when nothing is labelled."""
    blocks, languages = labelled_blocks(labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL"))
    return KernelClassifier(blocks, languages) if blocks else None


def predictions(model: KernelClassifier | None, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language and score of each text; ``und`` and 0 where it has no letter or there is no classifier."""
    found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if model:
        for k, row in enumerate(model.text_scores(texts)):
            if LETTER.search(texts[k]):
                found[k], scores[k] = model.languages[row.argmax()], float(row.max())
    return found, scores


def predict_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, learned from ``labelled`` (``doc_id, text, lang``).

    The score lies between 0 and 1.  Texts that are null or hold no letter get
    the language ``und`` and score 0, as does every text when nothing is
    labelled.  Only texts are looked at; equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_classifier(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, scores = predictions(shared.value, part.column("text").to_pylist())
            yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()),
                                   "lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())})

    return keyed_texts(docs, id_col, text_col).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def drop_unknown_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                          lang_col: str = "lang") -> DataFrame:
    """The documents whose text is in some language, with all their columns.

    Where ``lang_col`` is null it gets the predicted language.  Without
    labelled rows there is no language to recognise: only texts without
    letters go, and nulls stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_classifier(labelled))

    def recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts = [text or "" for text in part.column(text_col).to_pylist()]
            if shared.value:
                given = part.column(lang_col)
                found = pa.array(predictions(shared.value, texts)[0], given.type)
                place = part.schema.get_field_index(lang_col)
                part = part.set_column(place, part.schema.field(place), pc.coalesce(given, found))
            yield part.filter(pa.array([bool(LETTER.search(text)) for text in texts], pa.bool_()))

    return docs.mapInArrow(recognise, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the third that is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from two thirds of the labelled rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = predict_language(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
