"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the stage before it kept, with the folder
of tables for what else it needs (benchmark items, the tokenizer's folder is
named by ``TOKENIZER_DIR``), and returns documents with the same columns; the
last returns their token ids.  Every stage defines null and empty texts, repeated
rows and empty tables as its operator in ``trestle.llm`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.bpe import default_tokenizer, encode_texts
from trestle.llm.decontamination import drop_leaked
from trestle.llm.language_id import drop_unknown_language
from trestle.llm.pii import redact
from trestle.llm.simhash import keep_first_of_groups
from trestle.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without letters), and name the language where none is given."""
    return drop_unknown_language(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return keep_first_of_groups(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written below the shared folder and read again."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
