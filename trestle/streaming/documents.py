"""Estate documents validated and loaded continuously as they arrive.

Each micro-batch is handed to ``append_documents``, the same incremental
load used for document inserts: it reads only the state of the batches
before it and overwrites its own folders, so a replayed batch writes the
same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trestle.plans.documents import append_documents
from trestle.sources.catalog import SCHEMAS


def start_document_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int = 1000,
                          available_now: bool = True) -> StreamingQuery:
    """Start validating and loading documents landed as Parquet files in ``source_dir``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_documents(batch.sparkSession, batch, out_dir, batch_id)

    stream = (spark.readStream.schema(SCHEMAS["estate_docs"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per streamed doc_seq: doc_seq, collection, _id, accepted, rules."""
    return spark.read.parquet(f"{out_dir}/verdicts").select(
        "doc_seq", "collection", "_id", "accepted", "rules")
