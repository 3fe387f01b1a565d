"""Binary files written by tasks: temporary names, a rename when complete, and a manifest.

Tasks write with pyarrow's file systems, so the folder may be a local path or
any address they open (``file:``, ``s3:``, ``gs:``, ``hdfs:``).  A file gets its
final name only when it is complete.  Names depend on the partition, not on
the attempt, and contents on the rows alone, so a task that runs again
replaces its files by equal ones.  Readers open only what the manifest lists,
and Spark writes the manifest after all tasks have ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file below ``folder`` that appears under its name when the block ends without error."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as out:
        yield out
    system.move(unfinished, f"{path}/{name}")


@contextmanager
def stored_file(folder: str, name: str, seekable: bool = False) -> Iterator[NativeFile]:
    system, path = FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    with system.open_input_file(path) if seekable else system.open_input_stream(path, compression=None) as file:
        yield file


def commit(manifest: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks, whose output rows are the manifest, and store it beside the files."""
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")
