"""Web archives: pages written as compressed WARC files, and read back.

Records are range-sorted by page, so every run writes the same files.  Each
task rolls to a new file when the compressed size reaches a limit.  Headers,
ids and digests are made anew from the page alone.  A payload that an earlier
page holds too is stored once: the page with the smallest id keeps it, the
others become revisit records that name it.

Whether a page revisits another is found on digests only.  These verdicts join
the pages by being sorted in among them, so page bodies are shuffled once.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.batches import slices
from trestle.llm.files import commit, new_file, read_manifest, stored_file
from trestle.session import new_work_dir

#: Compressed size at which a new file starts, and the smallest payload stored by reference.
FILE_BYTES, MIN_SHARED_BYTES = 256 << 20, 100

#: Pages carry no capture time; all records get this one unless the caller names another.
CAPTURED = "2000-01-01T00:00:00Z"

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "file string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, payload binary")


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool,
                captured: str) -> bytes:
    """One record as a gzip member of its own; a revisit keeps the response's headers without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": captured,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **({"WARC-Refers-To": record_name(original), "WARC-Profile": REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns the manifest, one row per file.

    Null bodies are empty payloads.  Rows that repeat a page are all written.
    The folder must not hold archives already.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    digests = pages.filter(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", "digest")
    shared = (digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    revisits = (digests.join(shared, "digest").filter("page_id > original").distinct()
                .select("page_id", F.lit(None).cast("string").alias("url"),
                        F.lit(None).cast("string").alias("html"), "digest", "original"))
    records = pages.withColumn("original", F.lit(None).cast("bigint")).unionByName(revisits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches, "html") for row in part.to_pylist())
        partition, number, verdict, more = TaskContext.get().partitionId(), 0, None, next(rows, None)
        while more:
            name, count, size = f"part-{partition:06d}-{number:04d}.warc.gz", 0, 0
            with new_file(folder, name) as out:
                while more and size < file_bytes:
                    if more["original"] is not None:
                        verdict = more
                    else:
                        key = more["page_id"], more["digest"]
                        revisit = verdict is not None and key == (verdict["page_id"], verdict["digest"])
                        data = warc_record(more["page_id"], more["url"], more["html"].encode(),
                                           verdict["original"] if revisit else None, revisit, captured)
                        out.write(data)
                        count, size = count + 1, size + len(data)
                    more = next(rows, None)
            number += 1
            yield pa.record_batch({"file": [name], "records": pa.array([count], pa.int64()),
                                   "bytes": pa.array([size], pa.int64())})

    order = ["page_id", "digest", F.col("original").desc_nulls_last(), "url"]
    return commit(records.repartitionByRange("page_id", "digest").sortWithinPartitions(*order)
                  .mapInArrow(write, MANIFEST), folder)


def archive_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an open compressed archive."""
    with BufferedReader(gzip.GzipFile(fileobj=file)) as stream:
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            headers = {}
            while (line := stream.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(": ")
                headers[name] = value
            yield headers, stream.read(int(headers["Content-Length"]))
            stream.read(4)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives below ``folder``.

    The digest of a response is computed from the stored payload; a revisit has
    its digest and size from its headers, and no payload.
    """
    names, kinds = zip(*[(f.name, f.type) for f in pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])])

    def row(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, response = headers["WARC-Type"], headers["WARC-Type"] == "response"
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"].split(":")[1]
        return (page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], len(payload) if response else size,
                digest, kind, None if response else page_of(headers["WARC-Refers-To"]),
                payload if response and with_payload else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with stored_file(folder, name) as file:
                rows, held = [], 0
                for headers, block in archive_records(file):
                    rows.append(row(headers, block))
                    held += len(block) if with_payload else 100
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = read_manifest(spark, folder).select("file")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, RECORDS)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives below the shared folder and list what they hold."""
    folder = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
