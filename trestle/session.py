"""Session helpers and the shared work area for written tables.

Jobs that must persist a result (a refreshed table, a quarantine, a stream's
progress) write below one shared folder.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; jobs never fall back to a machine-local
temporary folder on their own.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  app_name: str = "trestle") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Time zone is pinned to UTC so instants and wall-clock times convert the
    same everywhere; adaptive execution re-plans joins and splits skewed
    partitions at run time; the number of shuffle partitions is Spark's own unless
    given, since streams keep the number they first start with.  ``checkpoint_dir`` is only applied when the
    session does not already name one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # Python workers import this package from where the session's own process did.
        builder = builder.config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "shared folder (set it on the cluster, or pass an explicit path)")
    return configured.rstrip("/") if configured else None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/trestle/{job}-{uuid.uuid4().hex[:12]}"


def run_together(*jobs):
    """Run independent Spark actions from separate threads and return their results.

    Spark schedules jobs submitted from different threads side by side, so
    loads of unrelated tables (or writes of unrelated outputs) share the
    cluster instead of queueing behind each other.  The first failure is
    raised after all jobs have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
