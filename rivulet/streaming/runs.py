"""Folders and session settings for running stream jobs.

Checkpoints and outputs belong on storage every executor and a restarted
driver can reach, so run folders are made under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<spark.checkpoint.dir>/rivulet/<name>-<id>``."""
    return f"{shared_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a run adds to; empty before the first time."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextlib.contextmanager
def session_conf(spark: SparkSession, confs: Mapping[str, str]) -> Iterator[None]:
    """Set session confs for the block and restore them after."""
    saved = {k: spark.conf.get(k, None) for k in confs}
    try:
        for key, value in confs.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Spark's default way of writing checkpoint files starts several system processes
# for each one in a local folder; this one writes and renames them as safely.
LOCAL_CHECKPOINT = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def checkpoint_confs(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Session confs for streams of many small batches, whose time goes to their checkpoint.

    Keep them while the stream runs, since it opens parts of its checkpoint after
    the start. The log of files read is rewritten as a whole every 100 batches
    rather than every 10, as that takes longer the more files there were. Settings
    that the session has stay as they are.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    confs = {"spark.sql.streaming.fileSource.log.compactInterval": "100"} | (LOCAL_CHECKPOINT if local else {})
    chosen = spark.conf.getAll
    return {key: value for key, value in confs.items() if key not in chosen}


def listing_confs(spark: SparkSession) -> dict[str, str]:
    """Session confs for streams whose batches hold many small files.

    Spark looks up a batch's files in up to 10,000 tasks, one for each file, which
    take longer to start than to run. A few for each core do the same. Keep the
    confs while the stream runs; a setting that the session has stays as it is.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return {} if key in spark.conf.getAll else {key: str(4 * spark.sparkContext.defaultParallelism)}


def drain(query: StreamingQuery, timeout_secs: float | None = None) -> StreamingQuery:
    """Wait for a query to finish; its failure is raised, not swallowed."""
    if timeout_secs is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_secs):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_secs}s")
    error = query.exception()
    if error is not None:
        raise error
    return query
