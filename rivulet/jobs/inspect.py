"""Watching streams: console output and trigger pacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.jobs.common import Run
from rivulet.sinks.console import ConsoleTarget
from rivulet.sources.files import table_files, table_stream
from rivulet.sources.records import record_stream
from rivulet.streaming.jobs import copy_stream, count_words
from rivulet.streaming.runs import drain, session_conf
from rivulet.streaming.triggers import Trigger

# A query keeps its last hundred progress reports unless told otherwise.
KEEP_REPORTS = {"spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)}
PROGRESS_SCHEMA = "stream string, batch_id bigint, input_rows bigint, trigger_time string"


def progress_table(spark: SparkSession, query: StreamingQuery, stream: str) -> DataFrame:
    """Batch id, input rows and start time of each progress report kept by a query."""
    rows = [
        (stream, int(p["batchId"]), int(p["numInputRows"]), p["timestamp"])
        for p in query.recentProgress
    ]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Print each micro-batch of a copy (rate rows) and of a word count
    (broker record values, complete output) on standard output.

    Returns the progress of every printed batch of both streams.
    """
    run = Run(spark, "console_sink")
    ticks = table_stream(spark, folder, "rate_ticks")
    with session_conf(spark, KEEP_REPORTS):
        copy = copy_stream(ticks, ConsoleTarget(num_rows=5), run.path("checkpoint-copy"), trigger=Trigger.drain())
    drain(copy)
    values = record_stream(spark, table_files(folder, "topic_records"))
    with session_conf(spark, KEEP_REPORTS):
        counts = count_words(values, "value", ConsoleTarget(num_rows=5), run.path("checkpoint-count"),
                             "complete", Trigger.drain())
    drain(counts)
    return progress_table(spark, copy, "copy").unionByName(progress_table(spark, counts, "wordcount"))


def paced_copy(spark: SparkSession, ticks: DataFrame, interval_secs: int = 1) -> DataFrame:
    """Copy a stream to the console under a processing-time trigger until
    it has caught up, and return its progress reports: with more than one
    batch of input, trigger times lie ``interval_secs`` apart (back to back
    when 0)."""
    run = Run(spark, "paced_copy")
    with session_conf(spark, KEEP_REPORTS):
        query = copy_stream(ticks, ConsoleTarget(num_rows=3), run.path("checkpoint"),
                            trigger=Trigger.every(interval_secs))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return progress_table(spark, query, "copy")


def processing_time_trigger(spark: SparkSession, folder: str, interval_secs: int = 1) -> DataFrame:
    """Copy rate rows under a processing-time trigger; the progress reports."""
    return paced_copy(spark, table_stream(spark, folder, "rate_ticks"), interval_secs)
