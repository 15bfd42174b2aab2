"""Rate source: a timestamp and a counter from 0 at a fixed rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATE_SCHEMA = "timestamp timestamp, value bigint"


def rate_stream(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """``readStream.format("rate")`` emitting ``rows_per_second`` rows a second."""
    rows = int(rows_per_second)
    if rows < 1:
        raise ValueError("rows_per_second must be a positive integer")
    return spark.readStream.format("rate").option("rowsPerSecond", rows).load()


def rate_batches(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """Stream ``(timestamp, value)`` with exactly ``rows_per_batch`` rows a batch,
    stamped with the time at which their batch was planned."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return ticks.select(F.current_timestamp().alias("timestamp"), "value")
