"""Audits of broker records: what each topic partition holds.

For every (topic, partition): the records present, the distinct offsets,
the first and last offset, how many offsets inside that range are missing,
and how many records are replays of an offset already present. Counting
distinct offsets is planned by Spark as an aggregate on
(topic, partition, offset) first, so a hot partition is spread over tasks
by offset before the per-partition totals are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_offsets(records: DataFrame) -> DataFrame:
    """``(topic, partition, records, offsets, first_offset, last_offset,
    missing_offsets, replayed_records)`` per topic partition."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count("*").alias("copies"))
    totals = per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").alias("records"),
        F.count("*").alias("offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return totals.select(
        "topic",
        "partition",
        "records",
        "offsets",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets")).alias("missing_offsets"),
        (F.col("records") - F.col("offsets")).alias("replayed_records"),
    )
