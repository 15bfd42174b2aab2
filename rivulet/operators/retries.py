"""Producer retries: a record that repeats the previous record of its
partition (same key, value and create time) at the next offset present.

Looking at "the previous record" is a window ordered by offset within a
topic partition, and one partition can hold a large share of all records.
So the window runs over bounded offset ranges instead: records are grouped
by (topic, partition, offset // range_size), which caps every window group
at ``range_size`` records however hot the partition is. The first record of
a range takes its predecessor from the last record of the nearest earlier
non-empty range. Only offsets are looked through to find that range; the
record itself is then joined in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import utf8_text
from rivulet.operators.dedup import drop_replays
from rivulet.operators.ranges import RANGE_SIZE, largest_before

_PREV = ("key", "value", "timestamp", "offset")


def with_previous(records: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Each record with ``prev_key``, ``prev_value``, ``prev_timestamp`` and
    ``prev_offset`` of the record before it in its topic partition."""
    ranged = records.withColumn("range", F.floor(F.col("offset") / F.lit(range_size)))
    in_range = Window.partitionBy("topic", "partition", "range").orderBy("offset")
    local = ranged.select(
        "*", *[F.lag(c).over(in_range).alias(f"prev_{c}") for c in _PREV],
    )
    summary = ranged.groupBy("topic", "partition", "range").agg(
        F.max_by(F.struct(*_PREV), "offset").alias("last")
    )
    ends = largest_before(summary.select("topic", "partition", "range", "last.offset"), "offset", range_size)
    carried = ends.withColumnRenamed("before", "end").join(
        summary.select("topic", "partition", F.col("last.offset").alias("end"), F.col("last").alias("before")),
        ["topic", "partition", "end"]).drop("end")
    joined = local.join(carried, ["topic", "partition", "range"], "left")
    first = F.col("prev_offset").isNull()
    return joined.select(
        *records.columns,
        *[F.when(first, F.col(f"before.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
          for c in _PREV],
    )


def producer_retries(records: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """``(topic, key_text, retries)``: retried records per topic and key.

    Replays (copies of one offset) are removed first; they are redeliveries,
    not retries.
    """
    prev = with_previous(drop_replays(records), range_size)
    is_retry = (
        F.col("prev_offset").isNotNull()
        & F.col("key").eqNullSafe(F.col("prev_key"))
        & F.col("value").eqNullSafe(F.col("prev_value"))
        & (F.col("timestamp") == F.col("prev_timestamp"))
    )
    counted = prev.where(is_retry).groupBy("topic", "key").agg(F.count("*").alias("retries"))
    return counted.select("topic", utf8_text(F.col("key")).alias("key_text"), "retries")
