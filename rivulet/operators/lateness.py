"""How late records arrive: each record's create time against the latest
create time of the records before it in its topic partition.

The running maximum over earlier offsets is computed without a window over
a whole partition (one partition may hold a large share of all records):
records are grouped into bounded offset ranges, the running maximum is
taken inside each range, and the maximum of all earlier ranges is carried
in from one summary row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.dedup import drop_replays
from rivulet.operators.ranges import RANGE_SIZE, largest_before

LATE_AFTER_MS = 60_000


def with_prior_max(records: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Each record with ``prior_max``: the latest ``timestamp`` among the
    records at smaller offsets of its topic partition (null for the first)."""
    ranged = records.withColumn("range", F.floor(F.col("offset") / F.lit(range_size)))
    before_in_range = (
        Window.partitionBy("topic", "partition", "range")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("local_max", F.max("timestamp").over(before_in_range))
    summary = ranged.groupBy("topic", "partition", "range").agg(F.max("timestamp").alias("range_max"))
    carried = largest_before(summary, "range_max", range_size).withColumnRenamed("before", "before_max")
    joined = local.join(carried, ["topic", "partition", "range"], "left")
    return joined.select(*records.columns, F.greatest("local_max", "before_max").alias("prior_max"))


def lateness_by_topic(records: DataFrame, late_after_ms: int = LATE_AFTER_MS,
                      range_size: int = RANGE_SIZE) -> DataFrame:
    """``(topic, records, late_records, max_lateness_ms)`` over distinct records.

    A record is late when an earlier offset of its partition carries a create
    time more than ``late_after_ms`` after its own.
    """
    prior = with_prior_max(drop_replays(records), range_size)
    behind_ms = F.when(
        F.col("prior_max") > F.col("timestamp"),
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1000),
    ).cast("bigint")
    return prior.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count(F.when(behind_ms > F.lit(late_after_ms), True)).alias("late_records"),
        F.coalesce(F.max(behind_ms), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )
