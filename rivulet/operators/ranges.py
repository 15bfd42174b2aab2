"""Values carried over from earlier offset ranges of a partition.

Operators that look back within a partition work on bounded ranges of offsets,
so that a partition with a large share of all records is spread over tasks.
What they need from earlier ranges is carried over here, in two levels: within
stretches of ranges, then across stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ("topic", "partition")
RANGE_SIZE = 4096


def largest_before(ranges: DataFrame, column: str, size: int = RANGE_SIZE) -> DataFrame:
    """``(topic, partition, range, before)``: the largest ``column`` of earlier ranges, null for the first."""
    placed = ranges.select(*PARTITION, "range", column, F.floor(F.col("range") / size).alias("stretch"))
    earlier = (Window.unboundedPreceding, -1)
    inside = F.max(column).over(Window.partitionBy(*PARTITION, "stretch").orderBy("range").rowsBetween(*earlier))
    stretches = placed.groupBy(*PARTITION, "stretch").agg(F.max(column).alias("most"))
    carried = F.max("most").over(Window.partitionBy(*PARTITION).orderBy("stretch").rowsBetween(*earlier))
    return placed.withColumn("inside", inside).join(
        stretches.select(*PARTITION, "stretch", carried.alias("carried")), [*PARTITION, "stretch"]).select(
        *PARTITION, "range", F.greatest("inside", "carried").alias("before"))
