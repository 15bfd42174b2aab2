"""How long ticks took to arrive, per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def delivery_latency(ticks: DataFrame) -> DataFrame:
    """``(hour, records, median_ms, p99_ms, max_ms)`` per UTC hour of ``tick_time``.

    A record's latency is ``record_time`` minus ``tick_time`` in whole
    milliseconds, rounded down. Quantiles are exact: the smallest latency that at
    least that share of the hour's records doesn't exceed. Records are counted by
    latency first, so an hour's window holds its distinct latencies only.
    """
    micros = F.unix_micros("tick_time")
    late = F.unix_micros("record_time") - micros
    counts = ticks.groupBy(
        F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS))).alias("hour"),
        F.floor(late / 1000).alias("ms"),
    ).agg(F.count("*").alias("n"))
    hour = Window.partitionBy("hour")
    ranked = counts.withColumn("upto", F.sum("n").over(hour.orderBy("ms"))).withColumn("total", F.sum("n").over(hour))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("ms")))

    return ranked.groupBy("hour").agg(
        F.sum("n").alias("records"), quantile(50).alias("median_ms"), quantile(99).alias("p99_ms"),
        F.max("ms").alias("max_ms"),
    )
