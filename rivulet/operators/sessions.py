"""Sessions of activity: runs of records with no long silence between them.

Records are first counted in time slots as long as the silence that ends a
session. Records of one slot always share a session, so the search for
silences sees one row per key and slot however many records a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_sessions(records: DataFrame, key: str = "key", silence_secs: int = 1800) -> DataFrame:
    """``(key, started_at, ended_at, records)``, one row per session.

    A record that comes more than ``silence_secs`` after the key's record before
    it starts a new session. Records without a key are left out.
    """
    silence = silence_secs * 1_000_000
    micros = F.unix_micros("timestamp")
    slots = (
        records.where(F.col(key).isNotNull())
        .groupBy(key, (micros - F.pmod(micros, F.lit(silence))).alias("slot"))
        .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
             F.count("*").alias("records"))
    )
    in_order = Window.partitionBy(key).orderBy("slot")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (
        slots.withColumn("quiet", quiet)
        .withColumn("session", F.count_if(F.col("quiet") > silence).over(in_order))
        .groupBy(key, "session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
             F.sum("records").alias("records"))
        .drop("session")
    )
