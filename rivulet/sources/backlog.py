"""A backlog of broker records, worked off in planned batches of limited size.

A folder of records holds no limit on how many a batch takes, and no memory of
what was delivered from each partition. Here the offsets that every batch takes
are planned first and kept with the checkpoint:

- records are counted per short stretch of offsets, and consecutive stretches
  are joined to batches, every partition taking part in step with its size. The
  plan has a few rows per batch and partition, however many records there are;
- a stream then delivers one planned batch after the other. A batch repeated
  after a failure takes the same offsets;
- on a restart, the last planned offset of each partition is compared with what
  the folder still holds. Records that expired before they were delivered make
  it fail, unless it is told to go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.files import file_stream
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA
from rivulet.sources.records import subscribed
from rivulet.streaming.runs import read_or_empty
from rivulet.streaming.triggers import Trigger

PLAN_SCHEMA = ("batch bigint, topic string, partition int, first_offset bigint, last_offset bigint, "
               "records bigint, files array<string>")
MOST_RECORDS = 10_000_000
PARTITION = ["topic", "partition"]


class DataLossError(RuntimeError):
    """Records expired before they were delivered."""


def intake_plan(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The offsets that each batch of a checkpoint takes from each partition."""
    return read_or_empty(spark, f"{checkpoint}/plan", PLAN_SCHEMA)


def lost_partitions(present: DataFrame, plan: DataFrame) -> DataFrame:
    """Partitions whose records right after the last planned one may be gone.

    As with a broker, nothing tells expired records from offsets that were
    never used where the earliest record left comes later than the next offset.
    """
    positions = plan.groupBy(*PARTITION).agg(F.max("last_offset").alias("position"))
    left = present.groupBy(*PARTITION).agg(F.min("offset").alias("earliest"))
    return positions.join(left, PARTITION, "left").where("earliest IS NULL OR earliest > position + 1")


def plan_intake(present: DataFrame, plan: DataFrame, max_records: int) -> DataFrame:
    """Batches for the records after those planned so far, numbered on from them.

    Records that share topic, partition and offset count once. A batch has at
    most ``max_records``, and each but the last more than half as many.
    """
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    # Stretches of one offset can fill a batch exactly; longer ones may reach
    # beyond the room by less than their width.
    width = max(1, max_records // 4)
    room = max_records if width == 1 else max_records - width
    positions = plan.groupBy(*PARTITION).agg(F.max("last_offset").alias("position"))
    fresh = present.select(*PARTITION, "offset", F.col("_metadata.file_path").alias("file")).join(
        F.broadcast(positions), PARTITION, "left").where("position IS NULL OR offset > position")
    stretch = [*PARTITION, F.floor(F.col("offset") / width).alias("stretch")]
    sizes = fresh.groupBy(*stretch).agg(F.count_distinct("offset").alias("records"), F.min("offset").alias("first_offset"),
                                        F.max("offset").alias("last_offset"))
    files = fresh.groupBy(*stretch).agg(F.collect_set("file").alias("files"))
    own = Window.partitionBy(*PARTITION)
    share = F.row_number().over(own.orderBy("stretch")) / F.count("*").over(own)
    earlier = F.sum("records").over(Window.orderBy("share", *PARTITION)) - F.col("records")
    first = (plan.agg(F.max("batch")).first()[0] + 1) if not plan.isEmpty() else 0
    return (
        sizes.join(files, [*PARTITION, "stretch"]).withColumn("share", share)
        .withColumn("batch", F.floor(earlier / room) + first)
        .groupBy("batch", *PARTITION)
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
             F.sum("records").alias("records"), F.array_distinct(F.flatten(F.collect_list("files"))).alias("files"))
    )


def replay_in_batches(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    max_records: int = MOST_RECORDS,
    subscribe: str | None = None,
    fail_on_data_loss: bool = True,
    trigger: Trigger = Trigger.drain(),
) -> StreamingQuery:
    """Deliver the records under ``path`` that this checkpoint hasn't delivered yet.

    ``write_batch`` gets the records of a batch, repeated ones included, and its
    number; it should replace what an earlier attempt at the same number wrote.
    Start again with the same checkpoint when more records have arrived. Raises
    ``DataLossError`` before anything is delivered if undelivered records are
    gone, and fails the stream if planned ones vanish later; with
    ``fail_on_data_loss=False`` it goes on with the earliest records left.
    """
    present = spark.read.schema(KAFKA_RECORD_SCHEMA).option("ignoreMissingFiles", "true").parquet(path)
    if subscribe is not None:
        present = present.where(F.col("topic").isin(subscribed(subscribe)))
    plan = intake_plan(spark, checkpoint)
    if fail_on_data_loss:
        lost = lost_partitions(present, plan).orderBy(*PARTITION).take(5)
        if lost:
            names = ", ".join(f"{r.topic}-{r.partition} after offset {r.position}" for r in lost)
            raise DataLossError(f"undelivered records may have expired in {names}")
    # One file, so that the plan of a run is there as a whole or not at all.
    plan_intake(present, plan, max_records).coalesce(1).write.mode("append").parquet(f"{checkpoint}/plan")
    plan = intake_plan(spark, checkpoint)
    _hand_out_turns(spark, checkpoint, plan.agg(F.max("batch") + 1).first()[0] or 0)

    def deliver(_: DataFrame, batch_id: int) -> None:
        ranges = plan.where(F.col("batch") == batch_id)
        whole = ranges.agg(F.sum("records"), F.min("first_offset"), F.max("last_offset"),
                           F.array_distinct(F.flatten(F.collect_list("files")))).first()
        ranges = F.broadcast(ranges.select(*PARTITION, "first_offset", "last_offset"))

        def within(records: DataFrame) -> tuple[DataFrame, bool]:
            found = records.where(F.col("offset").between(whole[1], whole[2])).join(ranges, PARTITION).where(
                "offset BETWEEN first_offset AND last_offset").select(*present.columns)
            return found, found.select(*PARTITION, "offset").distinct().count() == whole[0]

        # The names of its files keep the scan to this batch's part of the folder.
        taken, complete = within(present.where(F.col("_metadata.file_path").isin(whole[3])))
        if not complete:  # the files may have been rewritten since
            taken, complete = within(present)
        if fail_on_data_loss and not complete:
            raise DataLossError(f"records planned for batch {batch_id} have expired")
        write_batch(taken, batch_id)

    turns = file_stream(spark, f"{checkpoint}/turns", "id bigint", "parquet", max_files_per_trigger=1)
    writer = turns.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{checkpoint}/stream")
    return trigger.apply(writer).start()


def _hand_out_turns(spark: SparkSession, checkpoint: str, batches: int) -> None:
    """See that there is one small file for each planned batch.

    The stream takes one such file at a time and so runs as many batches as are
    planned; which of the files it takes doesn't matter.
    """
    there = read_or_empty(spark, f"{checkpoint}/turns", "id bigint").count()
    if there < batches or not batches:
        turns = spark.range(there, batches).coalesce(1)
        turns.write.mode("append").option("maxRecordsPerFile", 1).parquet(f"{checkpoint}/turns")
