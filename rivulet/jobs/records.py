"""Stream jobs over broker records.

The records are read with ``record_stream`` from the ``topic_records``
table, which holds them as a Kafka source yields them; subscription and
starting offsets behave as the Kafka source's do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import JSON_WRITE_OPTIONS
from rivulet.functions.text import utf8_text
from rivulet.jobs.common import Run, fresh_table
from rivulet.jobs.wordcount import WORD_COUNT_SCHEMA, complete_counts
from rivulet.operators.dedup import drop_replays, drop_replays_for_good
from rivulet.operators.latency import delivery_latency
from rivulet.operators.sessions import activity_sessions
from rivulet.operators.trends import rising_words
from rivulet.sinks.batches import BatchLogTarget
from rivulet.sinks.files import FileTarget
from rivulet.functions.json import json_object
from rivulet.sinks.kafka import MessageFolderTarget, read_messages
from rivulet.sinks.tables import TableTarget, UpsertTableTarget, create_upsert_table
from rivulet.sources.backlog import replay_in_batches
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA
from rivulet.sources.files import table_files
from rivulet.sources.records import record_stream
from rivulet.streaming.jobs import copy_stream, count_words
from rivulet.streaming.runs import drain
from rivulet.streaming.triggers import Trigger

DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "key_text string, value_text string"
)
RATE_PAYLOAD_SCHEMA = (
    "partition int, offset bigint, tick_time timestamp, tick_value bigint, record_time timestamp"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, value binary"


def records(spark: SparkSession, folder: str, subscribe: str | None = None, **kw) -> DataFrame:
    return record_stream(spark, table_files(folder, "topic_records"), subscribe=subscribe, **kw)


def archive(spark: SparkSession, source: DataFrame, run: Run, name: str = "archive") -> str:
    """Copy records unchanged into a Parquet folder; returns the folder."""
    out = run.path(name)
    drain(copy_stream(source, FileTarget(out, "parquet"), run.path(f"checkpoint-{name}"),
                      trigger=Trigger.drain()))
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(path)


def copy_kafka_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records archived to Parquet with the seven source columns."""
    run = Run(spark, "copy_kafka_to_files")
    return read_records(spark, archive(spark, records(spark, folder), run))


def copy_kafka_to_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Each record forwarded to topic copy.out as one JSON object."""
    run = Run(spark, "copy_kafka_to_kafka")
    target = MessageFolderTarget(run.path("topic-copy.out"), "copy.out")
    drain(copy_stream(records(spark, folder), target, run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return read_messages(spark, target.path).select(F.col("value").cast("string").alias("value"))


def copy_kafka_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records appended to an existing table."""
    run = Run(spark, "copy_kafka_to_table")
    table = run.table("records", KAFKA_RECORD_SCHEMA)
    drain(copy_stream(records(spark, folder), TableTarget(table), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return fresh_table(spark, table)


def decode_records(stream: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; the record's position is kept."""
    return stream.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def kafka_decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with key and value decoded as UTF-8 text."""
    run = Run(spark, "kafka_decode_records")
    out = archive(spark, decode_records(records(spark, folder)), run, "decoded")
    return spark.read.schema(DECODED_SCHEMA).parquet(out)


def kafka_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each (topic, partition, offset) once, across batches and restarts."""
    run = Run(spark, "kafka_replay_dedup")
    return read_records(spark, archive(spark, drop_replays(records(spark, folder)), run, "unique"))


# Starting positions of the feed.lines subscription: partition 0 from the
# earliest offset (-2), partition 1 from the latest (-1), the rest from 1000.
FEED_STARTING_OFFSETS = {"feed.lines": {"0": -2, "1": -1, **{str(p): 1000 for p in range(2, 12)}}}


def kafka_starting_offsets(spark: SparkSession, folder: str, offsets=None) -> DataFrame:
    """feed.lines from given per-partition starting offsets, on a new checkpoint."""
    run = Run(spark, "kafka_starting_offsets")
    stream = records(spark, folder, "feed.lines",
                     starting_offsets=offsets or FEED_STARTING_OFFSETS,
                     offsets_store=run.path("starting-offsets"))
    return read_records(spark, archive(spark, stream, run))


def kafka_subscribe_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the topics feed.lines and device.logs only."""
    run = Run(spark, "kafka_subscribe_topics")
    return read_records(spark, archive(spark, records(spark, folder, "feed.lines,device.logs"), run))


def parse_rate_payloads(stream: DataFrame) -> DataFrame:
    """Rate rows parsed from JSON values, with a flag for the unparsable.

    A payload is valid when it is a JSON object whose ``timestamp`` is UTC
    text with a zone and whose ``value`` is a JSON integer.
    """
    doc = F.try_parse_json(utf8_text(F.col("value")))
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    stamp_text = F.try_variant_get(doc, "$.timestamp", "string")
    value_type = F.schema_of_variant(F.try_variant_get(doc, "$.value", "variant"))
    tick_time = F.try_to_timestamp(stamp_text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"))
    is_integer = value_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    valid = (
        json_object(utf8_text(F.col("value")), "value string").isNotNull() & is_object & tick_time.isNotNull()
        & F.schema_of_variant(F.try_variant_get(doc, "$.timestamp", "variant")).eqNullSafe("STRING")
        & is_integer
    )
    return stream.select(
        "partition", "offset", "value",
        tick_time.alias("tick_time"),
        F.try_variant_get(doc, "$.value", "bigint").alias("tick_value"),
        F.col("timestamp").alias("record_time"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def split_rate_payloads(spark: SparkSession, stream: DataFrame, run: Run) -> tuple[str, str]:
    """Stream rate.json records into typed rows and a quarantine of the
    payloads that do not parse; returns the two per-batch folders."""
    parsed_log = BatchLogTarget(run.path("parsed"))
    quarantine_log = BatchLogTarget(run.path("quarantine"))

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed_log.write_batch(
                batch.where("valid").select("partition", "offset", "tick_time", "tick_value", "record_time"),
                batch_id,
            )
            quarantine_log.write_batch(
                batch.where(~F.col("valid")).select("partition", "offset", "value"), batch_id
            )
        finally:
            batch.unpersist()

    query = (
        parse_rate_payloads(stream).writeStream.foreachBatch(split_batch)
        .option("checkpointLocation", run.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return parsed_log.path, quarantine_log.path


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA + ", batch bigint").parquet(path).drop("batch")


def rate_json_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rate rows from rate.json messages; bad payloads to a quarantine."""
    run = Run(spark, "rate_json_payload_parse")
    parsed, _ = split_rate_payloads(spark, records(spark, folder, "rate.json"), run)
    return spark.read.schema(RATE_PAYLOAD_SCHEMA + ", batch bigint").parquet(parsed).drop("batch")


def wordcount_kafka_to_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals of feed.lines published in update mode to counts.out.

    Returned: per word, the message with its largest count, which is the
    final total.
    """
    run = Run(spark, "wordcount_kafka_to_kafka")
    target = MessageFolderTarget(run.path("topic-counts.out"), "counts.out")
    drain(count_words(records(spark, folder, "feed.lines"), "value", target,
                      run.path("checkpoint"), "update", Trigger.drain()))
    messages = read_messages(spark, target.path).select(F.col("value").cast("string").alias("value"))
    parsed = messages.select(
        "value", F.from_json("value", WORD_COUNT_SCHEMA).alias("m")
    )
    return parsed.groupBy(F.col("m.word")).agg(F.max_by("value", F.col("m.count")).alias("value")).select("value")


def wordcount_kafka_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of device.logs values kept complete in an existing table."""
    run = Run(spark, "wordcount_kafka_to_table")
    return complete_counts(spark, run, records(spark, folder, "device.logs"), "value")


# The text of the archived records: the value of feed.lines records only.
FEED_VALUE_TEXT = "CASE WHEN topic = 'feed.lines' THEN make_valid_utf8(CAST(value AS STRING)) END"


def kafka_archive_then_wordcount(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all records to Parquet, then count feed.lines words from the archive."""
    run = Run(spark, "kafka_archive_then_wordcount")
    out = archive(spark, records(spark, folder), run)
    replay = record_stream(spark, out)
    return complete_counts(spark, run, replay, FEED_VALUE_TEXT)




# Raw records, unchanged.
RECORDS_SQL = "SELECT * FROM topic_records"

# One row per (topic, partition, offset); such rows are equal throughout.
UNIQUE_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

# feed.lines from partition 0 (earliest), none of partition 1 (latest, all
# present at the start), and offsets from 1000 in partitions 2 to 11.
FEED_FROM_OFFSETS_SQL = """
SELECT * FROM topic_records
WHERE topic = 'feed.lines'
  AND (partition = 0 OR (partition NOT IN (0, 1) AND "offset" >= 1000))
"""

SUBSCRIBED_TOPICS_SQL = (
    "SELECT * FROM topic_records WHERE topic IN ('feed.lines', 'device.logs')"
)

# Valid rate payloads: JSON objects with string timestamp and integer value.
RATE_PAYLOADS_SQL = """
SELECT partition, "offset",
       CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS tick_time,
       CAST(json_extract(j, '$.value') AS BIGINT) AS tick_value,
       "timestamp" AS record_time
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
      FROM topic_records WHERE topic = 'rate.json')
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.timestamp') = 'VARCHAR'
"""

# Word counts of feed.lines values (valid UTF-8 sentences).
FEED_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(decode(value), ' ')) AS word
      FROM topic_records WHERE topic = 'feed.lines' AND value IS NOT NULL)
GROUP BY word
"""


def kafka_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all records, then audit the archive per topic partition:
    records, distinct offsets, offset range, missing offsets and replays."""
    from rivulet.operators.audit import partition_offsets

    run = Run(spark, "kafka_partition_offsets")
    return partition_offsets(read_records(spark, archive(spark, records(spark, folder), run)))


# Per topic partition: records, distinct offsets, range, gaps and replays.
PARTITION_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS records, count(DISTINCT "offset") AS offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS replayed_records
FROM topic_records GROUP BY topic, partition
"""


def producer_retry_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all records, then count producer retries per topic and key."""
    from rivulet.operators.retries import producer_retries

    run = Run(spark, "producer_retry_pairs")
    return producer_retries(read_records(spark, archive(spark, records(spark, folder), run)))


# Retries: the previous distinct record of the partition has the same key,
# value and timestamp.
PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
l AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("timestamp") OVER w AS pt,
             lag("offset") OVER w AS po
      FROM r WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text, count(*) AS retries
FROM l
WHERE po IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
  AND "timestamp" = pt
GROUP BY topic, key
"""


# The whole record as the broker sink's JSON: fields in column order, null
# key or value left out, bytes as base64, the instant as UTC milliseconds.
RECORD_JSON_SQL = """
SELECT '{' || CASE WHEN key IS NULL THEN '' ELSE '"key":"' || base64(key) || '",' END
           || CASE WHEN value IS NULL THEN '' ELSE '"value":"' || base64(value) || '",' END
           || '"topic":"' || topic || '","partition":' || CAST(partition AS VARCHAR)
           || ',"offset":' || CAST("offset" AS VARCHAR)
           || ',"timestamp":"' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"'
           || ',"timestampType":' || CAST(timestampType AS VARCHAR) || '}' AS value
FROM topic_records
"""


def record_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all records, then report per topic how many arrive late
    behind earlier offsets of their partition, and by how much at most."""
    from rivulet.operators.lateness import lateness_by_topic

    run = Run(spark, "record_lateness")
    return lateness_by_topic(read_records(spark, archive(spark, records(spark, folder), run)))


# Lateness: the latest create time of earlier offsets in the partition minus
# the record's own, in milliseconds; late when over a minute.
RECORD_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
l AS (SELECT topic, "timestamp",
             max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM r),
b AS (SELECT topic, CASE WHEN prior > "timestamp" THEN epoch_ms(prior) - epoch_ms("timestamp") END AS behind
      FROM l)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE behind > 60000) AS late_records,
       coalesce(max(behind), 0) AS max_lateness_ms
FROM b GROUP BY topic
"""


def device_log_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive device log records, each once, then group each device's records
    into sessions separated by more than 30 minutes of silence."""
    run = Run(spark, "device_log_sessions")
    logs = drop_replays(records(spark, folder, "device.logs"))
    return activity_sessions(read_records(spark, archive(spark, logs, run)))


# Sessions: a record over 30 minutes after the device's previous one starts a new one.
DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'device.logs' AND key IS NOT NULL),
s AS (SELECT key, "timestamp",
             "timestamp" - lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") > INTERVAL 30 MINUTE AS fresh
      FROM r),
n AS (SELECT key, "timestamp", count(*) FILTER (WHERE fresh) OVER (PARTITION BY key ORDER BY "timestamp") AS session
      FROM s)
SELECT key, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS records
FROM n GROUP BY key, session
"""


def rate_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long rate ticks took to reach the broker, per hour of tick time."""
    run = Run(spark, "rate_delivery_latency")
    parsed, _ = split_rate_payloads(spark, drop_replays(records(spark, folder, "rate.json")), run)
    return delivery_latency(spark.read.schema(RATE_PAYLOAD_SCHEMA).parquet(parsed))


# Latency of each distinct valid rate record, summed up per hour of its tick.
RATE_LATENCY_SQL = """
WITH l AS (SELECT DISTINCT partition, "offset", time_bucket(INTERVAL 1 HOUR, tick_time) AS hour,
                  CAST(floor((epoch_us(record_time) - epoch_us(tick_time)) / 1000) AS BIGINT) AS ms
           FROM (""" + RATE_PAYLOADS_SQL + """))
SELECT hour, count(*) AS records, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms
FROM l GROUP BY hour
"""


def kafka_bounded_intake(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """Work off all records in about ``batches`` batches of limited size, and
    report the offsets that each took from each topic partition."""
    run = Run(spark, "kafka_bounded_intake")
    path, log = f"{folder}/topic_records.parquet", BatchLogTarget(run.path("archive"))
    most = max(1, -(-read_records(spark, path).select("topic", "partition", "offset").distinct().count() // batches))
    drain(replay_in_batches(spark, path, run.path("checkpoint"), log.write_batch, max_records=most))
    delivered = spark.read.schema(KAFKA_RECORD_SCHEMA + ", batch int").parquet(log.path)
    return delivered.groupBy("batch", "topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count_distinct("offset").alias("records"))


CURRENT_VALUES_SCHEMA = "partition int, key binary, value binary, offset bigint, timestamp timestamp"


def topic_current_values(spark: SparkSession, folder: str, buckets: int = 4) -> DataFrame:
    """The current value of every key of device.logs, as a compacted topic keeps it.

    ``buckets`` should keep a bucket of the table within a few hundred MB.
    """
    run = Run(spark, "topic_current_values")
    table = f"current_values_{run.tag}"
    create_upsert_table(spark, table, CURRENT_VALUES_SCHEMA, run.path("tables/current_values"))
    target = UpsertTableTarget(table, ["partition", "key"], buckets, newest="offset", deleted="value IS NULL")
    keyed = records(spark, folder, "device.logs").where("key IS NOT NULL")
    drain(copy_stream(keyed.select("partition", "key", "value", "offset", "timestamp"), target, run.path("checkpoint"),
                      output_mode="update", trigger=Trigger.drain()))
    return fresh_table(spark, table)


# The record with the largest offset of each key and partition, unless its value is null.
CURRENT_VALUES_SQL = """
SELECT partition, key, value, "offset", "timestamp"
FROM (SELECT DISTINCT * FROM topic_records WHERE topic = 'device.logs' AND key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""


def trending_words(spark: SparkSession, folder: str, most: int = 20) -> DataFrame:
    """Archive device log records, each once, then rank each day's words by how
    much more often they occur than the day before."""
    run = Run(spark, "trending_words")
    logs = drop_replays_for_good(records(spark, folder, "device.logs"))
    return rising_words(read_records(spark, archive(spark, logs, run)), most)
