"""Text feeds drawn from the corpus, and word counts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.generators.feeds import file_feed, kafka_feed, sample_lines, timed_files
from rivulet.jobs.common import Run, stream_table
from rivulet.jobs.wordcount import WORD_COUNT_SCHEMA, complete_counts
from rivulet.sinks.batches import BatchLogTarget
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import MESSAGE_FOLDER_SCHEMA, MessageFolderTarget, read_messages
from rivulet.sources.files import exact_lines_stream, file_stream, read_exact_lines
from rivulet.streaming.jobs import copy_stream, count_words
from rivulet.streaming.runs import drain
from rivulet.streaming.triggers import Trigger

SEED = 42


def _sampled(spark: SparkSession, folder: str) -> DataFrame:
    ticks = stream_table(spark, folder, "rate_ticks")
    corpus = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    return sample_lines(ticks, corpus, SEED)


def sample_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """One stripped corpus line per rate tick, drawn with seed 42."""
    run = Run(spark, "sample_lines")
    out = run.path("out")
    drain(copy_stream(_sampled(spark, folder), FileTarget(out, "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema("seq bigint, timestamp timestamp, line string").parquet(out)


def _feed_files(spark: SparkSession, folder: str, run: Run) -> str:
    out = run.path("feed")
    drain(file_feed(_sampled(spark, folder), out, run.path("checkpoint-feed"), trigger=Trigger.drain()))
    return out


def file_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn lines landed as text in dt=yyyy-MM-dd folders, read back."""
    run = Run(spark, "file_feed")
    return read_exact_lines(spark, _feed_files(spark, folder, run))


def file_feed_wordcount(spark: SparkSession, folder: str) -> DataFrame:
    """Word count streamed over the folder a file feed lands."""
    run = Run(spark, "file_feed_wordcount")
    out = _feed_files(spark, folder, run)
    return complete_counts(spark, run, exact_lines_stream(spark, out), "value")


def timed_file_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One file of 8 drawn lines for every 2.5 seconds with a rate tick, read back."""
    out = Run(spark, "timed_file_feed").path("feed")
    timed_files(spark.read.parquet(f"{folder}/rate_ticks.parquet"), spark.read.parquet(f"{folder}/corpus_lines.parquet"),
                out, lines_per_file=8, seconds_per_file=2.5, dir_pattern="yyyy-MM-dd-HHmm", seed=SEED)
    return read_exact_lines(spark, out, with_path=True).select(F.col("path").alias("file"), "dt", "value")


def _feed_topic(spark: SparkSession, folder: str, run: Run) -> str:
    target = MessageFolderTarget(run.path("topic-feed.lines"), "feed.lines", encoding="raw")
    drain(kafka_feed(_sampled(spark, folder), target, run.path("checkpoint-feed"), Trigger.drain()))
    return target.path


def kafka_feed_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn lines published raw to feed.lines; (seq, value) read back.

    Delivery is at least once, so the reader keeps one message per tick,
    identified by the ``seq`` header.
    """
    run = Run(spark, "kafka_feed_payload")
    messages = read_messages(spark, _feed_topic(spark, folder, run))
    seq = F.filter("headers", lambda h: h["key"] == "seq")[0]["value"].cast("string").cast("bigint")
    rows = messages.select(seq.alias("seq"), F.col("value").cast("string").alias("value"))
    return rows.dropDuplicates(["seq"])


def kafka_feed_wordcount(spark: SparkSession, folder: str) -> DataFrame:
    """Publish drawn lines, then count words from that topic in update mode."""
    run = Run(spark, "kafka_feed_wordcount")
    topic = _feed_topic(spark, folder, run)
    messages = file_stream(spark, topic, MESSAGE_FOLDER_SCHEMA, "parquet")
    log = BatchLogTarget(run.path("counts"))
    drain(count_words(messages, "value", log, run.path("checkpoint-count"), "update",
                      Trigger.drain()))
    emitted = spark.read.schema(WORD_COUNT_SCHEMA + ", batch bigint").parquet(log.path)
    return emitted.groupBy("word").agg(F.max("count").alias("count"))


# Seeded draws: the first 8 hex digits of md5('42:<value>') modulo the corpus
# size pick the line, stripped of Unicode white space at both ends.
SAMPLE_LINES_SQL = r"""
SELECT t.value AS seq, t."timestamp",
       regexp_replace(c.line,
         '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g') AS line
FROM rate_ticks t
JOIN corpus_lines c
  ON c.line_id = CAST('0x' || substr(md5('42:' || CAST(t.value AS VARCHAR)), 1, 8) AS BIGINT)
                 % (SELECT count(*) FROM corpus_lines)
"""

FILE_FEED_SQL = (
    "SELECT line AS value, strftime(CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS dt "
    "FROM (" + SAMPLE_LINES_SQL + ")"
)

FEED_PAYLOAD_SQL = "SELECT seq, line AS value FROM (" + SAMPLE_LINES_SQL + ")"

SAMPLED_WORD_COUNTS_SQL = (
    "SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM ("
    + SAMPLE_LINES_SQL + ")) GROUP BY word"
)
