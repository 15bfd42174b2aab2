"""Corpus sampling, dated text-file feeds and topic feeds.

A tick with counter ``v`` draws the corpus line whose ``line_id`` is the
integer of the first 8 hex digits of ``md5("<seed>:<v>")``, modulo the
corpus size: uniform with replacement, and the same on every replay. The draw is a stream-static join on
``line_id``; the corpus is broadcast only when its measured size is under
the session's broadcast threshold, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import strip_whitespace
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import KafkaTarget, MessageFolderTarget
from rivulet.sources.rate import rate_batches, rate_stream
from rivulet.streaming.jobs import copy_stream
from rivulet.streaming.triggers import Trigger

LINES_PER_FILE = 1000
SEED = 42
# Largest corpus, in bytes of text, that is shipped whole to every task.
BROADCAST_LIMIT_BYTES = 64 << 20


def draw_index(seed: int, counter, corpus_size) -> F.Column:
    """``line_id`` drawn for a tick counter."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(counter).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(corpus_size))


# Line ids that are numbered together, so that no task orders a whole corpus.
STRETCH = 1 << 16


def number_lines(corpus: DataFrame) -> DataFrame:
    """Give the lines of a corpus the ids 0, 1, 2... in the order of their own.

    Lines are counted per stretch of ids; the running sum of those counts plus
    a line's place in its stretch is its number. Equal ids are ordered by line,
    and null ids come first.
    """
    placed = corpus.withColumn("stretch", F.floor(F.col("line_id") / STRETCH))
    starts = placed.groupBy("stretch").agg(F.count("*").alias("lines")).select(
        F.col("stretch").alias("counted"),
        (F.sum("lines").over(Window.orderBy("stretch")) - F.col("lines")).alias("start"))
    within = F.row_number().over(Window.partitionBy("stretch").orderBy("line_id", "line")) - 1
    return placed.withColumn("within", within).join(starts, F.col("stretch").eqNullSafe(F.col("counted"))).select(
        (F.col("start") + F.col("within")).alias("line_id"), "line")


def sample_lines(
    ticks: DataFrame,
    corpus: DataFrame,
    seed: int = 42,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``(seq, timestamp, line)``: one stripped corpus line per tick.

    ``corpus`` has the columns line_id and line. Ids that aren't 0, 1, 2... are
    replaced by the lines' numbers in their order.
    """
    size = corpus.agg(F.count("*").alias("lines"), F.count_distinct("line_id").alias("ids"), F.min("line_id").alias("least"),
                      F.max("line_id").alias("most"), F.sum(F.octet_length("line") + F.lit(16)).alias("bytes")).first()
    if size["lines"] == 0:
        raise ValueError("the corpus is empty")
    if (size["ids"], size["least"], size["most"]) != (size["lines"], 0, size["lines"] - 1):
        corpus = number_lines(corpus)
    lines = corpus.select("line_id", strip_whitespace(F.col("line")).alias("line"))
    if (size["bytes"] or 0) <= broadcast_limit_bytes:
        lines = F.broadcast(lines)
    drawn = ticks.select(
        F.col("value").alias("seq"), "timestamp", draw_index(seed, "value", size["lines"]).alias("line_id")
    )
    return drawn.join(lines, "line_id").select("seq", "timestamp", "line")


def utc_text(ts: F.Column, pattern: str = "yyyy-MM-dd") -> F.Column:
    """An instant formatted with a Spark datetime pattern in UTC, whatever
    the session time zone: the instant is turned into UTC wall-clock time
    (a zone-less timestamp) before formatting."""
    wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    )
    return F.date_format(wall, pattern)


def file_feed(
    sampled: DataFrame,
    out: str,
    checkpoint: str,
    lines_per_file: int = LINES_PER_FILE,
    trigger: Trigger = Trigger(),
    dir_pattern: str = "yyyy-MM-dd",
):
    """Land drawn lines as text files in ``dt=<UTC time>`` folders.

    ``dir_pattern`` formats the tick's UTC time into the folder value (the
    default is its date). At most ``lines_per_file`` lines go in one file.
    The file sink's commit log means a reader of ``out`` sees only committed
    files.
    """
    rows = sampled.select(F.col("line").alias("value"), utc_text(F.col("timestamp"), dir_pattern).alias("dt"))
    target = FileTarget(out, "text", {"maxRecordsPerFile": str(lines_per_file)}, ("dt",))
    return copy_stream(rows, target, checkpoint, trigger=trigger)


def kafka_feed(sampled: DataFrame, target: KafkaTarget | MessageFolderTarget, checkpoint: str,
               trigger: Trigger = Trigger()):
    """Publish drawn lines as keyless raw UTF-8 messages, one per tick.

    The tick counter travels in a ``seq`` message header.
    """
    rows = sampled.select(
        F.col("line").alias("value"),
        F.array(F.struct(F.lit("seq").alias("key"),
                         F.col("seq").cast("string").cast("binary").alias("value"))).alias("headers"),
    )
    return copy_stream(rows, target, checkpoint, trigger=trigger)


def live_file_feed(
    spark,
    corpus: DataFrame,
    out: str,
    checkpoint: str,
    lines_per_file: int,
    seconds_per_file: float,
    dir_pattern: str = "yyyy-MM-dd",
    seed: int = SEED,
):
    """One file of exactly ``lines_per_file`` drawn lines every ``seconds_per_file``
    seconds, which may be a fraction."""
    if seconds_per_file <= 0:
        raise ValueError("seconds_per_file must be above 0")
    # A file is written by one task, so its lines are brought together.
    lines = sample_lines(rate_batches(spark, lines_per_file), corpus, seed).coalesce(1)
    return file_feed(lines, out, checkpoint, lines_per_file, Trigger(seconds_per_file), dir_pattern)


def timed_files(
    ticks: DataFrame,
    corpus: DataFrame,
    out: str,
    lines_per_file: int,
    seconds_per_file: float,
    dir_pattern: str = "yyyy-MM-dd",
    seed: int = SEED,
) -> None:
    """Land the files that a live feed would have landed while ``ticks`` ran.

    Time is cut into periods of ``seconds_per_file`` from 1970 on. Each period
    with a tick gives one text file of exactly ``lines_per_file`` lines in the
    folder ``dt=<start of the period in UTC>``. Line ``j`` of period ``k`` is
    drawn as for a tick of value ``k * lines_per_file + j``. Files appear under
    ``out`` when they are complete.
    """
    period = round(seconds_per_file * 1_000_000)
    micros = F.unix_micros("timestamp")
    starts = ticks.where("timestamp IS NOT NULL").select((micros - F.pmod(micros, F.lit(period))).alias("start")).distinct()
    first = (F.col("start") / period).cast("bigint") * lines_per_file
    draws = starts.select(F.timestamp_micros("start").alias("timestamp"),
                          F.explode(F.sequence(first, first + (lines_per_file - 1))).alias("value"))
    lines = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("line", F.lit("")).alias("line"))))["line"]
    files = sample_lines(draws, corpus, seed).groupBy("timestamp").agg(F.array_join(lines, "\n").alias("value"))
    # Creating a file takes longer than its few bytes suggest, so a stated number of
    # tasks share them, each with a stretch of time and so with few folders.
    tasks = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = files.repartitionByRange(tasks, "timestamp")
    # A row holds the text of a whole file, so one record makes one file.
    (files.select("value", utc_text(F.col("timestamp"), dir_pattern).alias("dt"))
     .write.partitionBy("dt").option("maxRecordsPerFile", 1).text(out))


def live_kafka_feed(
    spark,
    corpus: DataFrame,
    target: KafkaTarget | MessageFolderTarget,
    checkpoint: str,
    records_per_second: int,
    seed: int = SEED,
):
    """Publish ``records_per_second`` drawn lines a second as raw messages;
    the rate source does the pacing."""
    ticks = rate_stream(spark, records_per_second)
    return kafka_feed(sample_lines(ticks, corpus, seed), target, checkpoint, Trigger.every(1))
