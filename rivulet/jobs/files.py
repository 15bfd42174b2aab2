"""Stream jobs over landed files.

Each function takes the landing root: the folder that holds ``text/``,
``json/`` and ``csv/`` with files in ``dt=<yyyy-MM-dd>`` folders. Streams
read the files directly in ``dt=`` folders (a ``dt=*`` glob with the format
folder as base path, so other folders there are not listed) and fill ``dt``
from the folder name; hidden and in-progress files, whose names start with
``.`` or ``_``, are never read. Text lines are read exactly as stored, a
leading byte-order mark included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.common import Run, fresh_table
from rivulet.functions.json import json_object
from rivulet.sinks.base import Target
from rivulet.sinks.batches import BatchLogTarget
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import MessageFolderTarget, read_messages
from rivulet.sinks.tables import TableTarget, UpsertTableTarget, create_upsert_table
from rivulet.sources.files import (
    DATED_BINARY_SCHEMA,
    RANGE_BYTES,
    dated_file_stream,
    exact_lines_stream,
    file_stream,
    landed_sizes,
    split_lines,
)
from rivulet.streaming.jobs import copy_stream, count_words
from rivulet.streaming.runs import checkpoint_confs, drain, session_conf
from rivulet.streaming.triggers import Trigger

LINE_SCHEMA = "value string, dt string"
WORD_COUNT_SCHEMA = "word string, count bigint"


def text_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of the text files in ``dt=`` folders, exactly as stored, with
    their folder date."""
    return exact_lines_stream(spark, f"{landing}/text")


def copy_files_to_parquet(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Copy every new text line to a Parquet folder; returns when caught up.

    Run it again with the same checkpoint and only files that landed since
    are read, each once.
    """
    drain(copy_stream(text_lines(spark, landing), FileTarget(out, "parquet"), checkpoint,
                      trigger=Trigger.drain()))


def copy_files_to_files(spark: SparkSession, landing: str) -> DataFrame:
    """Convert landed text files into a Parquet folder, line for line."""
    run = Run(spark, "copy_files_to_files")
    copy_files_to_parquet(spark, landing, run.path("out"), run.path("checkpoint"))
    return spark.read.schema(LINE_SCHEMA).parquet(run.path("out"))


def copy_files_to_kafka(spark: SparkSession, landing: str, run: Run | None = None) -> str:
    """Publish each text line as a keyless JSON message ``{value, dt}`` to
    topic ``copy.out``; returns the message folder standing for the topic."""
    run = run or Run(spark, "copy_files_to_kafka")
    target = MessageFolderTarget(run.path("topic-copy.out"), "copy.out")
    drain(copy_stream(text_lines(spark, landing), target, run.path("checkpoint-publish"),
                      trigger=Trigger.drain()))
    return target.path


def message_values(spark: SparkSession, topic_folder: str) -> DataFrame:
    return read_messages(spark, topic_folder).select(F.col("value").cast("string").alias("value"))


def copy_files_to_table(spark: SparkSession, landing: str) -> DataFrame:
    """Append every text line to an existing table (value, dt)."""
    run = Run(spark, "copy_files_to_table")
    table = run.table("landed_lines", LINE_SCHEMA)
    drain(copy_stream(text_lines(spark, landing), TableTarget(table), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return fresh_table(spark, table)


def wordcount_files_complete(spark: SparkSession, landing: str) -> DataFrame:
    """Count words of all landed text lines; a table holds the full current result."""
    run = Run(spark, "wordcount_files_complete")
    table = run.table("word_counts", WORD_COUNT_SCHEMA)
    drain(count_words(text_lines(spark, landing), "value", TableTarget(table),
                      run.path("checkpoint"), "complete", Trigger.drain()))
    return fresh_table(spark, table)


# Bytes of landed text for each partition of the words' state, which is smaller.
STATE_BYTES = 128 << 20


def _count_per_file(spark: SparkSession, landing: str, target: Target, checkpoint: str, mode: str) -> None:
    """Count words with one landed file per batch; returns when caught up.

    A batch of one small file takes as long as its tasks need to start and to
    write their files. So state is dealt by the size of the landed text, and files
    are read whole unless a large one has landed.
    """
    largest, total = landed_sizes(spark, f"{landing}/text")
    lines = exact_lines_stream(spark, f"{landing}/text", max_files_per_trigger=1, whole=largest <= RANGE_BYTES)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with session_conf(spark, checkpoint_confs(spark, checkpoint)):
        drain(count_words(lines, "value", target, checkpoint, mode, Trigger.drain(),
                          state_partitions=min(most, 1 + total // STATE_BYTES)))


def _per_file_counts(spark: SparkSession, landing: str, mode: str, name: str) -> DataFrame:
    run = Run(spark, name)
    log = BatchLogTarget(run.path("emitted"))
    _count_per_file(spark, landing, log, run.path("checkpoint"), mode)
    return spark.read.schema(WORD_COUNT_SCHEMA + ", batch int").parquet(log.path)


def wordcount_files_update(spark: SparkSession, landing: str) -> DataFrame:
    """One file per batch, update mode: every (word, running total) emitted."""
    return _per_file_counts(spark, landing, "update", "wordcount_files_update").select("word", "count")


def wordcount_complete_per_batch(spark: SparkSession, landing: str) -> DataFrame:
    """One file per batch, complete mode: the whole table after every batch."""
    emitted = _per_file_counts(spark, landing, "complete", "wordcount_complete_per_batch")
    return emitted.select("batch", "word", "count")


def wordcount_upsert_table(spark: SparkSession, landing: str, buckets: int = 1) -> DataFrame:
    """Merge each batch's updated totals into a table keyed by word.

    ``buckets`` should keep a bucket of the word table within a few hundred MB.
    """
    run = Run(spark, "wordcount_upsert_table")
    table = f"word_totals_{run.tag}"
    create_upsert_table(spark, table, WORD_COUNT_SCHEMA, run.path("tables/word_totals"))
    target = UpsertTableTarget(table, key="word", buckets=buckets)
    _count_per_file(spark, landing, target, run.path("checkpoint"), "update")
    return fresh_table(spark, table).select("word", "count")


def bounded_intake_batches(spark: SparkSession, landing: str, files_per_batch: int = 10) -> DataFrame:
    """Which batch took each text file when batches hold at most N files.

    The files are streamed as a file listing (``binaryFile`` without reading
    content), so empty files take their place like any other.
    """
    run = Run(spark, "bounded_intake_batches")
    # A batch holds at most ``files_per_batch`` paths, so one partition each.
    listing = dated_file_stream(spark, f"{landing}/text", DATED_BINARY_SCHEMA, "binaryFile",
                                max_files_per_trigger=files_per_batch).select("path").coalesce(1)
    log = BatchLogTarget(run.path("batches"))
    with session_conf(spark, checkpoint_confs(spark, run.path("checkpoint"))):
        drain(copy_stream(listing, log, run.path("checkpoint"), trigger=Trigger.drain()))
    return spark.read.schema("path string, batch int").parquet(log.path)


def read_files_recursive(spark: SparkSession, landing: str) -> DataFrame:
    """Read text files at every folder depth, plain dated folders included."""
    run = Run(spark, "read_files_recursive")
    lines = exact_lines_stream(spark, f"{landing}/text", dated=False, recursive=True)
    drain(copy_stream(lines, FileTarget(run.path("out"), "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema("value string").parquet(run.path("out"))


def _copy_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    run = Run(spark, name)
    drain(copy_stream(lines, FileTarget(run.path("out"), "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema(LINE_SCHEMA).parquet(run.path("out"))


def _csv_fields(lines: DataFrame) -> DataFrame:
    """The field on each non-empty line of a one-column CSV file.

    A quoted line loses its quotes and doubled quotes inside it become one; any
    other line stays as it is, commas and white space included.
    """
    quoted = F.col("value").rlike('(?s)\\A".*"\\z') & (F.length("value") > 1)
    inner = F.replace(F.expr("substring(value, 2, length(value) - 2)"), F.lit('""'), F.lit('"'))
    return lines.where("value != ''").select(F.when(quoted, inner).otherwise(F.col("value")).alias("value"), "dt")


def read_csv_files_raw(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of one-column CSV files, header lines included; empty lines give no row."""
    return _copy_lines(spark, _csv_fields(dated_file_stream(spark, f"{landing}/csv", LINE_SCHEMA)), "read_csv_files_raw")


def read_csv_files_with_header(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of one-column CSV files whose first line, whatever it holds, is a header."""
    lines = exact_lines_stream(spark, f"{landing}/csv", header=True)
    return _copy_lines(spark, _csv_fields(lines), "read_csv_files_with_header")


def _json_line(line: Column) -> Column:
    """The object on a JSON line, null where it isn't one; a byte-order mark before it is ignored."""
    return json_object(F.regexp_replace(line, r"\A\uFEFF", ""), "value string")


def read_json_files(spark: SparkSession, landing: str) -> DataFrame:
    """The field ``value`` of each JSON line; a line that isn't one object gives null."""
    lines = dated_file_stream(spark, f"{landing}/json", LINE_SCHEMA).where("value != ''")
    lines = lines.select(_json_line(F.col("value"))["value"].alias("value"), "dt")
    return _copy_lines(spark, lines, "read_json_files")


def json_files_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Stream JSON-lines files; parsed rows flow on, unparsable lines are set
    aside exactly as stored, with their file's path. Returns the quarantine
    ``(path, line)``."""
    run = Run(spark, "json_files_quarantine")
    parsed_log = BatchLogTarget(run.path("parsed"))
    quarantine_log = BatchLogTarget(run.path("quarantine"))
    lines = exact_lines_stream(spark, f"{landing}/json", with_path=True).where("value != ''")
    rows = lines.select("dt", F.col("value").alias("line"), "path", _json_line(F.col("value")).alias("parsed"))

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed_log.write_batch(batch.where("parsed IS NOT NULL").select("parsed.value", "dt"), batch_id)
            quarantine_log.write_batch(batch.where("parsed IS NULL").select("path", "line"), batch_id)
        finally:
            batch.unpersist()

    drain(rows.writeStream.foreachBatch(split_batch)
          .option("checkpointLocation", run.path("checkpoint"))
          .trigger(availableNow=True).start())
    return spark.read.schema("path string, line string, batch bigint").parquet(quarantine_log.path).drop("batch")


# The line carried in each JSON message published by copy_files_to_kafka.
MESSAGE_LINE_TEXT = "get_json_object(make_valid_utf8(CAST(value AS STRING)), '$.value')"


def files_to_kafka_wordcount(spark: SparkSession, landing: str) -> DataFrame:
    """Publish landed lines as JSON messages, then count words of their line field."""
    from rivulet.jobs.wordcount import complete_counts
    from rivulet.sinks.kafka import MESSAGE_FOLDER_SCHEMA

    run = Run(spark, "files_to_kafka_wordcount")
    topic = copy_files_to_kafka(spark, landing, run)
    messages = file_stream(spark, topic, MESSAGE_FOLDER_SCHEMA, "parquet")
    return complete_counts(spark, run, messages, MESSAGE_LINE_TEXT)


def read_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the files a dated stream over ``folder`` reads, found by
    running a file-listing stream (no content is read) to completion."""
    run = Run(spark, "read_file_paths")
    listing = dated_file_stream(spark, folder, DATED_BINARY_SCHEMA, "binaryFile").select("path")
    out = run.path("paths")
    drain(copy_stream(listing, FileTarget(out, "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema("path string").parquet(out)


def file_audit(listing: DataFrame, read: DataFrame) -> DataFrame:
    """``(path, read, reason)`` for every listed file.

    ``listing`` holds the path of every landed file, ``read`` the paths a
    stream took (both as the same kind of path). ``reason`` says why a file
    was not read: a hidden or in-progress name, a folder that is not
    ``dt=<value>``, or neither.
    """
    taken = read.select("path", F.lit(True).alias("read")).dropDuplicates(["path"])
    joined = listing.select("path").join(taken, "path", "left")
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.element_at(F.split("path", "/"), -2)
    reason = (
        F.when(F.col("read"), F.lit(None))
        .when(name.startswith(".") | name.startswith("_"), "hidden or in-progress name")
        .when(~folder.startswith("dt="), "not directly in a dt= folder")
        .otherwise("not read")
    )
    return joined.select("path", F.coalesce("read", F.lit(False)).alias("read"), reason.alias("reason"))


def archive_texts_once(spark: SparkSession, landing: str, listing: DataFrame) -> tuple[DataFrame, str]:
    """Archive landed text files so that each distinct content is stored once.

    ``listing`` is the log of landed files: ``file_id``, ``path`` as streams give
    it, and ``modified_at``. Two files are the same when all their lines are; the
    first to land, by ``modified_at`` and then ``file_id``, is stored. Files
    without lines are left out. Returns ``(file_id, stored_id, lines)`` per file
    and the archive's folder, which holds ``(file_id, value)`` per line.
    """
    run = Run(spark, "archive_texts_once")
    files = dated_file_stream(spark, f"{landing}/text", DATED_BINARY_SCHEMA, "binaryFile")
    lines = split_lines(F.col("content"))
    digests = files.select("path", F.size(lines).cast("bigint").alias("lines"),
                           F.sha2(F.array_join(lines, "\n"), 256).alias("digest"))
    drain(copy_stream(digests, FileTarget(run.path("digests"), "parquet"), run.path("checkpoint-digests"),
                      trigger=Trigger.drain()))
    read = (
        spark.read.schema("path string, lines bigint, digest string").parquet(run.path("digests"))
        .where("lines > 0").join(listing.select("file_id", "path", "modified_at"), "path")
    )
    first = read.groupBy("digest", "lines").agg(F.min(F.struct("modified_at", "file_id"))["file_id"].alias("stored_id"))
    stands_for = read.join(first, ["digest", "lines"]).select("file_id", "stored_id", "lines", "path")
    stored = stands_for.where("file_id = stored_id").select("file_id", "path")
    texts = exact_lines_stream(spark, f"{landing}/text", with_path=True).join(stored, "path").select("file_id", "value")
    drain(copy_stream(texts, FileTarget(run.path("archive"), "parquet"), run.path("checkpoint-archive"),
                      trigger=Trigger.drain()))
    return stands_for.drop("path"), run.path("archive")
