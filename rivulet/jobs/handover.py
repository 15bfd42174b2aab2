"""Moving a running word count to a new checkpoint.

A checkpoint keeps its number of state partitions for life. To change it, a new
job with a checkpoint of its own takes over the counts that the old one stored
and reads only the files that the old one didn't. What is taken over is noted
with the new checkpoint, so a restart neither loses it nor takes it twice, and
the old checkpoint is needed only for the first start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.jobs.wordcount import WORD_COUNT_SCHEMA, state_counts
from rivulet.sinks.base import Target
from rivulet.sources.files import exact_lines_stream, file_stream
from rivulet.streaming.jobs import count_words
from rivulet.streaming.runs import new_run_folder, read_or_empty
from rivulet.streaming.triggers import Trigger

NOTE_SCHEMA = "counts string, since bigint, late array<string>"
# Files older than the last one read that the old job still hadn't seen.
MOST_LATE_FILES = 10_000


def files_read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``(path, modified)`` of the files that a stream's checkpoint lists as read, in microseconds."""
    entry = F.from_json("value", "path string, timestamp bigint")
    log = spark.read.text(f"{checkpoint}/sources/*/*").where("value LIKE '{%'").select(entry.alias("entry"))
    # The log writes local paths as file:///, files' own metadata as file:/.
    return log.select(F.regexp_replace("entry.path", "^file:/+", "file:/").alias("path"), (F.col("entry.timestamp") * 1000).alias("modified")).distinct()


@dataclass(frozen=True)
class Handover:
    """Stored counts, and which files they don't cover."""

    counts: str
    since: int
    late: list[str]

    def unread(self) -> Column:
        """A condition on file rows that leaves out the files already counted, unopened."""
        newer = F.unix_micros("_metadata.file_modification_time") > self.since
        return newer | F.col("_metadata.file_path").isin(self.late) if self.late else newer


def take_over(spark: SparkSession, old_checkpoint: str, checkpoint: str, folder: str) -> Handover:
    """Take over the counts of a stopped job that read the files under ``folder``, once."""
    noted = read_or_empty(spark, f"{checkpoint}/handover", NOTE_SCHEMA).first()
    if noted is None:
        counts = new_run_folder(spark, "counts")
        state_counts(spark, old_checkpoint).write.parquet(counts)
        read = files_read(spark, old_checkpoint)
        since = read.agg(F.max("modified")).first()[0] or 0
        present = spark.read.format("binaryFile").option("basePath", folder).load(f"{folder}/dt=*")
        present = present.select(F.col("_metadata.file_path").alias("path"), F.unix_micros("_metadata.file_modification_time").alias("modified"))
        late = present.where(F.col("modified") <= since).join(read, "path", "left_anti").take(MOST_LATE_FILES + 1)
        if len(late) > MOST_LATE_FILES:
            raise ValueError(f"over {MOST_LATE_FILES} older files are unread; let the old job read them first")
        note = [(counts, since, [r.path for r in late])]
        spark.createDataFrame(note, NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{checkpoint}/handover")
        noted = read_or_empty(spark, f"{checkpoint}/handover", NOTE_SCHEMA).first()
    return Handover(noted["counts"], noted["since"], noted["late"])


def continue_word_count(spark: SparkSession, folder: str, old_checkpoint: str, checkpoint: str, target: Target,
                        state_partitions: int, output_mode: str = "complete",
                        trigger: Trigger = Trigger.drain()) -> StreamingQuery:
    """Go on with the word count over the dated text files under ``folder`` with other state partitions."""
    start = take_over(spark, old_checkpoint, checkpoint, folder)
    return count_words(exact_lines_stream(spark, folder, only=start.unread()), "value", target, f"{checkpoint}/stream",
                       output_mode, trigger, state_partitions, carried=file_stream(spark, start.counts, WORD_COUNT_SCHEMA, "parquet"))
