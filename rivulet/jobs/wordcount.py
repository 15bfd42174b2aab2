"""Running word counts over the input tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.common import Run, fresh_table, stream_table
from rivulet.sinks.tables import TableTarget
from rivulet.sources.files import table_files
from rivulet.sources.records import record_stream
from rivulet.streaming.jobs import count_words
from rivulet.streaming.runs import drain
from rivulet.streaming.triggers import Trigger

WORD_COUNT_SCHEMA = "word string, count bigint"

# The text of the events stream: upper-cased event type and the JSON field
# k of props, joined by one space with null parts left out.
# Props that aren't one JSON object have no k, and a number keeps its spelling
# because it is quoted before it is parsed.
PROPS = """from_json(concat('[', props, ',{"end_":true}]'), 'array<struct<k:string,end_:boolean>>',
              map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
EVENTS_TEXT = rf"""concat_ws(' ', upper(event_type),
    CASE WHEN size({PROPS}) = 2 AND {PROPS}[0] IS NOT NULL AND {PROPS}[1].end_
         THEN get_json_object(
             IF(get_json_object(props, '$.k') RLIKE '^-?[0-9]',
                regexp_replace(props, '("k"\\s*:\\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"'), props), '$.k')
    END)"""

# Final counts of every space-separated word of documents.text.
DOCUMENT_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
GROUP BY word
"""


def complete_counts(
    spark: SparkSession,
    run: Run,
    source: DataFrame,
    text_expression: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count words in complete mode into a table and return the final table."""
    table = run.table("word_counts", WORD_COUNT_SCHEMA)
    query = count_words(
        source,
        text_expression,
        TableTarget(table),
        run.path("checkpoint"),
        output_mode="complete",
        trigger=Trigger.drain(),
        state_partitions=state_partitions,
    )
    drain(query)
    return fresh_table(spark, table)


def wordcount_documents_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of every word of ``documents.text``; the final complete table."""
    run = Run(spark, "wordcount_documents_complete")
    return complete_counts(spark, run, stream_table(spark, folder, "documents"), "text")


def wordcount_events_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of a text computed by a SQL expression over the events stream."""
    run = Run(spark, "wordcount_events_expression")
    return complete_counts(spark, run, stream_table(spark, folder, "events"), EVENTS_TEXT)


def _records(spark: SparkSession, folder: str, subscribe: str | None = None) -> DataFrame:
    return record_stream(spark, table_files(folder, "topic_records"), subscribe=subscribe)


def wordcount_kafka_values(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of the UTF-8 decoded values of all broker records."""
    run = Run(spark, "wordcount_kafka_values")
    return complete_counts(spark, run, _records(spark, folder), "value")


def wordcount_kafka_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records per message key: a skewed count where one key holds a tenth of the rows.

    The partial count before the shuffle folds the hot key to one row per
    task, so no task receives its occurrences one by one.
    """
    run = Run(spark, "wordcount_kafka_keys")
    return complete_counts(spark, run, _records(spark, folder), "key")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One ``word`` row per token of ``documents.text``; other columns dropped."""
    from rivulet.operators.wordcount import explode_tokens
    from rivulet.sinks.files import FileTarget
    from rivulet.streaming.jobs import copy_stream

    run = Run(spark, "tokenize")
    words = explode_tokens(stream_table(spark, folder, "documents"), "text")
    drain(copy_stream(words, FileTarget(run.path("out"), "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema("word string").parquet(run.path("out"))


def text_expression_projection(spark: SparkSession, folder: str, expression: str = EVENTS_TEXT) -> DataFrame:
    """``(event_id, text)``: the text a SQL expression derives from each event.

    Array and map results are refused before the stream starts; numeric,
    binary and timestamp results are cast to text.
    """
    from rivulet.functions.text import text_column
    from rivulet.sinks.files import FileTarget
    from rivulet.streaming.jobs import copy_stream

    run = Run(spark, "text_expression_projection")
    events = stream_table(spark, folder, "events")
    projected = events.select("event_id", text_column(events, expression).alias("text"))
    drain(copy_stream(projected, FileTarget(run.path("out"), "parquet"), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return spark.read.schema("event_id bigint, text string").parquet(run.path("out"))


def state_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running word counts stored in a word-count checkpoint, as a table.

    Reads the state store of the checkpoint's aggregate (Spark's state data
    source) without starting the stream.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def wordcount_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count document words to completion, then read the counts from the checkpoint."""
    run = Run(spark, "wordcount_state_snapshot")
    complete_counts(spark, run, stream_table(spark, folder, "documents"), "text")
    return state_counts(spark, run.path("checkpoint"))


def counts_one_file_per_batch(spark: SparkSession, source_folder: str, schema: str,
                              table: str, checkpoint: str, text_expression: str = "text",
                              files_per_batch: int = 1) -> None:
    """Count words of a Parquet folder, one file per batch, into ``table``.

    Where input lands in parts of several files, ``files_per_batch`` takes a part at once.
    Run it again with the same checkpoint after more files land: the counts
    carry over and no file is counted twice.
    """
    from rivulet.sources.files import file_stream

    source = file_stream(spark, source_folder, schema, "parquet", max_files_per_trigger=files_per_batch)
    drain(count_words(source, text_expression, TableTarget(table), checkpoint,
                      output_mode="complete", trigger=Trigger.drain()))


# Token rows of documents.text.
DOCUMENT_TOKENS_SQL = "SELECT unnest(string_split(text, ' ')) AS word FROM documents"

# The events text: upper-cased event_type and the JSON field k, null parts left out.
EVENTS_TEXT_SQL = """
SELECT event_id,
       concat_ws(' ', upper(event_type),
                 CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END) AS text
FROM events
"""

# Word counts of the events text.
EVENTS_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word
      FROM (""" + EVENTS_TEXT_SQL + """))
GROUP BY word
"""
