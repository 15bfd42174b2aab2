"""Stream copies of the events, documents and rate tables.

Every copy reads its table as a stream, writes through a sink with a
checkpoint, and is read back from what the sink wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.common import Run, fresh_table, stream_table
from rivulet.sinks.batches import BatchLogTarget
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import MessageFolderTarget, read_messages
from rivulet.sinks.tables import TableTarget
from rivulet.sources.files import read_exact_lines
from rivulet.streaming.jobs import copy_stream
from rivulet.streaming.runs import drain
from rivulet.streaming.triggers import Trigger

EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string"
)
RATE_ROW_SCHEMA = "timestamp timestamp, value bigint"

# Timestamp text with all six fraction digits, for formats that write text.
MICROS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MICROS_TZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Writer and reader options that make a text format round-trip every value.
JSON_LOSSLESS = {"timestampNTZFormat": MICROS_NTZ, "timestampFormat": MICROS_TZ}
CSV_LOSSLESS = {
    "header": "true",
    "timestampNTZFormat": MICROS_NTZ,
    "timestampFormat": MICROS_TZ,
    "escape": '"',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    # The writer trims white space at both ends of a field unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field is null and a quoted one ("") is the empty
# string. Spark turns any field equal to nullValue into null, and the
# default nullValue is the empty string, so the reader names a value no
# field holds (a lone NUL character) instead.
CSV_READ_EXTRA = {"multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000"}


def copy_to_folder(
    spark: SparkSession,
    source: DataFrame,
    fmt: str,
    run: Run,
    options: dict | None = None,
) -> str:
    """Copy a stream into a folder of ``fmt`` files; returns the folder."""
    out = run.path("out")
    drain(copy_stream(source, FileTarget(out, fmt, options or {}), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return out


def copy_events(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """Copy events into ``fmt`` files and read them back with the events schema."""
    run = Run(spark, f"copy_events_{fmt}")
    if fmt == "json":
        options, read_options = JSON_LOSSLESS, JSON_LOSSLESS
    elif fmt == "csv":
        options, read_options = CSV_LOSSLESS, {**CSV_LOSSLESS, **CSV_READ_EXTRA}
    else:
        options, read_options = {}, {}
    out = copy_to_folder(spark, stream_table(spark, folder, "events"), fmt, run, options)
    return spark.read.format(fmt).schema(EVENTS_SCHEMA).options(**read_options).load(out)


def copy_events_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Events copied to Parquet and read back."""
    return copy_events(spark, folder, "parquet")


def copy_events_orc(spark: SparkSession, folder: str) -> DataFrame:
    """Events copied to ORC and read back."""
    return copy_events(spark, folder, "orc")


def copy_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Events copied to JSON lines with microsecond timestamps and read back."""
    return copy_events(spark, folder, "json")


def copy_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Events copied to CSV with microsecond timestamps and read back."""
    return copy_events(spark, folder, "csv")


def copy_documents_text(spark: SparkSession, folder: str) -> DataFrame:
    """Document texts written as text files and read back as lines.

    A null text holds no line; the text writer would turn it into an empty
    one, so nulls are left out before the folder.
    """
    run = Run(spark, "copy_documents_text")
    texts = stream_table(spark, folder, "documents").select("text").where(F.col("text").isNotNull())
    out = copy_to_folder(spark, texts, "text", run)
    return read_exact_lines(spark, out, dated=False)


# The candidates of the text-folder schema check: a table and its projection.
TEXT_SINK_CANDIDATES = (
    ("file_lines.value", "file_lines", ["value"]),
    ("corpus_lines.line", "corpus_lines", ["line"]),
    ("documents.text", "documents", ["text"]),
    ("documents.doc_id", "documents", ["doc_id"]),
    ("rate_ticks", "rate_ticks", None),
    ("events", "events", None),
    ("topic_records", "topic_records", None),
)


def text_sink_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which streams a plain text folder accepts: exactly one string column.

    Refused streams fail before start and write nothing; accepted ones are
    copied.
    """
    results = []
    for label, table, columns in TEXT_SINK_CANDIDATES:
        source = stream_table(spark, folder, table)
        if columns:
            source = source.select(*columns)
        run = Run(spark, f"text_sink_{table}")
        try:
            copy_to_folder(spark, source, "text", run)
            results.append((label, True))
        except ValueError:
            results.append((label, False))
    return spark.createDataFrame(results, "candidate string, accepted boolean")


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every events row as the JSON object a broker sink sends."""
    run = Run(spark, "row_to_json")
    target = MessageFolderTarget(run.path("topic-events.json"), "events.json")
    drain(copy_stream(stream_table(spark, folder, "events"), target, run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return read_messages(spark, target.path).select(F.col("value").cast("string").alias("value"))


def table_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Events appended to an existing table by name, read back."""
    run = Run(spark, "table_sink_append")
    table = run.table("events_copy", EVENTS_SCHEMA)
    drain(copy_stream(stream_table(spark, folder, "events"), TableTarget(table),
                      run.path("checkpoint"), trigger=Trigger.drain()))
    return fresh_table(spark, table)


def rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a rate source yields, from the rate_ticks table."""
    return stream_table(spark, folder, "rate_ticks")


def copy_rate_to_files(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Rate rows into a folder; the text format is refused before start."""
    run = Run(spark, "copy_rate_to_files")
    out = copy_to_folder(spark, rate_rows(spark, folder), fmt, run)
    return spark.read.format(fmt).schema(RATE_ROW_SCHEMA).load(out)


def copy_rate_to_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows published as keyless JSON messages {"timestamp", "value"}."""
    run = Run(spark, "copy_rate_to_kafka")
    target = MessageFolderTarget(run.path("topic-output-topic"), "output-topic")
    drain(copy_stream(rate_rows(spark, folder), target, run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return read_messages(spark, target.path).select(F.col("value").cast("string").alias("value"))


def copy_rate_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows appended to an existing table."""
    run = Run(spark, "copy_rate_to_table")
    table = run.table("ticks", RATE_ROW_SCHEMA)
    drain(copy_stream(rate_rows(spark, folder), TableTarget(table), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return fresh_table(spark, table)


def copy_update_mode(spark: SparkSession, folder: str) -> DataFrame:
    """A plain copy in update mode emits each input row once, as append does."""
    run = Run(spark, "copy_update_mode")
    log = BatchLogTarget(run.path("emitted"))
    drain(copy_stream(rate_rows(spark, folder), log, run.path("checkpoint"), "update",
                      Trigger.drain()))
    return spark.read.schema(RATE_ROW_SCHEMA).parquet(log.path).select("timestamp", "value")


def rate_prefix(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The first ``n`` rate rows, under a processing-time trigger of 1 second.

    The stream keeps rows with ``value < n`` and is stopped once everything
    available has been processed and either ``n`` rows have passed or the
    source has nothing more to give.
    """
    run = Run(spark, "rate_prefix")
    out = run.path("out")
    prefix = rate_rows(spark, folder).where(F.col("value") < n)
    query = copy_stream(prefix, FileTarget(out, "parquet"), run.path("checkpoint"),
                        trigger=Trigger.every(1))
    try:
        while True:
            query.processAllAvailable()
            passed = spark.read.schema(RATE_ROW_SCHEMA).parquet(out).count()
            if passed >= n or not query.status["isDataAvailable"]:
                break
    finally:
        query.stop()
    return spark.read.schema(RATE_ROW_SCHEMA).parquet(out)


def catalog_table_target(
    spark: SparkSession,
    folder: str,
    catalog_type: str = "hadoop",
    warehouse: str | None = None,
    uri: str | None = None,
) -> DataFrame:
    """Rate rows written into ``lake.db.ticks`` of a named catalog.

    The catalog settings are validated before anything starts. When the
    catalog's implementation is on the classpath the catalog is registered
    and the table addressed as ``lake.db.ticks``; otherwise the same
    warehouse layout is kept through the session catalog, with database
    ``db`` located in the warehouse folder.
    """
    from rivulet.sinks.catalog import CatalogSpec

    run = Run(spark, "catalog_table_target")
    spec = CatalogSpec("lake", catalog_type, warehouse or run.path("warehouse"), uri).validate()
    if spec.try_register(spark):
        table = "lake.db.ticks"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({RATE_ROW_SCHEMA})")
    else:
        database = f"db_{run.tag}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{spec.warehouse}/db'")
        table = f"{database}.ticks"
        spark.sql(f"CREATE TABLE {table} ({RATE_ROW_SCHEMA}) USING parquet "
                  f"LOCATION '{spec.warehouse}/db/ticks'")
    drain(copy_stream(rate_rows(spark, folder), TableTarget(table), run.path("checkpoint"),
                      trigger=Trigger.drain()))
    return fresh_table(spark, table)


# Lossless copies return their table unchanged.
EVENTS_SQL = "SELECT * FROM events"
RATE_TICKS_SQL = "SELECT * FROM rate_ticks"
RATE_PREFIX_SQL = "SELECT * FROM rate_ticks WHERE value < 200"

# Document texts as stored in a text folder (each followed by a newline) and
# cut into lines at \r\n, a lone \r, or \n; the stored newline adds no line.
DOCUMENT_LINES_SQL = (
    "SELECT unnest(list_slice(regexp_split_to_array(text || chr(10), '\\r\\n|\\r|\\n'), 1, -2)) "
    "AS value FROM documents"
)

# Streams a text folder accepts: exactly one string column.
TEXT_SINK_SCHEMA_CHECK_SQL = """
SELECT * FROM (VALUES ('file_lines.value', true), ('corpus_lines.line', true),
                      ('documents.text', true), ('documents.doc_id', false),
                      ('rate_ticks', false), ('events', false), ('topic_records', false))
    AS t(candidate, accepted)
"""

# Rate rows as the JSON the broker sink sends: UTC millisecond text with Z.
RATE_JSON_SQL = """
SELECT '{"timestamp":"' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g')
       || 'Z","value":' || CAST(value AS VARCHAR) || '}' AS value
FROM rate_ticks
"""
