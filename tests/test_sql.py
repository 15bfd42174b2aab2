"""Library jobs compared with the DuckDB SQL that states their result."""

import collections
import datetime
import math
import os

import duckdb
import pytest

from rivulet.jobs import copies, feeds, launch, records, wordcount

TABLES = ("topic_records", "corpus_lines", "rate_ticks", "launch_requests", "events", "documents")

CASES = [
    (wordcount.wordcount_documents_complete, wordcount.DOCUMENT_WORD_COUNTS_SQL),
    (wordcount.wordcount_state_snapshot, wordcount.DOCUMENT_WORD_COUNTS_SQL),
    (wordcount.tokenize, wordcount.DOCUMENT_TOKENS_SQL),
    (wordcount.wordcount_events_expression, wordcount.EVENTS_WORD_COUNTS_SQL),
    (wordcount.text_expression_projection, wordcount.EVENTS_TEXT_SQL),
    (copies.copy_events_parquet, copies.EVENTS_SQL),
    (copies.copy_events_orc, copies.EVENTS_SQL),
    (copies.copy_events_json, copies.EVENTS_SQL),
    (copies.copy_events_csv, copies.EVENTS_SQL),
    (copies.table_sink_append, copies.EVENTS_SQL),
    (copies.copy_documents_text, copies.DOCUMENT_LINES_SQL),
    (copies.text_sink_schema_check, copies.TEXT_SINK_SCHEMA_CHECK_SQL),
    (copies.catalog_table_target, copies.RATE_TICKS_SQL),
    (copies.copy_rate_to_files, copies.RATE_TICKS_SQL),
    (copies.copy_rate_to_table, copies.RATE_TICKS_SQL),
    (copies.copy_update_mode, copies.RATE_TICKS_SQL),
    (copies.copy_rate_to_kafka, copies.RATE_JSON_SQL),
    (copies.rate_prefix, copies.RATE_PREFIX_SQL),
    (records.copy_kafka_to_files, records.RECORDS_SQL),
    (records.copy_kafka_to_table, records.RECORDS_SQL),
    (records.copy_kafka_to_kafka, records.RECORD_JSON_SQL),
    (records.kafka_replay_dedup, records.UNIQUE_RECORDS_SQL),
    (records.kafka_starting_offsets, records.FEED_FROM_OFFSETS_SQL),
    (records.kafka_subscribe_topics, records.SUBSCRIBED_TOPICS_SQL),
    (records.rate_json_payload_parse, records.RATE_PAYLOADS_SQL),
    (records.kafka_archive_then_wordcount, records.FEED_WORD_COUNTS_SQL),
    (records.kafka_partition_offsets, records.PARTITION_OFFSETS_SQL),
    (records.producer_retry_pairs, records.PRODUCER_RETRIES_SQL),
    (records.record_lateness, records.RECORD_LATENESS_SQL),
    (records.device_log_sessions, records.DEVICE_SESSIONS_SQL),
    (records.rate_delivery_latency, records.RATE_LATENCY_SQL),
    (records.topic_current_values, records.CURRENT_VALUES_SQL),
    (launch.launch_options_parse, launch.LAUNCH_OPTIONS_SQL),
    (launch.kafka_connector_settings, launch.CONNECTOR_SETTINGS_SQL),
    (feeds.sample_lines_job, feeds.SAMPLE_LINES_SQL),
    (feeds.file_feed_job, feeds.FILE_FEED_SQL),
    (feeds.kafka_feed_payload, feeds.FEED_PAYLOAD_SQL),
    (feeds.file_feed_wordcount, feeds.SAMPLED_WORD_COUNTS_SQL),
    (feeds.kafka_feed_wordcount, feeds.SAMPLED_WORD_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    """The smallest scale, and a copy of it with nulls and repeated rows."""
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables are not present")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return folder, con


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, duck = tables
    assert _bag(job(spark, folder).collect()) == _bag(duck.sql(sql).fetchall())
