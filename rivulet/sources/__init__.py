"""Stream sources: files, Kafka, rate, and archived broker records."""

from rivulet.sources.files import (
    dated_file_stream,
    exact_lines_stream,
    file_stream,
    read_exact_lines,
    table_stream,
)
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA, KafkaSource
from rivulet.sources.rate import RATE_SCHEMA, rate_batches, rate_stream
from rivulet.sources.records import record_stream, resolve_starting_offsets

__all__ = [
    "KAFKA_RECORD_SCHEMA",
    "KafkaSource",
    "RATE_SCHEMA",
    "dated_file_stream",
    "exact_lines_stream",
    "read_exact_lines",
    "file_stream",
    "rate_batches",
    "rate_stream",
    "record_stream",
    "resolve_starting_offsets",
    "table_stream",
]
