"""Reproducible text feeds built as Spark jobs.

Ticks (from a rate source or any stream with ``timestamp`` and ``value``)
draw corpus lines with a seeded hash, so a replayed batch yields the same
rows; the lines are then landed as dated text files or published to a
topic.
"""

from rivulet.generators.feeds import (
    file_feed,
    kafka_feed,
    live_file_feed,
    live_kafka_feed,
    sample_lines,
    timed_files,
)

__all__ = ["file_feed", "kafka_feed", "live_file_feed", "live_kafka_feed", "sample_lines", "timed_files"]
