"""Streams of broker records kept in files.

A folder of Kafka-shaped records (key, value, topic, partition, offset,
timestamp, timestampType), such as an archive written by a copy job, is
replayed as a stream with the same subscription semantics as the Kafka
source: a comma-separated list of exact topic names, and starting offsets
given as ``earliest``, ``latest`` or per-partition JSON with -2 for earliest
and -1 for latest.

Starting offsets apply to a new checkpoint only. They are resolved once,
when the stream is first defined for a checkpoint, and the resolved
per-partition positions are stored beside it; a restart reads them back
instead of resolving again, so it resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rivulet.sources.files import file_stream
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA

EARLIEST = -2
LATEST = -1


def subscribed(topics: str) -> list[str]:
    """Exact topic names of a comma-separated subscription."""
    names = [t for t in topics.split(",") if t != ""]
    if not names:
        raise ValueError("subscribe names no topic")
    return names


def _parse_offsets(spec: str | Mapping, topics: list[str]) -> dict[tuple[str, int], int] | str:
    if isinstance(spec, str) and spec.strip().lower() in ("earliest", "latest"):
        return spec.strip().lower()
    raw = json.loads(spec) if isinstance(spec, str) else spec
    out: dict[tuple[str, int], int] = {}
    for topic, parts in raw.items():
        for part, offset in parts.items():
            out[(topic, int(part))] = int(offset)
    return out


def resolve_starting_offsets(
    spark: SparkSession,
    records: DataFrame,
    topics: list[str],
    spec: str | Mapping,
) -> dict[tuple[str, int], int]:
    """First offset to deliver for each listed (topic, partition).

    ``latest`` positions are one past the largest offset present now; they
    are found with one grouped aggregate over the records, whose result has
    one row per partition. Partitions not listed start at the earliest
    offset.
    """
    parsed = _parse_offsets(spec, topics)
    if parsed == "earliest":
        return {}
    needs_latest = parsed == "latest" or any(v == LATEST for v in parsed.values())
    ends: dict[tuple[str, int], int] = {}
    if needs_latest:
        scope = records.where(F.col("topic").isin(topics)) if topics else records
        rows = (
            scope.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end"))
            .collect()
        )
        ends = {(r["topic"], r["partition"]): r["end"] for r in rows}
    if parsed == "latest":
        return ends
    resolved = {}
    for key, offset in parsed.items():
        if offset == EARLIEST:
            continue
        resolved[key] = ends.get(key, 0) if offset == LATEST else offset
    return resolved


def _stored_offsets(spark: SparkSession, path: str) -> dict[tuple[str, int], int] | None:
    """Offsets resolved for this checkpoint before, or None on a new one."""
    try:
        rows = spark.read.schema("topic string, partition int, offset bigint").json(path).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    # A folder without rows was left by a run that ended while storing them.
    return {(r["topic"], r["partition"]): r["offset"] for r in rows if r["topic"] is not None} if rows else None


def _offset_condition(starts: dict[tuple[str, int], int]) -> Column:
    if not starts:
        return F.lit(True)
    pairs = []
    for (topic, part), offset in sorted(starts.items()):
        pairs += [F.lit(f"{topic}\u0000{part}"), F.lit(offset)]
    first = F.create_map(*pairs)[F.concat_ws("\u0000", "topic", F.col("partition").cast("string"))]
    return F.col("offset") >= F.coalesce(first, F.lit(0))


def record_stream(
    spark: SparkSession,
    path: str,
    subscribe: str | None = None,
    starting_offsets: str | Mapping = "earliest",
    offsets_store: str | None = None,
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream broker records from the Parquet files under ``path``.

    ``subscribe`` keeps records whose topic equals one of the listed names,
    compared exactly. ``offsets_store`` is where resolved starting offsets
    are kept for the stream's checkpoint; it is required unless starting
    from the earliest offsets.
    """
    stream = file_stream(
        spark,
        path,
        KAFKA_RECORD_SCHEMA,
        fmt="parquet",
        max_files_per_trigger=max_files_per_trigger,
        options=options,
    )
    topics = subscribed(subscribe) if subscribe is not None else None
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topics))
    if isinstance(starting_offsets, str) and starting_offsets.strip().lower() == "earliest":
        return stream
    if offsets_store is None:
        raise ValueError("starting offsets other than earliest need an offsets_store")
    starts = _stored_offsets(spark, offsets_store)
    if starts is None:
        batch = spark.read.schema(KAFKA_RECORD_SCHEMA).options(**(options or {})).parquet(path)
        starts = resolve_starting_offsets(spark, batch, topics or [], starting_offsets)
        rows = [(None, -1, None), *((t, p, o) for (t, p), o in sorted(starts.items()))]
        (
            spark.createDataFrame(rows, "topic string, partition int, offset bigint")
            .coalesce(1)
            .write.mode("append")
            .json(offsets_store)
        )
    return stream.where(_offset_condition(starts))
