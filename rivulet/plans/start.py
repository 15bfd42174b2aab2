"""Start a copy or word-count stream from launch options.

``start_job`` takes a job name and raw ``--name=value`` arguments, checks
them with the same rules as ``validate_requests`` (so a refused request
never starts a stream), and builds the source, sink, output mode, trigger
and checkpoint from them:

- ``source-format`` file (``source-option-path``, ``-schema`` as Spark
  schema JSON, ``-max-files-per-trigger``, ``-format`` default text),
  kafka (``-bootstrap-servers``, ``-subscribe``, ``-starting-offsets``,
  ``-fail-on-data-loss``, ``-kafka-option-*``) or rate
  (``-rows-per-second``);
- ``sink-format`` file (``sink-option-path``, ``-format`` default text),
  kafka (``-bootstrap-servers``, ``-topic``, ``-kafka-option-*``), iceberg
  (``-table-name``) or console;
- ``output-mode`` (default append), ``trigger-interval-secs`` (default 0),
  ``checkpoint-location`` and, for the word count, ``text-expression``;
- ``iceberg-catalog-name``, ``-type`` (hadoop or hive), ``-warehouse`` or
  ``-uri``, and ``-class`` register a named catalog for the table sink.
"""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.launch import validate_requests
from rivulet.sinks.base import Target
from rivulet.sinks.catalog import ICEBERG_CATALOG_CLASS, CatalogSpec
from rivulet.sinks.console import ConsoleTarget
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import KafkaTarget
from rivulet.sinks.tables import TableTarget
from rivulet.sources.files import file_stream
from rivulet.sources.kafka import KafkaSource
from rivulet.sources.rate import rate_stream
from rivulet.streaming.jobs import copy_stream, count_words
from rivulet.streaming.triggers import Trigger


@dataclasses.dataclass
class Launch:
    """The options of one launch request, by what they are for."""

    job: dict[str, str] = dataclasses.field(default_factory=dict)
    source: dict[str, str] = dataclasses.field(default_factory=dict)
    sink: dict[str, str] = dataclasses.field(default_factory=dict)
    catalog: dict[str, str] = dataclasses.field(default_factory=dict)


def parse_args(args: Sequence[str]) -> Launch:
    """Read ``--name=value`` arguments; the last repeat wins."""
    launch = Launch()
    for arg in args:
        if not arg.startswith("--"):
            continue
        name, _, value = arg[2:].partition("=")
        match name.split("-", 2):
            case ["source" | "sink" as side, "option", own]:
                getattr(launch, side)[own] = value
            case ["iceberg", "catalog", own]:
                launch.catalog[own] = value
            case _:
                launch.job[name] = value
    return launch


def source_from_options(spark: SparkSession, fmt: str, opts: Mapping[str, str]) -> DataFrame:
    fmt = fmt.lower()
    if fmt == "file":
        return file_stream(spark, opts["path"], opts["schema"], opts.get("format", "text"),
                           int(opts["max-files-per-trigger"]))
    if fmt == "kafka":
        return KafkaSource(opts["bootstrap-servers"], opts["subscribe"], opts["starting-offsets"],
                           opts.get("fail-on-data-loss", "true"), opts).load(spark)
    if fmt == "rate":
        return rate_stream(spark, int(opts["rows-per-second"]))
    raise ValueError(f"unknown source format {fmt!r}")


def target_from_options(fmt: str, opts: Mapping[str, str]) -> Target:
    fmt = fmt.lower()
    if fmt == "file":
        return FileTarget(opts["path"], opts.get("format", "text"))
    if fmt == "kafka":
        return KafkaTarget(opts["bootstrap-servers"], opts["topic"], opts)
    if fmt == "iceberg":
        return TableTarget(opts["table-name"])
    if fmt == "console":
        return ConsoleTarget()
    raise ValueError(f"unknown sink format {fmt!r}")


def catalog_from_options(opts: Mapping[str, str]) -> CatalogSpec:
    return CatalogSpec(opts.get("name", ""), opts.get("type", ""), opts.get("warehouse"), opts.get("uri"),
                       opts.get("class", ICEBERG_CATALOG_CLASS))


def check_request(spark: SparkSession, job: str, args: Sequence[str]) -> str:
    """``help`` or ``accepted``; a refused request raises with its reason."""
    request = spark.createDataFrame(
        [(0, datetime.datetime.now(datetime.timezone.utc), job, list(args))],
        "request_id bigint, submitted_at timestamp, job string, args array<string>",
    )
    verdict = validate_requests(request).first()
    if verdict.status == "refused":
        raise ValueError(f"{job} request refused: {verdict.reason}")
    return verdict.status


def start_job(spark: SparkSession, job: str, args: Sequence[str]) -> StreamingQuery | None:
    """Validate and start ``job`` (simple_query or wordcount_query).

    Returns the running query, or None for a help request.
    """
    if check_request(spark, job, args) == "help":
        return None
    launch = parse_args(args)
    options = launch.job
    if launch.catalog and options["sink-format"].lower() == "iceberg":
        catalog_from_options(launch.catalog).register(spark)
    source = source_from_options(spark, options["source-format"], launch.source)
    target = target_from_options(options["sink-format"], launch.sink)
    mode = options.get("output-mode", "append")
    trigger = Trigger.every(options.get("trigger-interval-secs", "0"))
    checkpoint = options["checkpoint-location"]
    if job == "simple_query":
        return copy_stream(source, target, checkpoint, mode, trigger)
    return count_words(source, options["text-expression"], target, checkpoint, mode, trigger)
