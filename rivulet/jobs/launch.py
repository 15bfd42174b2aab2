"""Launch-request jobs over the ``launch_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.launch import connector_settings, launch_options, validate_requests


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/launch_requests.parquet")


def launch_options_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Named options of each request, the last repeat winning."""
    return launch_options(_requests(spark, folder))


def job_config_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Help, accepted or refused for each request, before any stream starts."""
    return validate_requests(_requests(spark, folder))


def kafka_connector_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Broker client settings handed to each Kafka source or sink."""
    return connector_settings(_requests(spark, folder))


# Options of each request: text after -- cut at the first '=', latest wins.
LAUNCH_OPTIONS_SQL = """
WITH a AS (SELECT request_id, unnest(args) AS arg, generate_subscripts(args, 1) AS pos
           FROM launch_requests),
o AS (SELECT request_id, pos, substr(arg, 3) AS body FROM a WHERE starts_with(arg, '--'))
SELECT request_id,
       CASE WHEN strpos(body, '=') > 0 THEN substr(body, 1, strpos(body, '=') - 1) ELSE body END AS name,
       arg_max(CASE WHEN strpos(body, '=') > 0 THEN substr(body, strpos(body, '=') + 1) ELSE '' END, pos) AS value
FROM o GROUP BY 1, 2
"""


# Kafka client settings per request side: named settings, the source's
# failOnDataLoss default, and kafka-option-X as kafka.X applied last.
CONNECTOR_SETTINGS_SQL = """
WITH o AS (""" + LAUNCH_OPTIONS_SQL + """),
sides AS (
  SELECT request_id, CASE name WHEN 'source-format' THEN 'source' ELSE 'sink' END AS role
  FROM o WHERE name IN ('source-format', 'sink-format') AND lower(value) = 'kafka'),
named(role, name, property) AS (VALUES
  ('source', 'source-option-bootstrap-servers', 'kafka.bootstrap.servers'),
  ('source', 'source-option-subscribe', 'subscribe'),
  ('source', 'source-option-starting-offsets', 'startingOffsets'),
  ('source', 'source-option-fail-on-data-loss', 'failOnDataLoss'),
  ('sink', 'sink-option-bootstrap-servers', 'kafka.bootstrap.servers'),
  ('sink', 'sink-option-topic', 'topic')),
props AS (
  SELECT o.request_id, n.role, n.property, o.value, 0 AS rank FROM o JOIN named n USING (name)
  UNION ALL
  SELECT request_id, split_part(name, '-', 1) AS role,
         'kafka.' || substr(name, strpos(name, '-option-kafka-option-') + length('-option-kafka-option-')),
         value, 1
  FROM o WHERE starts_with(name, 'source-option-kafka-option-') OR starts_with(name, 'sink-option-kafka-option-')
  UNION ALL
  SELECT request_id, role, 'failOnDataLoss', 'true', -1 FROM sides WHERE role = 'source')
SELECT p.request_id, p.role, p.property, arg_max(p.value, p.rank) AS value
FROM props p JOIN sides s ON p.request_id = s.request_id AND p.role = s.role
GROUP BY 1, 2, 3
"""
