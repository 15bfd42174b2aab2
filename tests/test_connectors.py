"""End-to-end checks through the real Kafka and Iceberg connectors.

They run only where the connector is on the classpath (and, for Kafka, a
broker is named in RIVULET_KAFKA_SERVERS); elsewhere they are skipped and
the broker and catalog paths are verified for settings and encoding only.
"""

import os
import uuid

import pytest

from rivulet.sinks import CatalogSpec, KafkaTarget, TableTarget
from rivulet.sources.kafka import KafkaSource
from rivulet.streaming import Trigger, copy_stream, drain


def _has_format(spark, fmt, **options):
    try:
        spark.read.format(fmt).options(**options).load()
    except Exception as err:
        if "DATA_SOURCE_NOT_FOUND" in str(err) or "Failed to find data source" in str(err):
            return False
    return True


def test_kafka_round_trip(spark, work):
    servers = os.environ.get("RIVULET_KAFKA_SERVERS")
    if not servers or not _has_format(spark, "kafka", **{"kafka.bootstrap.servers": "x:1", "subscribe": "x"}):
        pytest.skip("no Kafka connector or broker")
    topic = f"rivulet-{uuid.uuid4().hex[:8]}"
    src = os.path.join(work, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("a b\n")
    lines = spark.readStream.format("text").schema("value string").load(src)
    drain(copy_stream(lines, KafkaTarget(servers, topic), os.path.join(work, "c1"), trigger=Trigger.drain()))
    back = KafkaSource(servers, topic, "earliest").load(spark)
    out = os.path.join(work, "out")
    from rivulet.sinks import FileTarget

    drain(copy_stream(back, FileTarget(out, "parquet"), os.path.join(work, "c2"), trigger=Trigger.drain()))
    values = [bytes(r.value).decode() for r in spark.read.parquet(out).collect()]
    assert values == ['{"value":"a b"}']


def test_iceberg_catalog_table(spark, work):
    spec = CatalogSpec("rivulet_lake", "hadoop", warehouse=os.path.join(work, "warehouse"))
    if not spec.try_register(spark):
        pytest.skip("no Iceberg runtime")
    spark.sql("CREATE TABLE rivulet_lake.db.ticks (timestamp timestamp, value bigint)")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    query = copy_stream(ticks, TableTarget("rivulet_lake.db.ticks"), os.path.join(work, "c"),
                        trigger=Trigger.every(1))
    try:
        import time

        deadline = time.time() + 60
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
            time.sleep(0.5)
    finally:
        query.stop()
    assert spark.table("rivulet_lake.db.ticks").count() > 0
