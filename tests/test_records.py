import datetime
import os

from rivulet.jobs.records import archive, read_records
from rivulet.operators.dedup import drop_replays
from rivulet.sinks import FileTarget
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA, KafkaSource
from rivulet.sources.records import record_stream
from rivulet.streaming import Trigger, copy_stream, drain

TS = datetime.datetime(2025, 6, 2, tzinfo=datetime.timezone.utc)


def _records(spark, rows):
    return spark.createDataFrame(
        [(k, v, t, p, o, TS, 0) for (k, v, t, p, o) in rows], KAFKA_RECORD_SCHEMA
    )


def _copy(spark, stream, work, name):
    out, chk = os.path.join(work, name), os.path.join(work, name + "-chk")
    drain(copy_stream(stream, FileTarget(out, "parquet"), chk, trigger=Trigger.drain()))
    return sorted((r.topic, r.partition, r.offset) for r in read_records(spark, out).collect())


def test_subscribe_exact_names(spark, work):
    folder = os.path.join(work, "log")
    _records(spark, [(None, b"x", "a", 0, 1), (None, b"y", "b", 0, 1), (None, b"z", "A", 0, 1),
                     (None, b"w", " a", 0, 2)]).write.parquet(folder)
    got = _copy(spark, record_stream(spark, folder, subscribe="a,b"), work, "o")
    assert got == [("a", 0, 1), ("b", 0, 1)]


def test_starting_offsets_resolve_once_per_checkpoint(spark, work):
    folder = os.path.join(work, "log")
    _records(spark, [(None, b"v", "t", 0, o) for o in range(3)] +
             [(None, b"v", "t", 1, o) for o in range(3)] +
             [(None, b"v", "t", 2, o) for o in range(3)]).write.parquet(folder)
    spec = {"t": {"0": -2, "1": -1, "2": 2}}
    store = os.path.join(work, "starts")
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")

    def run():
        stream = record_stream(spark, folder, "t", spec, offsets_store=store)
        drain(copy_stream(stream, FileTarget(out, "parquet"), chk, trigger=Trigger.drain()))
        return sorted((r.partition, r.offset) for r in read_records(spark, out).collect())

    assert run() == [(0, 0), (0, 1), (0, 2), (2, 2)]
    # New records after the start: partition 1 now delivers from its old end.
    _records(spark, [(None, b"v", "t", 1, 3), (None, b"v", "t", 0, 3)]).write.mode("append").parquet(folder)
    assert run() == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 3), (2, 2)]


def test_replays_dropped_across_restart_but_retries_kept(spark, work):
    folder = os.path.join(work, "log")
    rows = [(b"k", b"v", "t", 0, 1), (b"k", b"v", "t", 0, 1), (b"k", b"v", "t", 0, 2), (None, None, "t", 1, 1)]
    _records(spark, rows).write.parquet(folder)
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")

    def run():
        drain(copy_stream(drop_replays(record_stream(spark, folder)), FileTarget(out, "parquet"), chk,
                          trigger=Trigger.drain()))
        return sorted((r.partition, r.offset) for r in read_records(spark, out).collect())

    assert run() == [(0, 1), (0, 2), (1, 1)]
    _records(spark, [(b"k", b"v", "t", 0, 1), (b"k", b"v", "t", 0, 3)]).write.mode("append").parquet(folder)
    assert run() == [(0, 1), (0, 2), (0, 3), (1, 1)]


def test_kafka_source_settings_apply_client_properties_last():
    # Made-up credentials for the test.
    source = KafkaSource("b1:9092", "feed.lines", "earliest",
                         client_options={"kafka-option-bootstrap.servers": "b2:9092",
                                         "kafka-option-sasl.jaas.config": "secret-value"})
    settings = source.settings()
    assert settings["kafka.bootstrap.servers"] == "b2:9092"
    assert settings["failOnDataLoss"] == "true"
    assert settings["kafka.sasl.jaas.config"] == "secret-value"
    assert "secret-value" not in repr(source)


def test_replay_removal_on_rocksdb_state(spark, work):
    folder = os.path.join(work, "log")
    _records(spark, [(b"k", b"v", "t", 0, 1), (b"k", b"v", "t", 0, 1), (b"k", b"v", "t", 0, 2)]).write.parquet(folder)
    out = os.path.join(work, "out")
    drain(copy_stream(drop_replays(record_stream(spark, folder)), FileTarget(out, "parquet"),
                      os.path.join(work, "chk"), trigger=Trigger.drain(), state_store="rocksdb"))
    assert sorted(r.offset for r in read_records(spark, out).collect()) == [1, 2]


def test_kafka_source_intake_cap_and_headers():
    source = KafkaSource("b:9092", "t", "latest", max_offsets_per_trigger=500, include_headers=True)
    settings = source.settings()
    assert settings["maxOffsetsPerTrigger"] == "500"
    assert settings["includeHeaders"] == "true"
    assert "maxOffsetsPerTrigger" not in KafkaSource("b:9092", "t", "latest").settings()


def test_starting_offsets_match_a_plain_filter(spark, work):
    import random

    rnd = random.Random(11)
    rows = [(None, b"v", rnd.choice(["t", "u"]), rnd.randrange(3), rnd.randrange(50)) for _ in range(200)]
    folder = os.path.join(work, "log")
    _records(spark, rows).write.parquet(folder)
    ends = {}
    for _, _, topic, part, off in rows:
        ends[(topic, part)] = max(ends.get((topic, part), -1), off + 1)
    for trial in range(4):
        spec = {"t": {str(p): rnd.choice([-2, -1, rnd.randrange(50)]) for p in range(3)}}
        out, chk = os.path.join(work, f"out{trial}"), os.path.join(work, f"chk{trial}")
        stream = record_stream(spark, folder, "t", spec, offsets_store=os.path.join(work, f"starts{trial}"))
        drain(copy_stream(stream, FileTarget(out, "parquet"), chk, trigger=Trigger.drain()))
        got = sorted((r.partition, r.offset) for r in read_records(spark, out).collect())

        def first(part):
            start = spec["t"][str(part)]
            return 0 if start == -2 else ends.get(("t", part), 0) if start == -1 else start

        want = sorted((p, o) for _, _, topic, p, o in rows if topic == "t" and o >= first(p))
        assert got == want, spec
