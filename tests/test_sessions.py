"""Sessions of activity and delivery latency over rows made up for the tests."""

import datetime

from rivulet.operators import activity_sessions, delivery_latency

UTC = datetime.timezone.utc
START = datetime.datetime(2025, 6, 2, 10, 7, tzinfo=UTC)


def _at(minutes, micros=0):
    return START + datetime.timedelta(minutes=minutes, microseconds=micros)


def test_a_session_ends_after_more_than_the_silence(spark):
    # "a" pauses for exactly half an hour, then for a microsecond more; "b" is one late record.
    rows = [(b"a", _at(0)), (b"a", _at(30)), (b"a", _at(60, 1)), (b"a", _at(60, 1)), (b"", _at(5)), (None, _at(5)),
            (b"b", _at(200)), (b"b", _at(0)), (b"b", _at(29)), (b"b", _at(58))]
    df = spark.createDataFrame(rows, "key binary, timestamp timestamp").repartition(3)
    got = sorted((bytes(r.key), r.started_at.astimezone(UTC), r.ended_at.astimezone(UTC), r.records)
                 for r in activity_sessions(df).collect())
    assert got == [(b"", _at(5), _at(5), 1), (b"a", _at(0), _at(30), 2), (b"a", _at(60, 1), _at(60, 1), 2),
                   (b"b", _at(0), _at(58), 3), (b"b", _at(200), _at(200), 1)]


def test_latency_quantiles_are_reached_by_records(spark):
    hour = datetime.datetime(2025, 6, 2, 10, tzinfo=UTC)
    late = [-1, *range(1000, 100_000, 1000)]  # microseconds; the first arrives before its tick
    rows = [(START, START + datetime.timedelta(microseconds=us)) for us in late]
    df = spark.createDataFrame(rows, "tick_time timestamp, record_time timestamp")
    row = delivery_latency(df).first()
    assert (row.hour.astimezone(UTC), row.records) == (hour, 100)
    assert (row.median_ms, row.p99_ms, row.max_ms) == (49, 98, 99)


def test_no_rows(spark):
    assert activity_sessions(spark.createDataFrame([], "key binary, timestamp timestamp")).count() == 0
    assert delivery_latency(spark.createDataFrame([], "tick_time timestamp, record_time timestamp")).count() == 0
