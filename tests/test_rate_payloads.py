import datetime

import pytest

from rivulet.jobs.records import parse_rate_payloads
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA

T = datetime.datetime(2025, 6, 2, tzinfo=datetime.timezone.utc)

# Payloads made up for the test, with whether each is a valid rate row.
CASES = [
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "value": 12}', True),
    (b'{"value": 7, "timestamp": "2025-06-02T00:00:01Z"}', True),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "value": 12, "extra": [1]}', True),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "va', False),
    (b'', False),
    (b'[1, 2]', False),
    (b'"text"', False),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "value": "12"}', False),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "value": 1.5}', False),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z", "value": null}', False),
    (b'{"timestamp": "2025-06-02T00:00:01.230Z"}', False),
    (b'{"timestamp": "yesterday", "value": 3}', False),
    (b'{"timestamp": 1717286401, "value": 3}', False),
    (b'\xff{"timestamp": "2025-06-02T00:00:01.230Z", "value": 1}', False),
    (None, False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(None, value, "rate.json", 0, i, T, 0) for i, (value, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    return {r.offset: r for r in parse_rate_payloads(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_validity(parsed, i):
    assert parsed[i].valid is CASES[i][1], CASES[i][0]


def test_parsed_values(parsed):
    first = parsed[0]
    assert first.tick_value == 12
    assert first.tick_time == datetime.datetime(2025, 6, 2, 0, 0, 1, 230000)
    assert parsed[1].tick_time == datetime.datetime(2025, 6, 2, 0, 0, 1)


def test_quarantine_holds_every_unparsed_record(spark, small):
    from rivulet.jobs.common import Run
    from rivulet.jobs.records import RATE_PAYLOAD_SCHEMA, read_quarantine, records, split_rate_payloads

    parsed, quarantine = split_rate_payloads(spark, records(spark, small, "rate.json"), Run(spark, "q"))
    good = spark.read.schema(RATE_PAYLOAD_SCHEMA).parquet(parsed).count()
    bad = read_quarantine(spark, quarantine)
    total = spark.read.parquet(f"{small}/topic_records.parquet").where("topic = 'rate.json'").count()
    assert good + bad.count() == total
    for row in bad.collect():
        assert not _python_valid(row.value), row.value


def _python_valid(raw):
    import json

    if raw is None:
        return False
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
        stamp = datetime.datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00"))
    except (ValueError, KeyError, TypeError, AttributeError):
        return False
    value = obj.get("value")
    return isinstance(obj, dict) and stamp.tzinfo is not None and isinstance(value, int) and not isinstance(value, bool)
