import collections
import datetime
import random

import pytest

from rivulet.operators.audit import partition_offsets
from rivulet.operators.retries import producer_retries, with_previous
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA

T = datetime.datetime(2025, 6, 2, tzinfo=datetime.timezone.utc)


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows, offsets = [], collections.defaultdict(int)
    for _ in range(n):
        part = rnd.choice([0, 0, 0, 1])  # partition 0 is hot
        offsets[part] += rnd.choice([1, 1, 2, 5])  # offsets with gaps
        key = rnd.choice([b"hot", b"k1", None])
        value = rnd.choice([b"a", b"b", None])
        ts = T + datetime.timedelta(seconds=rnd.choice([0, 1]))
        rows.append((key, value, "t", part, offsets[part], ts, 0))
        if rnd.random() < 0.3:  # a retry: same key, value, time at the next offset
            offsets[part] += 1
            rows.append((key, value, "t", part, offsets[part], ts, 0))
        if rnd.random() < 0.1:  # a replay: an exact copy of a row
            rows.append(rows[-1])
    return rows


def _brute_retries(rows):
    unique = sorted(set(rows), key=lambda r: (r[2], r[3], r[4]))
    out = collections.Counter()
    for prev, cur in zip(unique, unique[1:]):
        if (prev[2], prev[3]) == (cur[2], cur[3]) and prev[0] == cur[0] and prev[1] == cur[1] and prev[5] == cur[5]:
            out[(cur[2], None if cur[0] is None else cur[0].decode())] += 1
    return out


@pytest.mark.parametrize("range_size", [1, 2, 7, 4096])
def test_retries_match_brute_force_across_range_sizes(spark, range_size):
    rows = _rows()
    df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    got = {(r.topic, r.key_text): r.retries for r in producer_retries(df, range_size).collect()}
    assert got == dict(_brute_retries(rows))


def test_previous_record_crosses_empty_ranges(spark):
    rows = [(b"k", b"v", "t", 0, o, T, 0) for o in (1, 50, 51, 400)]
    df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    got = sorted((r.offset, r.prev_offset) for r in with_previous(df, range_size=10).collect())
    assert got == [(1, None), (50, 1), (51, 50), (400, 51)]


def test_partition_offsets(spark):
    rows = [(None, b"v", "t", 0, o, T, 0) for o in (3, 4, 4, 7)] + [(None, b"v", "u", 2, 10, T, 0)]
    df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    got = sorted(tuple(r) for r in partition_offsets(df).collect())
    assert got == [("t", 0, 4, 3, 3, 7, 2, 1), ("u", 2, 1, 1, 10, 10, 0, 0)]


def _brute_lateness(rows, late_after_ms):
    unique = sorted(set(rows), key=lambda r: (r[2], r[3], r[4]))
    out = {}
    prior = {}
    for key, value, topic, part, offset, ts, _ in unique:
        records, late, worst = out.get(topic, (0, 0, 0))
        before = prior.get((topic, part))
        behind = int((before - ts).total_seconds() * 1000) if before is not None and before > ts else None
        out[topic] = (records + 1, late + (1 if behind is not None and behind > late_after_ms else 0),
                      max(worst, behind or 0))
        prior[(topic, part)] = ts if before is None else max(before, ts)
    return {t: v for t, v in out.items()}


@pytest.mark.parametrize("range_size", [1, 3, 4096])
def test_lateness_matches_brute_force(spark, range_size):
    from rivulet.operators.lateness import lateness_by_topic

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        part = rnd.choice([0, 0, 0, 1])
        ts = T + datetime.timedelta(milliseconds=1000 * i - rnd.choice([0, 0, 0, 90_000, 3_000_000]))
        rows.append((None, b"v", rnd.choice(["a", "b"]), part, i, ts, 0))
    rows.append(rows[10])  # a replay: counted once
    df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    got = {r.topic: (r.records, r.late_records, r.max_lateness_ms)
           for r in lateness_by_topic(df, 60_000, range_size).collect()}
    assert got == _brute_lateness(rows, 60_000)
