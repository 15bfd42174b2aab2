"""Planned intake of broker records; all records are made up."""

import collections
import datetime

import numpy as np
import pytest

from rivulet.jobs.records import kafka_bounded_intake, read_records
from rivulet.sources.backlog import intake_plan, plan_intake
from rivulet.sources.kafka import KAFKA_RECORD_SCHEMA
from rivulet.streaming.runs import drain

NOON = datetime.datetime(2025, 6, 2, 12, tzinfo=datetime.timezone.utc)


def land(spark, path, offsets, mode="append"):
    """Write one record for each (topic, partition, offset)."""
    rows = [(None, str(o).encode(), t, p, o, NOON, 0) for t, p, o in offsets]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).repartition(3).write.mode(mode).parquet(path)


def delivered(spark, log):
    rows = spark.read.schema(KAFKA_RECORD_SCHEMA + ", batch int").parquet(log.path).collect()
    return collections.Counter((r.topic, r.partition, r.offset) for r in rows), rows


def check_batches(rows, most, last):
    """Sizes, order within partitions and nothing left out."""
    sizes, ranges = collections.Counter(), collections.defaultdict(list)
    for batch, partition, offsets in rows:
        sizes[batch] += len(offsets)
        ranges[partition].append((batch, min(offsets), max(offsets)))
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(n <= most and (batch == last or n > most / 2) for batch, n in sizes.items())
    for found in ranges.values():
        found.sort()
        assert all(a[2] < b[1] for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("most", [1, 3, 7, 8, 40, 1000])
def test_plans_fill_batches(spark, work, most):
    random = np.random.default_rng(most)
    offsets = [(t, p, int(o)) for t, p, n in (("a", 0, 90), ("a", 1, 3), ("b", 0, 30)) for o in random.choice(400, n, False)]
    land(spark, work + "/r", offsets + offsets[:20])
    plan = plan_intake(read_records(spark, work + "/r"), intake_plan(spark, work + "/c"), most).collect()
    inside = lambda r: {o for t, p, o in offsets if (t, p) == (r.topic, r.partition) and r.first_offset <= o <= r.last_offset}
    assert all(r.records == len(inside(r)) for r in plan) and sum(r.records for r in plan) == len(offsets)
    check_batches([(r.batch, (r.topic, r.partition), inside(r)) for r in plan], most, max(r.batch for r in plan))


def test_intake_report_covers_all_records(spark, small):
    offsets = {tuple(r) for r in read_records(spark, f"{small}/topic_records.parquet").select("topic", "partition", "offset").collect()}
    rows = kafka_bounded_intake(spark, small).collect()
    inside = lambda r: {o for t, p, o in offsets if (t, p) == (r.topic, r.partition) and r.first_offset <= o <= r.last_offset}
    assert all(len(inside(r)) == r.records for r in rows) and sum(r.records for r in rows) == len(offsets)
    check_batches([(r.batch, (r.topic, r.partition), inside(r)) for r in rows], -(-len(offsets) // 10), max(r.batch for r in rows))
