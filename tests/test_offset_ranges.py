"""Replay removal that remembers ranges of offsets; all records are made up."""

import os

import numpy as np
import pytest

from rivulet.operators.dedup import STRETCH, drop_replays_for_good, with_offsets
from rivulet.sinks import FileTarget
from rivulet.sources.files import file_stream
from rivulet.streaming import Trigger, copy_stream, drain

SCHEMA = "topic string, partition int, offset bigint, value binary, timestamp timestamp"


@pytest.mark.parametrize("seed", range(20))
def test_ranges_hold_the_offsets_that_were_added(seed):
    random = np.random.default_rng(seed)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(6):
        new = sorted(set(random.integers(0, 50, 9).tolist()) - seen)
        seen |= set(new)
        if new:
            starts, ends = with_offsets(starts, ends, random.permutation(np.array(new)))
        assert {o for a, b in zip(starts.tolist(), ends.tolist()) for o in range(a, b + 1)} == seen
        assert (starts[1:] > ends[:-1] + 1).all()


def test_replays_go_across_batches_and_restarts_with_small_state(spark, work):
    folder, checkpoint = os.path.join(work, "in"), os.path.join(work, "checkpoint")

    def run(offsets):
        rows = [("a", p, o, str(o).encode(), None) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = drop_replays_for_good(file_stream(spark, folder, SCHEMA, "parquet", max_files_per_trigger=1))
        drain(copy_stream(stream, FileTarget(os.path.join(work, "out"), "parquet"), checkpoint, trigger=Trigger.drain()))

    first = [*range(500, 3000), 7, 7, STRETCH, STRETCH + 1]
    run(first)
    run([*range(0, 1000), *range(2990, 3005), STRETCH + 1])
    want = sorted({*first, *range(1000), *range(2990, 3005)})
    got = spark.read.parquet(os.path.join(work, "out")).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(p, o) for p in (0, 1) for o in want]
    assert all(bytes(r.value) == str(r.offset).encode() for r in got)
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == 4  # two partitions with two stretches each, however many records
