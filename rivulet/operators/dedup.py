"""Removal of broker records delivered more than once.

A (topic, partition, offset) triple identifies a record, and rows equal
there are equal throughout, so one copy is kept per triple. On a stream the
seen triples are held in the state store and so are remembered across
batches and restarts; producer retries, which carry a new offset, are
different records and stay.

``drop_replays`` holds one small state row per record and needs no Python
worker: the better choice for streams that end. ``drop_replays_for_good``
remembers ranges of offsets instead of single ones, so its state grows with
the gaps between seen offsets and not with the records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets whose ranges are kept in one state row. A partition is spread over
# tasks by these stretches, however many of the records it has.
STRETCH = 1 << 20

RECORD_ID = ("topic", "partition", "offset")


def drop_replays(records: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once."""
    return records.dropDuplicates(list(RECORD_ID))


def with_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add distinct new offsets to sorted ranges, joining ranges that meet."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = np.flatnonzero(starts[1:] > ends[:-1] + 1) + 1
    return starts[np.concatenate([[0], apart])[: len(starts)]], ends[np.concatenate([apart - 1, [len(ends) - 1]])[: len(ends)]]


def _first_seen(_key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [])))
    for rows in chunks:
        offsets = rows["offset"].to_numpy(np.int64)
        known = np.searchsorted(starts, offsets, "right") > np.searchsorted(ends, offsets, "left")
        new = ~known & ~rows["offset"].duplicated().to_numpy()
        if new.any():
            starts, ends = with_offsets(starts, ends, offsets[new])
            yield rows[new].drop(columns="stretch")
    state.update((starts.tolist(), ends.tolist()))


def drop_replays_for_good(records: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once on a stream that never ends."""
    placed = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    return placed.groupBy("topic", "partition", "stretch").applyInPandasWithState(
        _first_seen, records.schema, "starts array<bigint>, ends array<bigint>", "append", "NoTimeout")
