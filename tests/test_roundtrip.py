"""Copies through every file format give back exactly the rows written."""

import collections
import datetime
import math
import os

import pytest

from rivulet.jobs.common import Run
from rivulet.jobs.copies import CSV_LOSSLESS, CSV_READ_EXTRA, EVENTS_SCHEMA, JSON_LOSSLESS, copy_to_folder
from rivulet.sources.files import file_stream

TS = datetime.datetime(2025, 6, 2, 0, 0, 7, 179575)

ROWS = [
    (1, TS, 10, "click", 1.5, '{"k": 69}'),
    (2, TS.replace(microsecond=1), None, "", float("nan"), None),
    (3, None, 12, None, float("inf"), 'a,b "quoted" \\ back\\"slash'),
    (4, TS.replace(microsecond=999999), 13, "multi\nline", float("-inf"), "line1\r\nline2"),
    (5, TS, 14, "tab\there", 1e-300, ""),
    (5, TS, 14, "tab\there", 1e-300, ""),
    (6, TS, -1, "ünïcødé 状口", 0.1 + 0.2, "　lead and trail "),
]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_events_round_trip(spark, work, fmt):
    src = os.path.join(work, "src")
    spark.createDataFrame(ROWS, EVENTS_SCHEMA).coalesce(1).write.parquet(src)
    stream = file_stream(spark, src, EVENTS_SCHEMA, "parquet")
    write_opts, read_opts = {
        "json": (JSON_LOSSLESS, JSON_LOSSLESS),
        "csv": (CSV_LOSSLESS, {**CSV_LOSSLESS, **CSV_READ_EXTRA}),
    }.get(fmt, ({}, {}))
    out = copy_to_folder(spark, stream, fmt, Run(spark, f"roundtrip-{fmt}"), write_opts)
    back = spark.read.format(fmt).schema(EVENTS_SCHEMA).options(**read_opts).load(out).collect()
    assert collections.Counter(_key(tuple(r)) for r in back) == collections.Counter(_key(r) for r in ROWS)


def test_text_round_trip_cuts_at_every_line_break(spark, work):
    import re

    from rivulet.sources.files import read_exact_lines

    texts = ["a\r\nb\rc\n", "﻿first line", "", "  spaced  \t", "x\n\ny", "end\r"]
    src = os.path.join(work, "texts")
    spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).write.parquet(src)
    stream = file_stream(spark, src, "text string", "parquet")
    out = copy_to_folder(spark, stream, "text", Run(spark, "roundtrip-text"))
    back = collections.Counter(r.value for r in read_exact_lines(spark, out, dated=False).collect())
    # Each text is stored followed by a newline and read back cut at line
    # breaks; the stored newline ends the last line and adds none. A text
    # ending in a lone \r is stored as "...\r\n", one break.
    want = collections.Counter(
        piece for t in texts for piece in re.split(r"\r\n|\r|\n", t + "\n")[:-1]
    )
    assert back == want
    assert back["end"] == 1 and back[""] == 3
