"""Files read in byte ranges give the lines that whole files give."""

import io
import os
import re

import numpy as np
import pytest

from rivulet.sources import files as source


def whole_lines(data: bytes) -> list[bytes]:
    lines = re.split(rb"\r\n|\r|\n", data)
    return lines if lines[-1] else lines[:-1]


@pytest.mark.parametrize("seed", range(30))
def test_ranges_cut_no_line(seed):
    random = np.random.default_rng(seed)
    data = b"".join(random.choice([b"a", b"bc", b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf"], int(random.integers(0, 60))))
    for size in (1, 2, 3, 7, 100):
        got = [line for at in range(0, len(data), size) for line in source.range_lines(io.BytesIO(data), at, at + size, len(data))]
        assert got == whole_lines(data)


def test_a_break_may_cross_the_blocks_of_a_search():
    data = b"x" * (1 << 16) + b"\r\n" + b"y\n"
    assert source.range_lines(io.BytesIO(data), 1, len(data), len(data)) == [b"y"]


def test_a_range_is_handed_on_in_small_groups():
    lines = [b"line %d" % i for i in range(3000)]
    data = b"\r\n".join(lines)
    groups = list(source.line_groups(io.BytesIO(data), 0, len(data), len(data), 500))
    assert [line for group in groups for line in group] == lines
    assert max(sum(map(len, group)) for group in groups) <= 510


def test_a_large_file_is_read_by_several_tasks(spark, work, monkeypatch):
    """Lines keep their text, a byte-order mark included, and their order."""
    folder = os.path.join(work, "dt=2025-06-02")
    os.makedirs(folder)
    lines = ["﻿first", *(f"line {i} é\tx " + "y" * (i % 50) for i in range(3000)), "", "last"]
    for name, text in (("large.txt", "\r\n".join(lines)), ("small.txt", "﻿one\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    files = spark.read.format("binaryFile").load(work)
    got = source.placed_lines(files, 5000).selectExpr("*", "spark_partition_id() AS task").collect()
    large = sorted((r for r in got if r.path.endswith("large.txt")), key=lambda r: (r.block, r.pos))
    assert [r.value for r in large] == lines and len({r.task for r in large}) > 1
    assert [(r.value, r.block, r.pos, r.dt.isoformat()) for r in got if r.path.endswith("small.txt")] == [("﻿one", 0, 0, "2025-06-02")]


def test_streams_split_large_files_too(spark, work, monkeypatch):
    monkeypatch.setattr(source.placed_lines, "__defaults__", (40,))
    folder = os.path.join(work, "in", "dt=05")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as out:
        out.write("﻿value\n" + "".join(f"row {i}\n" for i in range(50)))
    for header in (False, True):
        stream = source.exact_lines_stream(spark, os.path.join(work, "in"), header=header)
        out = os.path.join(work, f"out-{header}")
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "-c").trigger(
            availableNow=True).start().awaitTermination()
        want = ["﻿value"] * (not header) + [f"row {i}" for i in range(50)]
        assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted((v, "05") for v in want)
