"""Randomised checks of the line splitter and the option parser against
plain Python versions."""

import datetime
import random
import re

from pyspark.sql import functions as F

from rivulet.plans.launch import launch_options
from rivulet.sources.files import split_lines


def _python_lines(raw: bytes):
    pieces = re.split(r"\r\n|\r|\n", raw.decode("utf-8", "replace"))
    return pieces[:-1] if pieces[-1] == "" else pieces


def test_split_lines_matches_python(spark):
    rnd = random.Random(5)
    # Made-up file contents mixing line breaks, a BOM and ill-formed bytes.
    parts = [b"a", b" ", b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\xff", b"\xe2\x82", "状".encode(), b"\t"]
    blobs = [b"".join(rnd.choice(parts) for _ in range(rnd.randrange(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, content binary")
    got = {r.i: r.lines for r in df.select("i", split_lines(F.col("content")).alias("lines")).collect()}
    for i, blob in enumerate(blobs):
        assert got[i] == _python_lines(blob), blob


def test_launch_options_match_python(spark):
    rnd = random.Random(9)
    tokens = ["--", "-", "=", "a", "b", "source-option-", "x=y", "", "help", "--=", "é"]
    requests = []
    for rid in range(200):
        args = ["".join(rnd.choice(tokens) for _ in range(rnd.randrange(1, 5))) for _ in range(rnd.randrange(0, 6))]
        requests.append((rid, datetime.datetime(2025, 6, 2), "simple_query", args))
    df = spark.createDataFrame(requests, "request_id bigint, submitted_at timestamp, job string, args array<string>")
    got = {(r.request_id, r.name): r.value for r in launch_options(df).collect()}
    want = {}
    for rid, _, _, args in requests:
        for arg in args:
            if arg.startswith("--"):
                name, sep, value = arg[2:].partition("=")
                want[(rid, name)] = value if sep else ""
    assert got == want
