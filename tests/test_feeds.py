import collections
import datetime
import hashlib
import os

from pyspark.sql import functions as F

from rivulet.generators.feeds import file_feed, live_file_feed, number_lines, sample_lines, timed_files
from rivulet.sources.files import read_exact_lines
from rivulet.streaming import drain
from rivulet.streaming.triggers import Trigger


def _corpus(spark):
    lines = ["  alpha beta\t", "gamma", " \t ", "alpha beta", "delta　"]
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"), lines


def test_draws_follow_the_seeded_hash(spark):
    corpus, lines = _corpus(spark)
    base = datetime.datetime(2025, 6, 2, tzinfo=datetime.timezone.utc)
    ticks = spark.createDataFrame([(base + datetime.timedelta(hours=v), v) for v in range(50)],
                                  "timestamp timestamp, value bigint")
    got = {r.seq: r.line for r in sample_lines(ticks, corpus, 42).collect()}
    for v in range(50):
        idx = int(hashlib.md5(f"42:{v}".encode()).hexdigest()[:8], 16) % len(lines)
        assert got[v] == lines[idx].strip()


def test_file_feed_dates_and_file_sizes(spark, work):
    corpus, _ = _corpus(spark)
    base = datetime.datetime(2025, 6, 2, 23, 0, tzinfo=datetime.timezone.utc)
    ticks_dir = os.path.join(work, "ticks")
    spark.createDataFrame([(base + datetime.timedelta(seconds=3 * v), v) for v in range(2500)],
                          "timestamp timestamp, value bigint").coalesce(1).write.parquet(ticks_dir)
    ticks = spark.readStream.schema("timestamp timestamp, value bigint").parquet(ticks_dir)
    out = os.path.join(work, "feed")
    drain(file_feed(sample_lines(ticks, corpus), out, os.path.join(work, "chk"), lines_per_file=400,
                    trigger=Trigger.drain()))
    back = read_exact_lines(spark, out)
    assert back.count() == 2500
    days = collections.Counter(r.dt for r in back.collect())
    assert days == {"2025-06-02": 1200, "2025-06-03": 1300}
    per_file = spark.read.format("binaryFile").load(out).select(
        F.size(F.split(F.col("content").cast("string"), "\n")) - 1
    ).collect()
    assert max(r[0] for r in per_file) <= 400


def test_utc_text_ignores_the_session_zone(spark):
    from rivulet.generators.feeds import utc_text

    df = spark.createDataFrame([(datetime.datetime(2025, 6, 2, 23, 30, 5, 250000, tzinfo=datetime.timezone.utc),)],
                               "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_text(F.col("ts")).alias("d"), utc_text(F.col("ts"), "yyyy/MM/dd/HH").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.h) == ("2025-06-02", "2025/06/02/23")


def test_live_file_feed_lands_files(spark, work):
    import time

    corpus, lines = _corpus(spark)
    out = os.path.join(work, "feed")
    query = live_file_feed(spark, corpus, out, os.path.join(work, "chk"), lines_per_file=20,
                           seconds_per_file=1, dir_pattern="yyyy-MM-dd-HH")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 3):
            time.sleep(0.5)
    finally:
        query.stop()
    back = read_exact_lines(spark, out).collect()
    assert back, "no lines landed"
    assert {r.value for r in back} <= {line.strip() for line in lines}
    assert all(len(r.dt) == 13 for r in back)


def _lines_by_file(spark, out):
    files = collections.defaultdict(list)
    for r in read_exact_lines(spark, out, with_path=True).collect():
        files[r.dt, r.path].append(r.value)
    return files


def test_timed_files_hold_exactly_their_lines(spark, work):
    corpus, lines = _corpus(spark)
    base = datetime.datetime(2025, 6, 2, 23, 59, 50, tzinfo=datetime.timezone.utc)
    # Two ticks share a period, the next periods have one each, and the last comes after a gap.
    seconds = [0, 1, 4, 5, 60]
    ticks = spark.createDataFrame([(base + datetime.timedelta(seconds=s), s) for s in seconds],
                                  "timestamp timestamp, value bigint")
    out = os.path.join(work, "timed")
    timed_files(ticks, corpus, out, lines_per_file=3, seconds_per_file=2.5, dir_pattern="yyyy-MM-dd-HHmm")
    want = []
    for k in sorted({int((base.timestamp() + s) // 2.5) for s in seconds}):
        drawn = [int(hashlib.md5(f"42:{3 * k + j}".encode()).hexdigest()[:8], 16) % len(lines) for j in range(3)]
        start = datetime.datetime.fromtimestamp(k * 2.5, datetime.timezone.utc)
        want.append((start.strftime("%Y-%m-%d-%H%M"), [lines[i].strip() for i in drawn]))
    assert sorted((dt, text) for (dt, _), text in _lines_by_file(spark, out).items()) == sorted(want)


def test_live_files_hold_exactly_their_lines(spark, work):
    import time

    corpus, _ = _corpus(spark)
    out = os.path.join(work, "feed")
    query = live_file_feed(spark, corpus, out, os.path.join(work, "chk"), lines_per_file=7, seconds_per_file=0.5)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 3):
            time.sleep(0.2)
    finally:
        query.stop()
    files = _lines_by_file(spark, out)
    assert len(files) >= 3
    assert {len(text) for text in files.values()} == {7}
    today = datetime.datetime.now(datetime.timezone.utc).date()
    assert {abs((today - datetime.date.fromisoformat(dt)).days) <= 1 for dt, _ in files} == {True}


def test_every_tick_draws_a_line_whatever_the_ids(spark):
    """Ids with gaps, far apart, repeated or missing; the lines are made up."""
    lines = [(None, "n"), (5, "a"), (5, "b"), (9, "c"), (1 << 40, "d"), (-3, "e")]
    corpus = spark.createDataFrame(lines, "line_id bigint, line string")
    numbered = {r.line_id: r.line for r in number_lines(corpus).collect()}
    assert numbered == dict(enumerate("neabcd"))
    ticks = spark.range(300).selectExpr("id AS value", "timestamp'2025-06-02' AS timestamp")
    drawn = sample_lines(ticks, corpus).collect()
    assert len(drawn) == 300 and {r.line for r in drawn} == set("neabcd")


def test_timed_files_are_written_by_several_tasks(spark, work):
    corpus, _ = _corpus(spark)
    ticks = spark.range(40).select(F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.col("id").alias("value"))
    out = os.path.join(work, "out")
    timed_files(ticks, corpus, out, lines_per_file=3, seconds_per_file=2.5, dir_pattern="yyyy-MM-dd-HHmm")
    names = [name for _, _, files in os.walk(out) for name in files if name.startswith("part-")]
    assert len(names) == 40 and len({name.split("-")[1] for name in names}) > 1
