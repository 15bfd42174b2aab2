import os

import pytest
from rivulet.sinks.tables import TableTarget
from rivulet.sources.files import exact_lines_stream, file_stream
from rivulet.streaming import Trigger, count_words, drain, session_conf
from rivulet.streaming.runs import LOCAL_CHECKPOINT, checkpoint_confs

from tests.streams import write_text_file

T0 = 1_750_000_000


def _emitted(spark, path):
    return sorted(
        (r.batch, r.word, r["count"])
        for r in spark.read.schema("word string, count bigint, batch int").parquet(path).collect()
    )


def test_restart_carries_counts_and_skips_read_files(spark, work):
    src = os.path.join(work, "in")
    chk = os.path.join(work, "chk")
    spark.sql(f"CREATE TABLE restart_counts (word string, count bigint) USING parquet LOCATION '{work}/t'")
    target = TableTarget("restart_counts")
    write_text_file(src, "f0.txt", ["a b a"], T0)

    def run():
        stream = file_stream(spark, src, "value string", max_files_per_trigger=1)
        drain(count_words(stream, "value", target, chk, "complete", Trigger.drain()))
        spark.catalog.refreshTable("restart_counts")
        return {r.word: r["count"] for r in spark.table("restart_counts").collect()}

    assert run() == {"a": 2, "b": 1}
    write_text_file(src, "f1.txt", ["b c"], T0 + 10)
    assert run() == {"a": 2, "b": 2, "c": 1}
    assert run() == {"a": 2, "b": 2, "c": 1}
    spark.sql("DROP TABLE restart_counts")


def test_trigger_intervals():
    from rivulet.streaming.triggers import Trigger

    assert Trigger.every("5").interval_secs == 5
    assert Trigger.every(0).interval_secs == 0
    for bad in ("5s", "", "-1", "1.5", "٣"):
        with pytest.raises(ValueError):
            Trigger.every(bad)


def test_file_copy_resumes_with_late_files(spark, work):
    from rivulet.jobs.files import LINE_SCHEMA, copy_files_to_parquet

    landing = os.path.join(work, "landing")
    write_text_file(os.path.join(landing, "text", "dt=2025-06-03"), "a.txt", ["one", "two"], T0)
    write_text_file(os.path.join(landing, "text", "dt=2025-06-03"), ".a.txt.tmp", ["hidden"], T0)
    write_text_file(os.path.join(landing, "text", "2025", "06", "03"), "b.txt", ["plain"], T0)
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    copy_files_to_parquet(spark, landing, out, chk)
    # A late file: its folder names an earlier day than the files before it.
    write_text_file(os.path.join(landing, "text", "dt=2025-06-01"), "c.txt", ["three"], T0 + 3600)
    copy_files_to_parquet(spark, landing, out, chk)
    copy_files_to_parquet(spark, landing, out, chk)
    rows = sorted(tuple(r) for r in spark.read.schema(LINE_SCHEMA).parquet(out).collect())
    assert rows == [("one", "2025-06-03"), ("three", "2025-06-01"), ("two", "2025-06-03")]


def test_local_checkpoints_take_light_files_unless_the_session_says_otherwise(spark, work):
    interval = "spark.sql.streaming.fileSource.log.compactInterval"
    assert checkpoint_confs(spark, work) == {interval: "100", **LOCAL_CHECKPOINT}
    with session_conf(spark, {interval: "7"}):
        assert checkpoint_confs(spark, work) == LOCAL_CHECKPOINT
