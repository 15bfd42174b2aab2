"""A batch that fails after its sink wrote it is replayed on restart; the
per-batch sinks must not double its rows."""

import os

import pytest

from rivulet.sinks import MessageFolderTarget, TableTarget, UpsertTableTarget
from rivulet.sinks.kafka import read_messages
from rivulet.sinks.tables import create_upsert_table
from rivulet.sources.files import file_stream
from rivulet.streaming import Trigger, copy_stream, count_words, drain

from tests.streams import write_text_file

T0 = 1_750_000_000


class CrashAfterWrite:
    """Wraps a sink's batch function: writes batch ``crash_on`` and then
    fails once, as a driver lost before the batch's commit would."""

    def __init__(self, write, crash_on):
        self.write, self.crash_on, self.crashed = write, crash_on, False

    def __call__(self, batch, batch_id):
        self.write(batch, batch_id)
        if batch_id == self.crash_on and not self.crashed:
            self.crashed = True
            raise RuntimeError("simulated loss after the sink wrote")


def _run_twice(start):
    with pytest.raises(Exception):
        drain(start())
    drain(start())


def _inputs(work):
    src = os.path.join(work, "in")
    write_text_file(src, "f0.txt", ["a b a"], T0)
    write_text_file(src, "f1.txt", ["b c"], T0 + 10)
    return src


def test_message_folder_replay(spark, work, monkeypatch):
    src = _inputs(work)
    target = MessageFolderTarget(os.path.join(work, "topic"), "t", encoding="raw")
    crash = CrashAfterWrite(MessageFolderTarget._write_batch.__get__(target), 1)
    monkeypatch.setattr(MessageFolderTarget, "_write_batch", lambda self, b, i: crash(b, i))
    _run_twice(lambda: copy_stream(file_stream(spark, src, "value string", max_files_per_trigger=1), target,
                                   os.path.join(work, "chk"), trigger=Trigger.drain()))
    values = sorted(bytes(r.value).decode() for r in read_messages(spark, target.path).collect())
    assert values == ["a b a", "b c"]


def test_complete_table_replay(spark, work, monkeypatch):
    src = _inputs(work)
    spark.sql(f"CREATE TABLE replay_counts (word string, count bigint) USING parquet LOCATION '{work}/t'")
    target = TableTarget("replay_counts")
    crash = CrashAfterWrite(TableTarget._replace.__get__(target), 1)
    monkeypatch.setattr(TableTarget, "_replace", lambda self, b, i: crash(b, i))
    _run_twice(lambda: count_words(file_stream(spark, src, "value string", max_files_per_trigger=1), "value",
                                   target, os.path.join(work, "chk"), "complete", Trigger.drain()))
    spark.catalog.refreshTable("replay_counts")
    assert sorted(tuple(r) for r in spark.table("replay_counts").collect()) == [("a", 2), ("b", 2), ("c", 1)]
    spark.sql("DROP TABLE replay_counts")


def test_upsert_replay(spark, work, monkeypatch):
    src = _inputs(work)
    create_upsert_table(spark, "replay_upsert", "word string, count bigint", os.path.join(work, "u"))
    target = UpsertTableTarget("replay_upsert", "word", buckets=4)
    crash = CrashAfterWrite(UpsertTableTarget.merge.__get__(target), 1)
    monkeypatch.setattr(UpsertTableTarget, "merge", lambda self, b, i: crash(b, i))
    _run_twice(lambda: count_words(file_stream(spark, src, "value string", max_files_per_trigger=1), "value",
                                   target, os.path.join(work, "chk"), "update", Trigger.drain()))
    spark.catalog.refreshTable("replay_upsert")
    rows = sorted(tuple(r) for r in spark.table("replay_upsert").select("word", "count").collect())
    assert rows == [("a", 2), ("b", 2), ("c", 1)]
    spark.sql("DROP VIEW replay_upsert")


def test_upsert_removes_only_folders_it_superseded(spark, work):
    create_upsert_table(spark, "upsert_versions", "word string, count bigint", os.path.join(work, "v"))

    def merge(target, batch, rows):
        target.merge(spark.createDataFrame(rows, "word string, count bigint"), batch)
        spark.catalog.refreshTable("upsert_versions")
        return sorted(tuple(r) for r in spark.table("upsert_versions").select("word", "count").collect())

    def stored():
        return sorted(v.split("-")[0] for v in os.listdir(os.path.join(work, "v", "bucket=0")))

    first = UpsertTableTarget("upsert_versions", "word", buckets=1, kept_versions=2)
    for batch in range(4):
        rows = merge(first, batch, [("a", batch), (f"b{batch}", 1)])
    assert rows == [("a", 3), ("b0", 1), ("b1", 1), ("b2", 1), ("b3", 1)]
    assert stored() == ["version=2", "version=3"]
    # A target made after a restart leaves the folders of the one before it.
    later = UpsertTableTarget("upsert_versions", "word", buckets=1, kept_versions=1)
    merge(later, 4, [("a", 4)])
    assert merge(later, 5, [("a", 5)])[0] == ("a", 5)
    assert stored() == ["version=2", "version=3", "version=5"]


def test_readers_see_a_whole_batch_or_none_of_it(spark, work, monkeypatch):
    from rivulet.sinks import tables

    create_upsert_table(spark, "upsert_whole", "word string, count bigint", os.path.join(work, "w"))
    target = UpsertTableTarget("upsert_whole", "word", buckets=8)
    rows = lambda n: [(f"w{i}", n) for i in range(20)]
    seen = lambda: sorted(tuple(r) for r in spark.table("upsert_whole").collect())
    merge = lambda n: target.merge(spark.createDataFrame(rows(n), "word string, count bigint"), n)
    merge(1)
    before, show = spark.table("upsert_whole"), tables._show_versions

    def broken(*_):
        assert seen() == sorted(rows(1))  # all new partitions are written by now
        raise OSError("lost the catalog")

    monkeypatch.setattr(tables, "_show_versions", broken)
    with pytest.raises(OSError):
        merge(2)
    assert seen() == sorted(rows(1))
    monkeypatch.setattr(tables, "_show_versions", show)
    merge(2)
    assert seen() == sorted(rows(2))
    assert sorted(tuple(r) for r in before.collect()) == sorted(rows(1))  # a reader that began earlier


def test_the_newest_row_of_a_key_wins_and_deleted_keys_stay_away(spark, work):
    create_upsert_table(spark, "upsert_newest", "part int, key binary, value string, at bigint", os.path.join(work, "n"))
    target = UpsertTableTarget("upsert_newest", ["part", "key"], 4, newest="at", deleted="value IS NULL")
    batches = [[(0, b"a", "old", 1), (0, b"a", "new", 5), (1, b"a", "x", 1), (0, b"", "", 2)],
               [(0, b"a", "late", 3), (1, b"a", None, 4)], [(1, b"a", "back", 2), (0, b"z", None, 1)]]
    for number, batch in enumerate(batches + batches[:2]):
        target.merge(spark.createDataFrame(batch, "part int, key binary, value string, at bigint"), number)
    assert sorted((r.part, bytes(r.key), r.value, r.at) for r in spark.table("upsert_newest").collect()) == [
        (0, b"", "", 2), (0, b"a", "new", 5)]
