"""Archives, merged files and moved checkpoints over made-up text files."""

import collections
import os

import pytest

from rivulet.jobs import files as jobs
from rivulet.jobs.compaction import compact_texts, compacted_lines
from rivulet.jobs.handover import continue_word_count, files_read
from rivulet.jobs.wordcount import WORD_COUNT_SCHEMA
from rivulet.sinks import TableTarget
from rivulet.sinks import archive as archives
from rivulet.sinks.archive import archive_index, archive_new_texts, archived_lines
from rivulet.sources import files as source
from rivulet.sources.files import exact_lines_stream
from rivulet.streaming import Trigger, count_words, drain
from tests.streams import write_text_file


def test_an_archive_stores_each_content_once_over_all_runs(spark, work):
    landing, archive = os.path.join(work, "in"), os.path.join(work, "archive")
    write = lambda day, name, lines: write_text_file(f"{landing}/dt={day}", name, lines, 1_700_000_000)
    stored = lambda: sorted((r.batch, r.lines) for r in archive_index(spark, archive).collect() if r.stored)
    write(1, "a", ["x", "x", ""])
    write(1, "b", ["x", "x", ""])
    write(1, "c", ["", "x", "x"])
    write(1, "empty", [])
    archive_new_texts(spark, landing, archive)
    assert stored() == [(0, 3), (0, 3)]
    archive_new_texts(spark, landing, archive)  # nothing new
    write(2, "d", ["﻿x"])
    write(2, "e", ["", "x", "x"])
    write(2, "f", ["x"])
    archive_new_texts(spark, landing, archive)
    assert stored() == [(0, 3), (0, 3), (1, 1), (1, 1)] and archive_index(spark, archive).count() == 6
    texts = collections.defaultdict(list)
    for r in sorted(archived_lines(spark, archive).collect(), key=lambda r: r.line_no):
        texts[r.path].append(r.value)
    assert sorted(texts.values()) == sorted([["x", "x", ""], ["", "x", "x"], ["﻿x"], ["x"]])


def test_an_archive_reads_each_file_once(spark, work):
    landing, archive = os.path.join(work, "in"), os.path.join(work, "archive")
    size = sum(os.path.getsize(write_text_file(f"{landing}/dt=1", f"f{i}", [f"{i}" * 99] * 40_000, 1_700_000_000))
               for i in range(3))
    read = lambda: sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
                       if s.getScheme() == "file")
    before = read()
    archive_new_texts(spark, landing, archive)
    assert size <= read() - before < 1.5 * size
    assert archived_lines(spark, archive).count() == 120_000


def test_an_archive_keeps_the_lines_of_large_files(spark, work, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 30)
    landing, archive = os.path.join(work, "in"), os.path.join(work, "archive")
    texts = {"large": [f"line {i}" for i in range(50)], "small": ["", "x"], "empty": []}
    for name, lines in texts.items():
        write_text_file(f"{landing}/dt=1", name, lines, 1_700_000_000)
    archive_new_texts(spark, landing, archive)
    got = sorted((r.path.split("/")[-1], r.line_no, r.value) for r in archived_lines(spark, archive).collect())
    assert got == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


@pytest.mark.parametrize("range_bytes", [1 << 20, 30])
def test_compacted_files_keep_every_line_in_order(spark, work, monkeypatch, range_bytes):
    monkeypatch.setattr(source.placed_lines, "__defaults__", (range_bytes,))
    days, order = {"05": [], "06": []}, []
    for i in range(12):
        day = ("05", "06")[i % 5 == 0]
        lines = ["﻿first", " ", "", *(f"{i} {j}" for j in range(i * 3))][: i * 4]
        path = write_text_file(os.path.join(work, "in", f"dt={day}"), f"f{11 - i}.txt", lines, 1_700_000_000)
        order.append(("file:" + path, i))
        days[day] += lines
    out = os.path.join(work, "out")
    compact_texts(spark, os.path.join(work, "in"), spark.createDataFrame(order, "path string, turn int"), out, 7)
    got = sorted(tuple(r) for r in compacted_lines(spark, out).collect())
    assert got == sorted((d, i // 7, i % 7 + 1, line) for d, lines in days.items() for i, line in enumerate(lines))
    assert len([f for _, _, names in os.walk(out) for f in names if f.endswith(".txt")]) == sum(-(-len(d) // 7) for d in days.values())


def test_merging_small_files_takes_one_state_partition(spark, work, monkeypatch):
    ended = []
    monkeypatch.setattr(jobs, "drain", lambda query: ended.append(drain(query)))
    for i, line in enumerate(["one two", "two ", "one"]):
        write_text_file(f"{work}/text/dt=1", f"f{i}", [line], 1_700_000_000 + i)
    counts = {r.word: r["count"] for r in jobs.wordcount_upsert_table(spark, work).collect()}
    assert counts == {"one": 2, "two": 2, "": 1}
    batches = [p for p in ended[0].recentProgress if p["stateOperators"] and p["numInputRows"]]
    assert len(batches) == 3 and {p["stateOperators"][0]["numShufflePartitions"] for p in batches} == {1}


def test_a_word_count_moves_to_other_state_partitions(spark, work):
    landing = os.path.join(work, "in")
    tables = {n: f"moved_{n}" for n in ("old", "new")}
    for name in tables.values():
        spark.sql(f"CREATE TABLE {name} ({WORD_COUNT_SCHEMA}) USING parquet LOCATION '{work}/{name}'")
    write = lambda name, lines, at: write_text_file(f"{landing}/dt=1", name, lines, 1_700_000_000 + at)
    first = write("a", ["one two", ""], 0)
    write("b", ["two"], 10)
    drain(count_words(exact_lines_stream(spark, landing), "value", TableTarget(tables["old"]), f"{work}/c1", "complete",
                      Trigger.drain(), state_partitions=2))
    assert files_read(spark, f"{work}/c1").count() == 2
    write("a", ["changed after it was read"], 0)
    assert os.path.exists(first)
    write("late", ["late"], 5)
    write("c", ["two three"], 20)

    def run():
        drain(continue_word_count(spark, landing, f"{work}/c1", f"{work}/c2", TableTarget(tables["new"]), 3))
        spark.catalog.refreshTable(tables["new"])
        return {r.word: r["count"] for r in spark.table(tables["new"]).collect()}

    assert run() == {"one": 1, "two": 3, "": 1, "late": 1, "three": 1}
    write("d", ["three"], 30)
    assert run() == {"one": 1, "two": 3, "": 1, "late": 1, "three": 2}
    state = spark.read.format("state-metadata").load(f"{work}/c2/stream").collect()
    assert {r.numPartitions for r in state} == {3}
    for name in tables.values():
        spark.sql(f"DROP TABLE {name}")
