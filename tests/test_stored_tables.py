"""Tables and lines as they come from other writers; all rows are made up."""

import os

import pytest

from rivulet.jobs import files, records, wordcount
from rivulet.sources.files import read_exact_lines
from rivulet.sinks.tables import TableTarget, UpsertTableTarget, create_upsert_table
from rivulet.plans.launch import validate_requests


def test_a_table_may_be_a_folder_of_files(spark, small, work):
    for table in ("corpus_lines", "topic_records", "documents", "file_lines"):
        if os.path.exists(f"{small}/{table}.parquet"):
            spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{work}/{table}.parquet")
    for job in (wordcount.tokenize, records.copy_kafka_to_files, records.kafka_starting_offsets,
                wordcount.wordcount_kafka_values, wordcount.wordcount_kafka_keys):
        whole, parts = job(spark, small), job(spark, work)
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).isEmpty()


def test_appending_never_hides_rows(spark):
    spark.sql("CREATE TABLE kept_rows (value bigint) USING parquet")
    try:
        stream = spark.readStream.format("rate").load().select("value")
        TableTarget("kept_rows").check(stream, "append")
        spark.sql("INSERT INTO kept_rows VALUES (1)")
        with pytest.raises(ValueError, match="hide"):
            TableTarget("kept_rows").check(stream, "append")
    finally:
        spark.sql("DROP TABLE kept_rows")


def test_upsert_table_keeps_its_bucket_count(spark, work):
    create_upsert_table(spark, "kept_buckets", "word string, count bigint", f"{work}/t")
    try:
        UpsertTableTarget("kept_buckets", "word", 4)._remember_buckets(spark)
        UpsertTableTarget("kept_buckets", "word", 4)._remember_buckets(spark)
        with pytest.raises(ValueError, match="4 buckets"):
            UpsertTableTarget("kept_buckets", "word", 2)._remember_buckets(spark)
    finally:
        spark.sql("DROP VIEW kept_buckets")


def landed(work, fmt, lines):
    os.makedirs(f"{work}/{fmt}/dt=2025-06-02")
    with open(f"{work}/{fmt}/dt=2025-06-02/part-1.{fmt}", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_csv_lines_keep_their_text(spark, work):
    landed(work, "csv", ["value", '"He said ""hi"", ok"', '""', "", "   ", " a b ", "plain, with comma", '"open'])
    data = ['He said "hi", ok', "", "   ", " a b ", "plain, with comma", '"open']
    assert sorted(r.value for r in files.read_csv_files_raw(spark, work).collect()) == sorted(["value", *data])
    assert sorted(r.value for r in files.read_csv_files_with_header(spark, work).collect()) == sorted(data)


def test_only_whole_json_objects_count(spark, work):
    bad = ['[{"value":"arr"}]', '{"value":"x"} junk', "{'value': 'sq'}", "[]", "  ", '{"value": "cu',
           '{"value":"x"}] junk', '{"value": NaN}', '{"value":"x"},{"value":"y"}', "null"]
    landed(work, "json", ['{"value": "caf\\u00e9", "lang": "fr"}', '{"value": null}', *bad, ""])
    values = [r.value for r in files.read_json_files(spark, work).collect()]
    assert len(values) == len(bad) + 2 and [v for v in values if v is not None] == ["café"]
    assert sorted(r.line for r in files.json_files_quarantine(spark, work).collect()) == sorted(bad)


def test_event_text_needs_valid_props_and_keeps_numbers(spark):
    cases = {'{"k": 1} junk': "A", '{"k": 1}] junk': "A", '{"k": NaN}': "A", '{"k": 1.50}': "A 1.50", '{"k": 1e2}': "A 1e2", '{"k": "v"}': "A v",
             '{"k": {"k": 1}}': 'A {"k":1}', "nonsense": "A", None: "A"}
    rows = spark.createDataFrame([("a", p) for p in cases], "event_type string, props string")
    got = {r.props: r.text for r in rows.selectExpr("props", f"{wordcount.EVENTS_TEXT} AS text").collect()}
    assert got == cases


def test_requests_without_arguments_are_judged(spark):
    rows = [(1, "simple_query", []), (2, "simple_query", ["--trigger-interval-secs=5\n"])]
    requests = spark.createDataFrame(rows, "request_id bigint, job string, args array<string>").selectExpr(
        "request_id", "current_timestamp() submitted_at", "job", "args")
    assert {r.status for r in validate_requests(requests).collect()} == {"refused"}


def test_folder_values_stay_text(spark, work):
    os.makedirs(f"{work}/dt=05")
    with open(f"{work}/dt=05/a.txt", "w") as out:
        out.write("line\n")
    assert [tuple(r) for r in read_exact_lines(spark, work).collect()] == [("line", "05")]


def test_a_quarantined_first_line_keeps_its_byte_order_mark(spark, work):
    landed(work, "json", ["\ufeffbroken", '{"value": 1}'])
    assert [r.line for r in files.json_files_quarantine(spark, work).collect()] == ["\ufeffbroken"]


def test_json_lines_may_begin_with_a_byte_order_mark(spark, work):
    """The lines are made up; the second one begins with the mark."""
    folder = os.path.join(work, "json", "dt=2025-06-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"value": "x"}\n﻿{"value": "y"}\n﻿{"value"\n')
    assert {r.value for r in files.read_json_files(spark, work).collect()} == {"x", "y", None}
    assert [r.line for r in files.json_files_quarantine(spark, work).collect()] == ['﻿{"value"']
