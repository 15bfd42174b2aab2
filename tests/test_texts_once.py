"""Landed text files archived once per distinct content; all files are made up."""

import datetime
import os

from rivulet.jobs.files import archive_texts_once


def test_each_content_is_stored_once(spark, work):
    bodies = {1: "a\nb\n", 2: "a\nb\n", 3: "a b\n", 4: "", 5: "\n", 6: "a\r\nb", 7: "\n\n"}
    landed = {1: 5, 2: 3, 3: 1, 4: 1, 5: 1, 6: 3, 7: 1}  # minute of landing
    folder = os.path.join(work, "landing", "text", "dt=05")
    os.makedirs(folder)
    rows = []
    for i, body in bodies.items():
        path = os.path.join(folder, f"{i}.txt")
        with open(path, "w", newline="") as fh:
            fh.write(body)
        rows.append((i, f"file:{path}", datetime.datetime(2025, 6, 2, 0, landed[i], tzinfo=datetime.timezone.utc)))
    listing = spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp")
    result, archive = archive_texts_once(spark, os.path.join(work, "landing"), listing)
    assert sorted(map(tuple, result.collect())) == [
        (1, 2, 2), (2, 2, 2), (3, 3, 1), (5, 5, 1), (6, 2, 2), (7, 7, 2)]
    assert sorted(map(tuple, spark.read.parquet(archive).select("file_id", "value").collect())) == [
        (2, "a"), (2, "b"), (3, "a b"), (5, ""), (7, ""), (7, "")]
