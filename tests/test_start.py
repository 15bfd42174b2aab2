import json
import os

import pytest

from rivulet.plans.start import parse_args, start_job

SCHEMA = json.dumps({"type": "struct", "fields": [
    {"name": "value", "type": "string", "nullable": True, "metadata": {}}]})


def _files(work):
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b a\nb\n")
    return folder


def test_parse_args_last_wins():
    launch = parse_args(["help", "--a=1", "--a=2=3", "--b", "x", "--source-option-path=p", "--sink-option-a-b=c"])
    assert launch.job == {"a": "2=3", "b": ""}
    assert (launch.source, launch.sink) == ({"path": "p"}, {"a-b": "c"})


def test_wordcount_from_options(spark, work):
    source = _files(work)
    # A word count to the console in complete mode, as a launcher would give it.
    args = ["--source-format=File", f"--source-option-path={source}", f"--source-option-schema={SCHEMA}",
            "--source-option-max-files-per-trigger=1", "--sink-format=console", "--output-mode=complete",
            f"--checkpoint-location={work}/chk", "--text-expression=value", "--trigger-interval-secs=0"]
    query = start_job(spark, "wordcount_query", args)
    try:
        query.processAllAvailable()
        counts = {r.word: r["count"] for r in spark.read.format("statestore").load(f"{work}/chk")
                  .selectExpr("key.word AS word", "value.count AS count").collect()}
    finally:
        query.stop()
    assert counts == {"a": 2, "b": 2}


def test_copy_files_to_parquet_from_options(spark, work):
    source = _files(work)
    args = ["--source-format=file", f"--source-option-path={source}", f"--source-option-schema={SCHEMA}",
            "--source-option-max-files-per-trigger=5", "--sink-format=file",
            f"--sink-option-path={work}/out", "--sink-option-format=parquet", f"--checkpoint-location={work}/c"]
    query = start_job(spark, "simple_query", args)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.value for r in spark.read.parquet(f"{work}/out").collect()) == ["a b a", "b"]


def test_refused_request_starts_nothing(spark, work):
    args = ["--source-format=rate", "--source-option-rows-per-second=5", "--sink-format=file",
            f"--sink-option-path={work}/out", f"--checkpoint-location={work}/c", "--text-expression=value"]
    with pytest.raises(ValueError, match="refused"):
        start_job(spark, "wordcount_query", args)
    assert not os.path.exists(f"{work}/c")


def test_help_request(spark):
    assert start_job(spark, "simple_query", ["help"]) is None


def test_rate_copy_from_options(spark, work):
    import time

    args = ["--source-format=rate", "--source-option-rows-per-second=20", "--sink-format=console",
            f"--checkpoint-location={work}/chk", "--trigger-interval-secs=1", "--output-mode=update"]
    query = start_job(spark, "simple_query", args)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
            time.sleep(0.5)
        assert query.lastProgress["batchId"] >= 2
    finally:
        query.stop()
