"""Jobs over the sf0.001 tables, checked against brute-force Python."""

import base64
import collections
import datetime
import json
import math

import os

import pyarrow.parquet as pq
import pytest

from rivulet.jobs import copies, launch, records, wordcount


@pytest.fixture(params=["sf0.001", "odd"])
def small(request, data_dir):
    """The smallest scale, and a copy of it with nulls and repeated rows."""
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables are not present")
    return folder


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _counts(texts):
    c = collections.Counter()
    for t in texts:
        if t is not None:
            c.update(t.split(" "))
    return c


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _as_dict(df):
    return {r.word: r["count"] for r in df.collect()}


def test_wordcount_kafka_values(spark, small):
    want = _counts(_decode(r["value"]) for r in _table(small, "topic_records"))
    assert _as_dict(wordcount.wordcount_kafka_values(spark, small)) == dict(want)


def test_wordcount_kafka_keys_hot_key(spark, small):
    rows = _table(small, "topic_records")
    want = _counts(_decode(r["key"]) for r in rows)
    got = _as_dict(wordcount.wordcount_kafka_keys(spark, small))
    assert got == dict(want)
    assert sum(got.values()) == sum(1 for r in rows if r["key"] is not None)


def test_wordcount_kafka_to_table(spark, small):
    want = _counts(_decode(r["value"]) for r in _table(small, "topic_records") if r["topic"] == "device.logs")
    assert _as_dict(records.wordcount_kafka_to_table(spark, small)) == dict(want)


def test_wordcount_kafka_to_kafka_final_messages(spark, small):
    want = _counts(_decode(r["value"]) for r in _table(small, "topic_records") if r["topic"] == "feed.lines")
    messages = [json.loads(r.value) for r in records.wordcount_kafka_to_kafka(spark, small).collect()]
    assert {m["word"]: m["count"] for m in messages} == dict(want)
    assert len(messages) == len(want)


def test_kafka_decode_records(spark, small):
    want = collections.Counter(
        (r["topic"], r["partition"], r["offset"], _decode(r["key"]), _decode(r["value"]))
        for r in _table(small, "topic_records")
    )
    got = collections.Counter(
        (r.topic, r.partition, r.offset, r.key_text, r.value_text)
        for r in records.kafka_decode_records(spark, small).collect()
    )
    assert got == want


def _utc_millis(ts):
    ts = ts.astimezone(datetime.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def test_copy_kafka_to_kafka_whole_record_json(spark, small):
    def expected(r):
        obj = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
               "timestamp": _utc_millis(r["timestamp"]), "timestampType": r["timestampType"]}
        for f in ("key", "value"):
            if r[f] is not None:
                obj[f] = base64.b64encode(r[f]).decode()
        return json.dumps(obj, sort_keys=True)

    want = collections.Counter(expected(r) for r in _table(small, "topic_records"))
    got = collections.Counter(
        json.dumps(json.loads(r.value), sort_keys=True)
        for r in records.copy_kafka_to_kafka(spark, small).collect()
    )
    assert got == want


def test_trending_words(spark, small):
    logs = {(r["partition"], r["offset"]): r for r in _table(small, "topic_records") if r["topic"] == "device.logs"}
    counts = collections.defaultdict(collections.Counter)
    for r in logs.values():
        day = r["timestamp"].astimezone(datetime.timezone.utc).date()
        counts[day].update(w for w in (_decode(r["value"]) or "").split(" ") if w)
    want = set()
    for day, words in counts.items():
        before = counts.get(day - datetime.timedelta(days=1), {})
        rising = [(before.get(w, 0) - n, w.encode(), w, n, before.get(w, 0)) for w, n in words.items() if n > before.get(w, 0)]
        want |= {(day, rank, *r[2:]) for rank, r in enumerate(sorted(rising)[:20], 1)}
    assert {tuple(r) for r in records.trending_words(spark, small).collect()} == want


def _same_number(a, b):
    if isinstance(b, str):
        return a == b
    return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b


def test_row_to_json_rules(spark, small):
    events = _table(small, "events")
    got = [json.loads(r.value) for r in copies.row_to_json(spark, small).collect()]
    assert len(got) == len(events)

    def expected(e):
        obj = {}
        for k, v in e.items():
            if v is None:
                continue
            if k == "ts":
                v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}"
            elif isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                v = "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity")
            obj[k] = v
        return json.dumps(obj, sort_keys=True)

    assert collections.Counter(json.dumps(g, sort_keys=True) for g in got) == collections.Counter(
        expected(e) for e in events
    )


def test_job_config_validation_statuses(spark, small):
    rows = launch.job_config_validation(spark, small).collect()
    assert len(rows) == len(_table(small, "launch_requests"))
    assert {r.status for r in rows} <= {"help", "accepted", "refused"}
    assert all((r.reason is None) == (r.status != "refused") for r in rows)


def test_kafka_connector_settings_only_kafka_sides(spark, small):
    reqs = {r["request_id"]: r for r in _table(small, "launch_requests")}
    for r in launch.kafka_connector_settings(spark, small).collect():
        args = reqs[r.request_id]["args"]
        side = f"--{r.role}-format="
        fmts = [a[len(side):].lower() for a in args if a.startswith(side)]
        assert fmts and fmts[-1] == "kafka"


@pytest.mark.parametrize("fmt", ["text"])
def test_rate_rows_refused_by_text_folder(spark, small, fmt):
    with pytest.raises(ValueError):
        copies.copy_rate_to_files(spark, small, fmt)


def test_text_expression_projection_refuses_arrays(spark, small):
    with pytest.raises(ValueError):
        wordcount.text_expression_projection(spark, small, "split(event_type, ' ')")
