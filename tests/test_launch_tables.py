"""Launch-request jobs over the request tables against plain Python rules."""

import os

import pyarrow.parquet as pq
import pytest

from rivulet.jobs import launch

SOURCE_NEEDS = {"file": ["path", "schema", "max-files-per-trigger"],
                "kafka": ["bootstrap-servers", "subscribe", "starting-offsets"],
                "rate": ["rows-per-second"]}
SINK_NEEDS = {"file": ["path"], "kafka": ["bootstrap-servers", "topic"], "iceberg": ["table-name"]}


def parse(args):
    opts = {}
    for a in args:
        if a.startswith("--"):
            name, sep, value = a[2:].partition("=")
            opts[name] = value if sep else ""
    return opts


def status(job, args):
    o = parse(args)
    if job not in ("simple_query", "wordcount_query"):
        return "refused"
    if args and args[0] == "help":
        return "help"
    need = ["source-format", "sink-format", "checkpoint-location"]
    if job == "wordcount_query":
        need.append("text-expression")
    if any(n not in o for n in need):
        return "refused"
    src, snk = o["source-format"].lower(), o["sink-format"].lower()
    mode = o.get("output-mode", "append").lower()
    if src not in SOURCE_NEEDS or snk not in ("file", "kafka", "iceberg", "console"):
        return "refused"
    if mode not in ("append", "update", "complete") or not o.get("trigger-interval-secs", "0").isdigit():
        return "refused"
    if not o.get("trigger-interval-secs", "0").isascii():
        return "refused"
    if any(f"source-option-{n}" not in o for n in SOURCE_NEEDS[src]):
        return "refused"
    if src == "rate" and not (o["source-option-rows-per-second"].isascii() and o["source-option-rows-per-second"].isdigit()):
        return "refused"
    if any(f"sink-option-{n}" not in o for n in SINK_NEEDS.get(snk, [])):
        return "refused"
    if job == "simple_query":
        ok = mode == "append" or (mode == "update" and snk in ("kafka", "console"))
    else:
        ok = (mode == "update" and snk in ("kafka", "console")) or (
            mode == "complete" and snk in ("kafka", "iceberg", "console"))
    if not ok:
        return "refused"
    if snk == "file" and o.get("sink-option-format", "text").lower() == "text" and src != "file":
        return "refused"
    return "accepted"


def settings(args):
    o = parse(args)
    out = {}
    for role, base in (("source", [("bootstrap-servers", "kafka.bootstrap.servers"), ("subscribe", "subscribe"),
                                   ("starting-offsets", "startingOffsets"), ("fail-on-data-loss", "failOnDataLoss")]),
                       ("sink", [("bootstrap-servers", "kafka.bootstrap.servers"), ("topic", "topic")])):
        if o.get(f"{role}-format", "").lower() != "kafka":
            continue
        props = {"failOnDataLoss": "true"} if role == "source" else {}
        for opt, prop in base:
            if f"{role}-option-{opt}" in o:
                props[prop] = o[f"{role}-option-{opt}"]
        prefix = f"{role}-option-kafka-option-"
        for name, value in o.items():
            if name.startswith(prefix):
                props["kafka." + name[len(prefix):]] = value
        for prop, value in props.items():
            out[(role, prop)] = value
    return out


@pytest.fixture(params=["sf0.001", "sf0.01"])
def requests_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_validation_matches_rules(spark, requests_dir):
    rows = pq.read_table(f"{requests_dir}/launch_requests.parquet").to_pylist()
    want = {r["request_id"]: status(r["job"], r["args"]) for r in rows}
    got = {r.request_id: r.status for r in launch.job_config_validation(spark, requests_dir).collect()}
    assert got == want


def test_connector_settings_match_rules(spark, requests_dir):
    rows = pq.read_table(f"{requests_dir}/launch_requests.parquet").to_pylist()
    want = {(r["request_id"], role, prop): v for r in rows for (role, prop), v in settings(r["args"]).items()}
    got = {(r.request_id, r.role, r.property): r.value
           for r in launch.kafka_connector_settings(spark, requests_dir).collect()}
    assert got == want


def test_options_match_rules(spark, requests_dir):
    rows = pq.read_table(f"{requests_dir}/launch_requests.parquet").to_pylist()
    want = {(r["request_id"], n): v for r in rows for n, v in parse(r["args"]).items()}
    got = {(r.request_id, r.name): r.value for r in launch.launch_options_parse(spark, requests_dir).collect()}
    assert got == want
