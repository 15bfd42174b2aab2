import pytest

from rivulet.plans.launch import connector_settings, launch_options, validate_requests

SCHEMA = "request_id bigint, submitted_at timestamp, job string, args array<string>"
FILE_SCHEMA_JSON = '{"type": "struct", "fields": []}'


def _requests(spark, rows):
    import datetime

    ts = datetime.datetime(2025, 6, 2)
    return spark.createDataFrame([(i, ts, job, args) for i, job, args in rows], SCHEMA)


def test_options_split_at_first_equals_latest_wins(spark):
    df = _requests(spark, [
        (1, "simple_query", ["help", "--a=1", "-v", "--a=2", "--b=x=y", "--c", "--D=", "extra"]),
        (2, "simple_query", ["help"]),
    ])
    got = sorted(tuple(r) for r in launch_options(df).collect())
    assert got == [(1, "D", ""), (1, "a", "2"), (1, "b", "x=y"), (1, "c", "")]


BASE = ["--source-format=rate", "--source-option-rows-per-second=10", "--sink-format=console",
        "--checkpoint-location=/chk"]


@pytest.mark.parametrize(
    "job, args, status",
    [
        ("simple_query", BASE, "accepted"),
        ("simple_query", ["help"] + BASE, "help"),
        ("wordcount", ["help"] + BASE, "refused"),
        ("simple_query", BASE + ["--output-mode=Update"], "accepted"),
        ("simple_query", BASE + ["--output-mode=complete"], "refused"),
        ("wordcount_query", BASE + ["--text-expression=value"], "refused"),
        ("wordcount_query", BASE + ["--text-expression=value", "--output-mode=complete"], "accepted"),
        ("simple_query", BASE + ["--trigger-interval-secs=5s"], "refused"),
        ("simple_query", BASE + ["--trigger-interval-secs="], "refused"),
        ("simple_query", BASE[:1] + BASE[2:], "refused"),
        ("simple_query", ["--source-format=RATE", "--source-option-rows-per-second=x"] + BASE[2:], "refused"),
        ("simple_query", BASE[:2] + ["--sink-format=iceberg", "--checkpoint-location=/c"], "refused"),
        ("simple_query", BASE[:2] + ["--sink-format=file", "--sink-option-path=/o",
                                     "--checkpoint-location=/c"], "refused"),
        ("simple_query", BASE[:2] + ["--sink-format=file", "--sink-option-path=/o",
                                     "--sink-option-format=parquet", "--checkpoint-location=/c"], "accepted"),
        ("simple_query", ["--source-format=file", "--source-option-path=/in",
                          f"--source-option-schema={FILE_SCHEMA_JSON}", "--source-option-max-files-per-trigger=1",
                          "--sink-format=file", "--sink-option-path=/o", "--checkpoint-location=/c"], "accepted"),
        ("simple_query", ["--source-format=console"] + BASE[1:], "refused"),
        ("simple_query", BASE[:2] + ["--sink-format=rate", "--checkpoint-location=/c"], "refused"),
    ],
)
def test_validation_rules(spark, job, args, status):
    row = validate_requests(_requests(spark, [(1, job, args)])).first()
    assert row.status == status, row.reason
    assert (row.reason is None) == (status != "refused")


def test_connector_settings_client_properties_apply_last(spark):
    # Made-up broker addresses and credentials for the test.
    args = ["--source-format=Kafka", "--source-option-bootstrap-servers=b1:9092",
            "--source-option-subscribe=feed.lines", "--source-option-starting-offsets=earliest",
            "--source-option-kafka-option-bootstrap.servers=b2:9092",
            "--source-option-kafka-option-sasl.password=hunter2",
            "--sink-format=kafka", "--sink-option-topic=out", "--checkpoint-location=/c"]
    got = {(r.role, r.property): r.value for r in connector_settings(_requests(spark, [(7, "simple_query", args)])).collect()}
    assert got == {
        ("source", "kafka.bootstrap.servers"): "b2:9092",
        ("source", "subscribe"): "feed.lines",
        ("source", "startingOffsets"): "earliest",
        ("source", "failOnDataLoss"): "true",
        ("source", "kafka.sasl.password"): "hunter2",
        ("sink", "topic"): "out",
    }


def test_no_settings_for_non_kafka_sides(spark):
    df = _requests(spark, [(1, "simple_query", BASE)])
    assert connector_settings(df).count() == 0
