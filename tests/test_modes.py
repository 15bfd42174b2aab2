import os

import pytest

from rivulet.sinks import ConsoleTarget, FileTarget, KafkaTarget, TableTarget
from rivulet.streaming.jobs import copy_stream, count_words, legal_modes


@pytest.fixture
def lines(spark, work):
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a b\n")
    return spark.readStream.format("text").schema("value string").load(folder)


def test_mode_matrix():
    file_t, kafka_t, table_t, console_t = (
        FileTarget("/x"), KafkaTarget("h:1", "t"), TableTarget("t"), ConsoleTarget()
    )
    assert legal_modes("copy", file_t) == ("append",)
    assert legal_modes("copy", kafka_t) == ("append", "update")
    assert legal_modes("copy", console_t) == ("append", "update")
    assert legal_modes("copy", table_t) == ("append",)
    assert legal_modes("wordcount", file_t) == ()
    assert legal_modes("wordcount", kafka_t) == ("update", "complete")
    assert legal_modes("wordcount", table_t) == ("complete",)
    assert legal_modes("wordcount", console_t) == ("update", "complete")


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_copy_refuses_complete_and_update_to_files(lines, work, mode):
    checkpoint = os.path.join(work, "chk")
    with pytest.raises(ValueError):
        copy_stream(lines, FileTarget(os.path.join(work, "out"), "parquet"), checkpoint, mode)
    assert not os.path.exists(checkpoint)


@pytest.mark.parametrize("mode", ["append", "update", "complete"])
def test_wordcount_never_reaches_a_file_folder(lines, work, mode):
    checkpoint = os.path.join(work, "chk")
    with pytest.raises(ValueError):
        count_words(lines, "value", FileTarget(os.path.join(work, "out"), "parquet"), checkpoint, mode)
    assert not os.path.exists(checkpoint)


def test_unknown_mode_refused(lines, work):
    with pytest.raises(ValueError):
        copy_stream(lines, ConsoleTarget(), os.path.join(work, "c"), "upsert")


def test_text_folder_takes_one_string_column_only(spark, work):
    rate = spark.readStream.format("rate").load()
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "chk")
    with pytest.raises(ValueError):
        copy_stream(rate, FileTarget(out), checkpoint)
    with pytest.raises(ValueError):
        copy_stream(rate.select("value"), FileTarget(out), checkpoint)
    assert not os.path.exists(out) and not os.path.exists(checkpoint)


def test_missing_table_refused_before_start(lines, work):
    checkpoint = os.path.join(work, "chk")
    with pytest.raises(ValueError):
        copy_stream(lines, TableTarget("no_such_table_here"), checkpoint)
    assert not os.path.exists(checkpoint)


def test_array_expression_refused(lines, work):
    with pytest.raises(ValueError):
        count_words(lines, "split(value, ' ')", ConsoleTarget(), os.path.join(work, "c"))


def _format_missing(spark, fmt):
    try:
        spark.read.format(fmt).load()
    except Exception as err:
        return "DATA_SOURCE_NOT_FOUND" in str(err) or "Failed to find data source" in str(err)
    return False


def test_kafka_sink_fails_loudly_without_connector(spark, lines, work):
    if not _format_missing(spark, "kafka"):
        pytest.skip("the Kafka connector is installed")
    target = KafkaTarget("broker.invalid:9092", "t")
    with pytest.raises(Exception) as err:
        copy_stream(lines, target, os.path.join(work, "c")).awaitTermination(30)
    assert "kafka" in str(err.value).lower()


def test_table_by_path_uses_the_table_format(spark, lines, work):
    # An Iceberg table given by path is written through the iceberg sink;
    # without the Iceberg runtime the start fails loudly.
    if not _format_missing(spark, "iceberg"):
        pytest.skip("the Iceberg runtime is installed")
    target = TableTarget(os.path.join(work, "warehouse", "db", "t"))
    with pytest.raises(Exception) as err:
        copy_stream(lines, target, os.path.join(work, "c")).awaitTermination(30)
    assert "iceberg" in str(err.value).lower()
