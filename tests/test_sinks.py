import os

import pytest

from rivulet.sinks import CatalogSpec, KafkaTarget
from rivulet.sinks.tables import UpsertTableTarget, create_upsert_table


def test_catalog_types():
    assert CatalogSpec("lake", "hadoop", warehouse="/w").confs() == {
        "spark.sql.catalog.lake": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.lake.type": "hadoop",
        "spark.sql.catalog.lake.warehouse": "/w",
    }
    assert CatalogSpec("lake", "hive", uri="thrift://m:9083").confs()["spark.sql.catalog.lake.uri"] == "thrift://m:9083"
    for bad in [CatalogSpec("lake", "hadop", warehouse="/w"), CatalogSpec("lake", "hadoop"),
                CatalogSpec("lake", "hive"), CatalogSpec("lake", "rest", uri="x")]:
        with pytest.raises(ValueError):
            bad.confs()


def test_kafka_target_settings_hide_values():
    # Made-up credentials for the test.
    target = KafkaTarget("b:9092", "copy.out", {"kafka-option-sasl.jaas.config": "s3cret"})
    assert target.settings() == {"kafka.bootstrap.servers": "b:9092", "topic": "copy.out",
                                 "kafka.sasl.jaas.config": "s3cret"}
    assert "s3cret" not in repr(target)


def test_upsert_merge_keeps_untouched_and_replays_idempotently(spark, work):
    create_upsert_table(spark, "upsert_t", "word string, count bigint", os.path.join(work, "t"))
    target = UpsertTableTarget("upsert_t", "word", buckets=4)

    def merge(rows, batch_id):
        target.merge(spark.createDataFrame(rows, "word string, count bigint"), batch_id)
        spark.catalog.refreshTable("upsert_t")
        return sorted((r.word, r["count"]) for r in spark.table("upsert_t").select("word", "count").collect())

    assert merge([("a", 1), ("b", 1)], 0) == [("a", 1), ("b", 1)]
    assert merge([("b", 3), ("c", 1)], 1) == [("a", 1), ("b", 3), ("c", 1)]
    assert merge([("b", 3), ("c", 1)], 1) == [("a", 1), ("b", 3), ("c", 1)]
    spark.sql("DROP VIEW upsert_t")
