"""Named catalogs in launch requests made up for the tests."""

import datetime

import pytest

from rivulet.plans import catalog_settings, start_job
from rivulet.plans.start import catalog_from_options, parse_args

SINK = "--sink-format=Iceberg"


def _settings(spark, *requests):
    now = datetime.datetime.now(datetime.timezone.utc)
    df = spark.createDataFrame([(i, now, "simple_query", list(args)) for i, args in enumerate(requests)],
                               "request_id bigint, submitted_at timestamp, job string, args array<string>")
    return {(r.request_id, r.property): r.value for r in catalog_settings(df).collect()}


def test_complete_catalogs_only(spark):
    name, files = "--iceberg-catalog-name=lake", "--iceberg-catalog-type=hadoop"
    place = "--iceberg-catalog-warehouse=/w"
    got = _settings(
        spark,
        [SINK, name, files, place, "--iceberg-catalog-class=x.Y"],
        [SINK, name, "--iceberg-catalog-type=hive", place],  # no address of a metastore
        [SINK, name, "--iceberg-catalog-type=Hadoop", place],
        [SINK, files, place],
        ["--sink-format=console", name, files, place],
        [],
    )
    assert got == {(0, "spark.sql.catalog.lake"): "x.Y", (0, "spark.sql.catalog.lake.type"): "hadoop",
                   (0, "spark.sql.catalog.lake.warehouse"): "/w"}


def test_settings_equal_those_a_started_job_registers(spark):
    args = [SINK, "--iceberg-catalog-name=lake", "--iceberg-catalog-type=hive", "--iceberg-catalog-uri=thrift://m:1"]
    got = {prop: value for (_, prop), value in _settings(spark, args).items()}
    assert got == catalog_from_options(parse_args(args).catalog).confs()


def test_a_job_with_an_unknown_catalog_type_does_not_start(spark, work):
    args = ["--source-format=rate", "--source-option-rows-per-second=5", SINK, "--sink-option-table-name=lake.db.t",
            "--iceberg-catalog-name=lake", "--iceberg-catalog-type=hadop", f"--checkpoint-location={work}/c"]
    with pytest.raises(ValueError, match="catalog type"):
        start_job(spark, "simple_query", args)
