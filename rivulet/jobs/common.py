"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.files import table_stream
from rivulet.streaming.runs import new_run_folder


class Run:
    """A run folder with named subfolders for checkpoints and outputs."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_folder(spark, name)
        self.tag = uuid.uuid4().hex[:10]

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def table(self, base: str, schema: str, partitioned_by: str | None = None) -> str:
        """Create an empty Parquet table stored in this run; return its name."""
        name = f"{base}_{self.tag}"
        parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet{parts} "
            f"LOCATION '{self.path('tables/' + base)}'"
        )
        return name


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the input folder as a stream."""
    return table_stream(spark, folder, table)


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table after a stream wrote it, with its file listing refreshed.

    The stream writes from its own session, so this session's cached
    listing of the table's files may be stale.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)
