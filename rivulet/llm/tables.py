"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage, so a lost executor costs the tasks of one
stage and not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.streaming.runs import new_run_folder, session_conf

# Shuffle files of a finished write are of no more use: the written table
# replaces them.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder as Parquet and read it back."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    with session_conf(spark, DROP_SHUFFLES):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
