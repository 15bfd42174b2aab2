"""An archive of text files that holds each distinct content once, run after run.

The archive keeps a checkpoint, so every run reads only files that landed since,
and an index of what it met, so a content is stored only if no earlier run
stored it. All parts are written per batch, the index last: a batch repeated
after a failure replaces what its first attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.files import (
    DATED_BINARY_SCHEMA,
    RANGE_BYTES,
    dated_file_stream,
    lines_before,
    placed_lines,
    split_lines,
)
from rivulet.streaming.runs import drain, listing_confs, new_run_folder, read_or_empty, session_conf

# Two checksums over all lines and their numbers tell contents apart.
CONTENT = ["lines", "check_a", "check_b"]
INDEX_SCHEMA = "path string, lines bigint, check_a bigint, check_b bigint, stored boolean, batch bigint"
TEXT_SCHEMA = "path string, line_no bigint, value string, batch bigint"


def archive_index(spark: SparkSession, archive: str) -> DataFrame:
    """Every file read so far, its content's checksums, and whether it was stored."""
    return read_or_empty(spark, f"{archive}/index", INDEX_SCHEMA)


def archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """The stored texts line by line, each under the path of the first file that held it."""
    return read_or_empty(spark, f"{archive}/texts", TEXT_SCHEMA)


def _write_lines(files: DataFrame, out: str) -> DataFrame:
    """Write the lines of a batch's files under ``out`` and return them as ``placed_lines`` does.

    Every use of a batch reads its files anew, with their content. So one pass
    writes the lines of all files up to ``RANGE_BYTES`` and names the larger ones,
    and only those are opened again, in ranges.
    """
    spark = files.sparkSession
    large = F.col("length") > RANGE_BYTES
    lines = F.posexplode_outer(F.when(~large, split_lines(F.col("content")))).alias("pos", "value")
    found = files.select("path", "length", F.lit(0).cast("bigint").alias("block"), lines)
    found.where(F.col("pos").isNotNull() | large).write.parquet(f"{out}/whole")
    found = spark.read.parquet(f"{out}/whole")
    written = found.where("pos IS NOT NULL").drop("length")
    named = found.where("pos IS NULL").select("path", "length", F.lit(None).cast("binary").alias("content"))
    if named.isEmpty():
        return written
    placed_lines(named, RANGE_BYTES).write.parquet(f"{out}/ranges")
    return written.unionByName(spark.read.parquet(f"{out}/ranges"))


def archive_new_texts(spark: SparkSession, folder: str, archive: str) -> None:
    """Add the contents of text files in ``dt=`` folders that the archive doesn't hold yet.

    Two files have the same content when they have the same lines in the same
    order; files without lines are left out.
    """
    def add(files: DataFrame, batch_id: int) -> None:
        landed = new_run_folder(spark, "landed-lines")
        lines = _write_lines(files, landed)
        lines = lines.join(lines_before(lines, ["path"], ["block"]).drop("lines"), ["path", "block"]).select(
            "path", (F.col("earlier") + F.col("pos") + 1).alias("line_no"), "value")
        contents = lines.groupBy("path").agg(
            F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "value")).alias("check_a"),
            F.bit_xor(F.xxhash64("value", "line_no")).alias("check_b")).persist()
        try:
            earlier = archive_index(spark, archive).where(F.col("batch") < batch_id)
            known = earlier.join(contents, CONTENT, "left_semi").select(*CONTENT, F.lit(True).alias("known")).distinct()
            first = F.row_number().over(Window.partitionBy(*CONTENT).orderBy("path")) == 1
            index = contents.withColumn("first", first).join(known, CONTENT, "left").select(
                "path", *CONTENT, (F.col("first") & F.col("known").isNull()).alias("stored"))
            new = lines.join(index.where("stored").select("path"), "path")
            new.write.mode("overwrite").parquet(f"{archive}/texts/batch={batch_id}")
            index.write.mode("overwrite").parquet(f"{archive}/index/batch={batch_id}")
        finally:
            contents.unpersist()
        made = spark._jvm.org.apache.hadoop.fs.Path(landed)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)

    files = dated_file_stream(spark, folder, DATED_BINARY_SCHEMA, "binaryFile")
    with session_conf(spark, listing_confs(spark)):
        drain(files.writeStream.foreachBatch(add).option("checkpointLocation", f"{archive}/checkpoint")
              .trigger(availableNow=True).start())
