"""Merging many small text files into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.files import lines_before, read_exact_lines

LINES_PER_FILE = 5000


def compact_texts(spark: SparkSession, folder: str, order: DataFrame, out: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Merge the text files of each ``dt=`` folder into files of ``lines_per_file`` lines.

    ``order`` has the path of every file to merge, as Spark gives it, and further
    columns that say in which order a day's files follow each other. Lines stay
    as they are. The new files lie in ``dt=`` folders under ``out``, appear when
    they are complete, and follow each other by name; only a day's last one may
    be shorter.
    """
    by = [c for c in order.columns if c != "path"]
    lines = read_exact_lines(spark, f"{folder}/dt=*", with_path=True, with_place=True, base=folder).join(order, "path")
    parts = lines_before(lines, ["dt"], [*by, "path", "block"])
    days = parts.groupBy("dt").agg(F.ceil(F.sum("lines") / lines_per_file).alias("files"))
    days = days.withColumn("first_file", F.sum("files").over(Window.orderBy("dt")) - F.col("files"))
    number = F.col("earlier") + F.col("pos")
    file = F.col("first_file") + F.floor(number / lines_per_file)
    total = days.agg(F.sum("files")).first()[0] or 0
    tasks = max(1, min(total, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    placed = lines.join(parts.join(days, "dt").select("dt", "path", "block", "earlier", "first_file"), ["dt", "path", "block"])
    placed = placed.select("dt", "value", number.alias("number"), file.alias("file"))
    # Whole files in their order go to each task, which cuts them at their full length.
    (placed.repartitionById(tasks, F.floor(F.col("file") * tasks / max(total, 1)).cast("int"))
     .sortWithinPartitions("dt", "number").select("value", "dt")
     .write.partitionBy("dt").option("maxRecordsPerFile", lines_per_file).text(out))


def compacted_lines(spark: SparkSession, out: str) -> DataFrame:
    """``(dt, file, line_no, value)``: the lines of compacted files, which are numbered from 0 each day."""
    lines = read_exact_lines(spark, out, with_path=True, with_place=True)
    parts = lines_before(lines, ["dt", "path"], ["block"])
    turn = [F.regexp_extract("path", pattern, 1).cast("bigint") for pattern in (r"/part-(\d+)-[^/]*$", r"\.?c(\d+)\.txt[^/]*$")]
    files = parts.select("dt", "path").distinct().withColumn("file", F.row_number().over(Window.partitionBy("dt").orderBy(*turn)) - 1)
    return lines.join(parts.join(files, ["dt", "path"]), ["dt", "path", "block"]).select(
        "dt", F.col("file").cast("bigint").alias("file"), (F.col("earlier") + F.col("pos") + 1).alias("line_no"), "value")
