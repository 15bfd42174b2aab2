"""File stream source.

Reads each new file under a folder once, with a declared schema. The format
name goes to Spark unchanged (text, csv, json, parquet, orc, binaryFile), and
reader options pass through, so a CSV header or a JSON timestamp format can
be given. Partition columns such as ``dt`` are declared in the schema and
filled from ``dt=<value>`` folder names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.runs import session_conf

# Files the stream has not seen are taken however old they are; the default
# of seven days would skip a late file on a restarted stream.
DEFAULT_MAX_FILE_AGE = "40000d"  # before the first date a file can have


def _as_schema(schema: StructType | str) -> StructType | str:
    if isinstance(schema, str) and schema.lstrip().startswith("{"):
        return StructType.fromJson(json.loads(schema))
    return schema


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "text",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files under ``path``.

    ``schema`` is a ``StructType``, a DDL string, or Spark schema JSON.
    ``max_files_per_trigger`` caps the files per micro-batch, which fixes the
    batch boundaries; files are taken in modification-time order.
    ``recursive`` reads every folder depth (and then derives no partition
    columns from folder names).
    """
    reader = (
        spark.readStream.format(fmt)
        .schema(_as_schema(schema))
        .option("maxFileAge", DEFAULT_MAX_FILE_AGE)
    )
    if max_files_per_trigger is not None:
        if int(max_files_per_trigger) < 1:
            raise ValueError("max_files_per_trigger must be at least 1")
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def table_files(folder: str, table: str) -> str:
    """A path that streams the table ``<folder>/<table>.parquet``, be it one
    file or a folder of part files.

    A stream refuses the path of a single file but takes a glob, so the last
    letter is written as one.
    """
    return f"{folder}/{table}.parque[t]"


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet table ``<folder>/<table>.parquet``, a file or a
    folder of part files, with the schema its files have."""
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    return file_stream(spark, table_files(folder, table), schema, "parquet", max_files_per_trigger)


def dated_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "text",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
    partition_column: str = "dt",
) -> DataFrame:
    """Stream the files directly in ``<folder>/<partition_column>=<value>/``.

    Other folders under ``folder`` (for example plain ``yyyy/MM/dd`` ones)
    are not listed at all, so they neither add rows nor upset partition
    discovery. The partition column must be declared in ``schema``.
    """
    merged = {"basePath": folder}
    merged.update(options or {})
    return file_stream(
        spark,
        f"{folder}/{partition_column}=*",
        schema,
        fmt,
        max_files_per_trigger,
        options=merged,
    )


# The file listing a binaryFile stream yields, plus a dt folder column.
DATED_BINARY_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary, dt string"
)
BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Folder values stay text: dt=05 is "05", not 5.
FOLDER_TEXT = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}

# Files up to this size are read whole by one task, larger ones in ranges of it.
RANGE_BYTES = 64 << 20
# Lines of a range are handed on in groups of this size.
GROUP_BYTES = 1 << 20

# A line ends at \r\n, a lone \r, or \n.
LINE_BREAK = r"\r\n|\r|\n"


def split_lines(content: Column) -> Column:
    """Lines of a file's bytes decoded as UTF-8, each without its break.

    The break after the last line ends that line and adds no empty line, so
    an empty file has no lines. Every other character is kept, a leading
    byte-order mark included.
    """
    pieces = F.split(F.make_valid_utf8(content.cast("string")), LINE_BREAK, -1)
    ends_with_break = F.element_at(pieces, -1) == F.lit("")
    return F.when(ends_with_break, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def _line_begin(file: BinaryIO, at: int, length: int) -> int:
    """The first place from ``at`` on at which a line begins, or the file's end."""
    if at <= 0 or at >= length:
        return max(0, min(at, length))
    place = at - 1  # a break that ends right here counts
    file.seek(place)
    while block := file.read(1 << 16):
        found = re.search(LINE_BREAK.encode(), block)
        if found:
            split_pair = found.end() == len(block) and found.group() == b"\r" and file.read(1) == b"\n"
            return place + found.end() + split_pair
        place += len(block)
    return length


def line_groups(file: BinaryIO, start: int, end: int, length: int, size: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The lines that begin from ``start`` to before ``end`` in a file of ``length`` bytes,
    in groups of about ``size`` bytes, so that only one group is in memory."""
    first = _line_begin(file, start, length)
    while first < min(end, length):
        last = _line_begin(file, min(first + size, end), length)
        file.seek(first)
        lines = re.sub(b"\r\n?", b"\n", file.read(last - first)).split(b"\n")
        yield lines if lines[-1] else lines[:-1]
        first = last


def range_lines(file: BinaryIO, start: int, end: int, length: int) -> list[bytes]:
    """All lines of ``line_groups``."""
    return [line for lines in line_groups(file, start, end, length) for line in lines]


def open_file(path: str) -> BinaryIO:
    """Open a file by the path Spark gives it, in any storage pyarrow can reach."""
    from pyarrow import fs

    if "://" not in path:
        return fs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    storage, name = fs.FileSystem.from_uri(path)
    return storage.open_input_file(name)


def _read_ranges(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, start, length) in enumerate(zip(*(batch[c].to_pylist() for c in ("path", "block", "length")))):
                pos = 0
                with open_file(path) as file:
                    for lines in line_groups(file, start, start + size, length):
                        same = batch.take(pa.array([i] * len(lines), pa.int64())).drop_columns("length")
                        yield same.append_column("pos", pa.array(range(pos, pos + len(lines)), pa.int32())).append_column(
                            "value", pa.array(lines, pa.binary()))
                        pos += len(lines)

    return run


def placed_lines(files: DataFrame, range_bytes: int = RANGE_BYTES, *, whole: bool = False) -> DataFrame:
    """The lines of ``binaryFile`` rows exactly as stored, with their places.

    ``files`` has the columns path, length and content, and may have others,
    which are kept. Lines of a file are in order by (``block``, ``pos``), and
    the first one has (0, 0). Files over ``range_bytes`` are read in ranges of
    that size, spread over tasks, and may be of any length. Spark's own readers
    can't be used for them because they drop a byte-order mark.

    ``whole`` reads every file in one piece, up to Spark's limit of 2 GB. It saves
    the Python workers for ranges, which take their time in every small batch.
    """
    keep = [c for c in files.columns if c not in ("path", "length", "content", "modificationTime")]
    lines = F.posexplode(split_lines(F.col("content"))).alias("pos", "value")
    pieces = lambda some: some.select("path", *keep, F.lit(0).cast("bigint").alias("block"), lines)
    if whole:
        # A checkpoint counts the places where a plan names its source, so there
        # are two here too, and a stream can go on with either way of reading.
        return pieces(files).unionByName(pieces(files.where("false")))
    small = pieces(files.where(F.col("length") <= range_bytes))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")))
    ranges = files.where(F.col("length") > range_bytes).select("path", *keep, starts.alias("block"), "length")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranges.schema if f.name != "length")
    # A stated number of partitions, since adaptive execution would join ranges
    # into few tasks for their small rows.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = ranges.repartition(tasks, "path", "block").mapInArrow(_read_ranges(range_bytes), schema + ", pos int, value binary")
    return small.unionByName(large.withColumn("value", F.make_valid_utf8(F.col("value").cast("string"))))


def landed_sizes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Bytes of the largest file directly in the ``dt=`` folders, and of all of them; no content is read."""
    try:
        with session_conf(spark, FOLDER_TEXT):
            files = spark.read.format("binaryFile").option("basePath", folder).load(f"{folder}/dt=*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, 0
    found = files.agg(F.max("length"), F.sum("length")).first()
    return found[0] or 0, found[1] or 0


def lines_before(lines: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """How many lines come before each part of a text, as ``earlier``.

    Lines are counted per ``within`` and ``order``, and the counts summed up in
    that order within each text, so that no task sees all lines of a long one.
    """
    counts = lines.groupBy(*within, *order).agg(F.count("*").alias("lines"))
    running = F.sum("lines").over(Window.partitionBy(*within).orderBy(*order))
    return counts.withColumn("earlier", running - F.col("lines"))


def exact_lines_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    dated: bool = True,
    recursive: bool = False,
    with_path: bool = False,
    header: bool = False,
    only: Column | None = None,
    whole: bool = False,
) -> DataFrame:
    """Stream the lines of text files exactly as stored.

    Spark's line readers drop a UTF-8 byte-order mark at the start of a
    file; this reader keeps it. Files are listed as a ``binaryFile`` stream
    (one row per file, so intake caps and modification-time order work as
    for text). Large files are split over tasks, see ``placed_lines``.

    ``dated`` reads the files directly in ``dt=<value>`` folders and adds
    ``dt``; otherwise ``recursive`` reads every folder depth. With ``header``
    the first line of each file is not data. ``only`` is a condition on the
    files to read, such as one on their ``_metadata``. ``whole`` is for streams of
    many small batches without large files, see ``placed_lines``.
    """
    if dated:
        files = dated_file_stream(spark, folder, DATED_BINARY_SCHEMA, "binaryFile",
                                  max_files_per_trigger)
    else:
        files = file_stream(spark, folder, BINARY_SCHEMA, "binaryFile", max_files_per_trigger,
                            recursive=recursive)
    lines = placed_lines(files if only is None else files.where(only), whole=whole)
    if header:
        lines = lines.where((F.col("block") > 0) | (F.col("pos") > 0))
    return lines.select("value", *["dt"] * dated, *["path"] * with_path)


def read_exact_lines(spark: SparkSession, folder: str, dated: bool = True, with_path: bool = False,
                     with_place: bool = False, base: str | None = None) -> DataFrame:
    """Batch read of the lines under ``folder``, as ``exact_lines_stream`` cuts them.

    A folder written by a file sink is read through its commit log, so only
    committed files are seen. ``with_place`` adds ``block`` and ``pos``, which
    order the lines of a file. ``base`` is the root of the ``dt=`` folders where
    ``folder`` is a pattern.
    """
    with session_conf(spark, FOLDER_TEXT):
        files = spark.read.format("binaryFile").options(**{"basePath": base} if base else {}).load(folder)
    return placed_lines(files).select("value", *["dt"] * dated, *["path"] * with_path, *["block", "pos"] * with_place)
