"""Table sinks: append to, rewrite, or merge into a table addressed by name.

``TableTarget`` never creates its table: a missing table is refused before
the stream starts. Append output goes through ``toTable``, whose commit log
makes each batch land once. Complete output replaces the table's content
with the whole result after each batch (an overwrite, so a replayed batch
leaves the same content).

``UpsertTableTarget`` keeps a keyed table and merges each batch's rows into
it: a present key takes the new row, a new key is added, untouched keys stay.
The rows are partitioned by a hash bucket of the key, and a batch rewrites only
the buckets its keys fall in, so the cost of a batch follows the buckets it
touched rather than the size of the table. Readers move from one batch's
content to the next in a single step.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sinks.base import Target


def require_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        raise ValueError(f"target table {name} does not exist; create it before starting")


FILE_FORMATS = ("parquet", "orc", "csv", "json", "text", "avro")


def _detail(spark: SparkSession, table: str, name: str) -> str:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == name).first()
    return row["data_type"] if row else ""


def refuse_hiding(spark: SparkSession, table: str) -> None:
    """Refuse to append to a table of files whose rows the stream would hide.

    A stream keeps a log of the files it commits to a plain file table, and
    readers then ignore every file that isn't in it. Table formats with their
    own log keep their rows.
    """
    if _detail(spark, table, "Provider").lower() not in FILE_FORMATS or spark.table(table).isEmpty():
        return
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{_detail(spark, table, 'Location').rstrip('/')}/_spark_metadata")
    if not log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"table {table} holds rows that no stream wrote; appending to it would hide them from readers")


@dataclass(frozen=True)
class TableTarget(Target):
    """A table given by name, or by path (a value holding ``/``) in the
    table format ``path_format``, which is then written through that
    format's own sink."""

    table: str
    path_format: str = "iceberg"

    name = "table"
    modes = ("append", "complete")

    @property
    def by_path(self) -> bool:
        return "/" in self.table

    def check(self, df: DataFrame, mode: str) -> None:
        Target.check(self, df, mode)
        if not self.by_path:
            require_table(df.sparkSession, self.table)
            if mode == "append":
                refuse_hiding(df.sparkSession, self.table)

    def _replace(self, batch: DataFrame, batch_id: int) -> None:
        columns = batch.sparkSession.table(self.table).columns
        batch.select(*columns).write.insertInto(self.table, overwrite=True)

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        if self.by_path:
            return df.writeStream.format(self.path_format).option("path", self.table)
        if mode == "complete":
            return df.writeStream.foreachBatch(self._replace)
        return df.writeStream

    def launch(self, writer: DataStreamWriter, mode: str) -> StreamingQuery:
        if self.by_path or mode == "complete":
            return writer.start()
        return writer.toTable(self.table)


BUCKETS_PROPERTY = "upsert.buckets"


def rows_table(table: str) -> str:
    """The table that holds all versions of the rows of an upsert table."""
    return f"{table}_rows"


def create_upsert_table(
    spark: SparkSession, table: str, schema: str, location: str
) -> None:
    """Create the empty table an ``UpsertTableTarget`` merges into.

    Its rows lie in ``<table>_rows``, a Parquet table partitioned by bucket and
    version; ``table`` itself is a view that names the current version of each
    bucket.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {rows_table(table)} ({schema}, bucket int, version string) "
        f"USING parquet PARTITIONED BY (bucket, version) LOCATION '{location}'"
    )
    if not spark.catalog.tableExists(table):
        _show_versions(spark, table, {}, None)


def _in_versions(versions: Mapping[int, str]) -> str:
    """A condition on the partition columns, so other versions aren't read."""
    named = ", ".join(f"'{bucket}/{version}'" for bucket, version in sorted(versions.items()))
    return f"concat_ws('/', bucket, version) IN ({named})" if versions else "false"


def _show_versions(spark: SparkSession, table: str, versions: Mapping[int, str], deleted: str | None) -> None:
    """Let ``table`` show these versions of its buckets from now on, in one step."""
    columns = ", ".join(f"`{c}`" for c in spark.table(rows_table(table)).columns[:-2])
    left_out = f" AND ({deleted}) IS NOT TRUE" if deleted else ""
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {rows_table(table)} "
              f"WHERE {_in_versions(versions)}{left_out}")


@dataclass(frozen=True)
class UpsertTableTarget(Target):
    """Merge each batch into a table keyed by one or more columns.

    A batch's rows replace the rows of their keys. With ``newest``, a batch may
    hold several rows for a key, in any order, and the row with the largest
    value in that column wins, whether it was stored before or comes later.
    Rows that meet the SQL condition ``deleted`` are kept, so that an older row
    can't bring their key back, but readers don't see them.

    The buckets that a batch touches are written as new partitions, which no
    reader looks at until the view ``table`` is pointed at them, all at once: a
    reader sees all of a batch's changes or none. Replaying a batch merges the
    same rows again and leaves the same content. Superseded partitions stay for
    readers that began with them until ``kept_versions`` newer ones replaced
    them; then this target removes those that it wrote itself.
    """

    table: str
    key: str | Sequence[str]
    buckets: int = 64
    kept_versions: int = 3
    newest: str | None = None
    deleted: str | None = None
    _written: dict = field(default_factory=dict, compare=False, repr=False)

    name = "upsert table"
    modes = ("update",)

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def check(self, df: DataFrame, mode: str) -> None:
        Target.check(self, df, mode)
        require_table(df.sparkSession, self.table)
        require_table(df.sparkSession, rows_table(self.table))
        self._remember_buckets(df.sparkSession)

    def _remember_buckets(self, spark: SparkSession) -> None:
        """Keep the number of buckets with the table and refuse another one,
        under which a key would be looked for in the wrong bucket."""
        rows = rows_table(self.table)
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {rows}").collect()}
        known = properties.get(BUCKETS_PROPERTY)
        if known is None:
            spark.sql(f"ALTER TABLE {rows} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{self.buckets}')")
        elif int(known) != self.buckets:
            raise ValueError(f"table {self.table} has {known} buckets, not {self.buckets}")

    def versions(self, spark: SparkSession) -> dict[int, str]:
        """The version of each bucket that readers see."""
        shown = re.findall(r"'(\d+)/([\w-]+)'", _detail(spark, self.table, "View Text"))
        return {int(bucket): version for bucket, version in shown}

    def _merged(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        if self.newest is None:
            kept = stored.join(updates.select(*self.keys), self.keys, "left_anti")
            return kept.unionByName(updates)
        together = stored.unionByName(updates)
        winner = F.max_by(F.struct(*together.columns), self.newest).alias("row")
        return together.groupBy(*self.keys).agg(winner).select("row.*")

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch of rows into the table."""
        spark, rows = updates.sparkSession, rows_table(self.table)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        keyed = updates.withColumn("bucket", bucket).persist()
        try:
            # At most ``buckets`` small ints; as constants they keep the scan of
            # the table to the partitions that this batch replaces.
            touched = [r.bucket for r in keyed.select("bucket").distinct().collect()]
            if not touched:
                return
            versions = self.versions(spark)
            spark.catalog.refreshTable(rows)
            stored = spark.table(rows).where(_in_versions({b: v for b, v in versions.items() if b in touched})).drop("version")
            version = f"{batch_id}-{uuid.uuid4().hex[:8]}"
            merged = self._merged(stored, keyed.select(*stored.columns))
            merged.select(*stored.columns, F.lit(version).alias("version")).write.insertInto(rows)
        finally:
            keyed.unpersist()
        _show_versions(spark, self.table, versions | dict.fromkeys(touched, version), self.deleted)
        self._remove_superseded(spark, version, touched)

    def _remove_superseded(self, spark: SparkSession, version: str, touched: list[int]) -> None:
        """Remove partitions of this target's earlier batches that nobody should still read."""
        old = []
        for bucket in touched:
            own = self._written.setdefault(bucket, [])
            own.append(version)
            while len(own) > max(1, self.kept_versions):
                old.append((bucket, own.pop(0)))
        if not old:
            return
        rows = rows_table(self.table)
        location = _detail(spark, rows, "Location").rstrip("/")
        spark.sql(f"ALTER TABLE {rows} DROP IF EXISTS " + ", ".join(f"PARTITION (bucket={b}, version='{v}')" for b, v in old))
        for bucket, gone in old:
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/bucket={bucket}/version={gone}")
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.merge)
