"""File sink: appends each micro-batch as files in the chosen format.

The file sink keeps a commit log under ``_spark_metadata``, so a reader of
the output folder sees only committed files and a replayed batch is not
written twice. It takes append output only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from rivulet.sinks.base import Target


def check_text_rows(df: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Refuse rows that are not exactly one string column for a text folder."""
    data = [f for f in df.schema.fields if f.name not in set(partition_by)]
    if len(data) != 1 or not isinstance(data[0].dataType, StringType):
        shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data) or "no columns"
        raise ValueError(
            f"a text folder takes exactly one string column, not ({shape}); "
            "choose another format or project one string column"
        )


@dataclass(frozen=True)
class FileTarget(Target):
    path: str
    fmt: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    name = "file"
    modes = ("append",)

    def check(self, df: DataFrame, mode: str) -> None:
        Target.check(self, df, mode)
        if self.fmt.lower() == "text":
            check_text_rows(df, self.partition_by)

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        w = df.writeStream.format(self.fmt).option("path", self.path)
        for key, value in self.options.items():
            w = w.option(key, value)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        return w
