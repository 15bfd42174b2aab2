"""Console sink: prints each micro-batch on the driver's standard output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rivulet.sinks.base import Target


@dataclass(frozen=True)
class ConsoleTarget(Target):
    num_rows: int = 20
    truncate: bool = True

    name = "console"
    modes = ("append", "update", "complete")

    def _print(self, batch: DataFrame, batch_id: int) -> None:
        """Only the printed rows go to the driver. The count makes every
        partition run, which a running aggregate needs to keep its state."""
        batch.persist()
        try:
            print(f"Batch {batch_id}: {batch.count()} rows")
            batch.show(self.num_rows, self.truncate)
        finally:
            batch.unpersist()

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._print)
