"""The sink interface shared by all targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

OUTPUT_MODES = ("append", "update", "complete")


def normal_mode(mode: str) -> str:
    """Output mode in lower case; unknown names are refused."""
    m = (mode or "").strip().lower()
    if m not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {mode!r}; use one of {', '.join(OUTPUT_MODES)}")
    return m


class Target:
    """Where a stream's rows go.

    ``modes`` lists the output modes the sink accepts. ``check`` refuses a
    stream the sink cannot take, before the query starts. ``writer`` returns
    the configured ``DataStreamWriter``; ``launch`` starts it.
    """

    name = "target"
    modes: tuple[str, ...] = ("append",)

    def check(self, df: DataFrame, mode: str) -> None:
        if mode not in self.modes:
            raise ValueError(
                f"the {self.name} sink does not take {mode} output; it takes "
                f"{', '.join(self.modes)}"
            )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Encoding applied to the rows before they are written."""
        return df

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        raise NotImplementedError

    def launch(self, writer: DataStreamWriter, mode: str) -> StreamingQuery:
        return writer.start()
