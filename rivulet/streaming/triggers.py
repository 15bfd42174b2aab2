"""Triggers: a batch every N seconds, or everything available now."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Trigger:
    """``interval_secs`` N runs a batch every N seconds; 0 runs them back to
    back. ``available_now`` drains what is present in bounded batches (the
    source's own intake cap still applies) and stops."""

    interval_secs: float = 0
    available_now: bool = False

    @classmethod
    def every(cls, secs: int | str) -> "Trigger":
        text = str(secs).strip()
        if not (text.isascii() and text.isdigit()):
            raise ValueError(f"trigger interval {secs!r} is not a whole number of seconds")
        return cls(interval_secs=int(text))

    @classmethod
    def drain(cls) -> "Trigger":
        return cls(available_now=True)

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{round(self.interval_secs * 1000)} milliseconds")
