"""Kafka source settings.

The settings are built apart from ``load()`` so they can be checked without a
broker. Client properties given as ``kafka-option-X`` become ``kafka.X`` and
are applied last, so they may replace the bootstrap servers. Settings hide
their values from ``repr`` because client properties often hold
credentials.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def client_properties(options: Mapping[str, str]) -> dict[str, str]:
    """``kafka.X`` properties from options named ``kafka-option-X``."""
    prefix = "kafka-option-"
    return {
        "kafka." + name[len(prefix):]: value
        for name, value in options.items()
        if name.startswith(prefix)
    }


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka subscription: servers, topics, starting offsets."""

    bootstrap_servers: str
    subscribe: str
    starting_offsets: str
    fail_on_data_loss: str = "true"
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_offsets_per_trigger: int | None = None
    include_headers: bool = False

    def settings(self) -> dict[str, str]:
        """Reader options in the order they are applied; later ones win.

        ``max_offsets_per_trigger`` caps the records of one batch, the
        intake cap a broker stream needs as much as a file stream does.
        """
        out = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.subscribe,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": self.fail_on_data_loss,
        }
        if self.max_offsets_per_trigger is not None:
            if int(self.max_offsets_per_trigger) < 1:
                raise ValueError("max_offsets_per_trigger must be at least 1")
            out["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        if self.include_headers:
            out["includeHeaders"] = "true"
        out.update(client_properties(self.client_options))
        return out

    def __repr__(self) -> str:
        return f"KafkaSource(subscribe={self.subscribe!r}, settings=<hidden>)"

    def load(self, spark: SparkSession) -> DataFrame:
        """Open the stream; fails loudly when the Kafka connector is missing."""
        return spark.readStream.format("kafka").options(**self.settings()).load()
