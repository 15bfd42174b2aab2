"""Kafka sink, and a message folder that holds what it would publish.

``KafkaTarget`` publishes every row to one topic as a keyless message. With
``encoding="json"`` the value is the whole row as one JSON object (see
``rivulet.functions.json``); with ``encoding="raw"`` the row's ``value``
column is sent as it is (text feeds do this), with an optional ``headers``
column as the message headers. Settings are built apart from ``start()``
and hide their values from ``repr``.

``MessageFolderTarget`` writes the same messages (topic, key, value,
headers and the batch time) as Parquet files, for runs without a broker or
for keeping a durable copy of a topic's traffic. Every output mode is
written per batch, into ``batch=<id>`` folders with overwrite: a replayed
batch replaces its first attempt, and a reader that already took the first
attempt sees it again, which is the broker's at-least-once delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.json import row_to_json
from rivulet.sinks.base import Target
from rivulet.sources.kafka import client_properties

HEADERS_TYPE = "array<struct<key:string,value:binary>>"
MESSAGE_SCHEMA = f"topic string, key binary, value binary, headers {HEADERS_TYPE}, timestamp timestamp"
# As read back from a message folder: the batch id comes from folder names.
MESSAGE_FOLDER_SCHEMA = MESSAGE_SCHEMA + ", batch bigint"


def message_payload(df: DataFrame, encoding: str = "json") -> DataFrame:
    """Rows as message values: the whole row as a JSON object, or the
    ``value`` column as it is (with a ``headers`` column kept if present)."""
    if encoding == "json":
        return df.select(row_to_json(*[F.col(f"`{c}`") for c in df.columns]).alias("value"))
    if encoding == "raw":
        if "value" not in df.columns or set(df.columns) - {"value", "headers"}:
            raise ValueError("raw messages need a value column and at most a headers column")
        return df.select("value", *(["headers"] if "headers" in df.columns else []))
    raise ValueError(f"unknown message encoding {encoding!r}")


@dataclass(frozen=True)
class KafkaTarget(Target):
    bootstrap_servers: str
    topic: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    encoding: str = "json"

    name = "kafka"
    modes = ("append", "update", "complete")

    def settings(self) -> dict[str, str]:
        """Writer options in the order applied; client properties last."""
        out = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic}
        out.update(client_properties(self.client_options))
        return out

    def __repr__(self) -> str:
        return f"KafkaTarget(topic={self.topic!r}, settings=<hidden>)"

    def prepare(self, df: DataFrame) -> DataFrame:
        return message_payload(df, self.encoding)

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        return df.writeStream.format("kafka").options(**self.settings())


@dataclass(frozen=True)
class MessageFolderTarget(Target):
    path: str
    topic: str
    encoding: str = "json"

    name = "message folder"
    modes = ("append", "update", "complete")

    def prepare(self, df: DataFrame) -> DataFrame:
        payload = message_payload(df, self.encoding)
        headers = F.col("headers") if "headers" in payload.columns else F.lit(None)
        return payload.select(
            F.lit(self.topic).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            headers.cast(HEADERS_TYPE).alias("headers"),
            F.current_timestamp().alias("timestamp"),
        )

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._write_batch)


def read_messages(spark, path: str) -> DataFrame:
    """All messages in a message folder, as a batch."""
    return spark.read.schema(MESSAGE_FOLDER_SCHEMA).parquet(path).select(
        "topic", "key", "value", "headers", "timestamp"
    )
