"""Stream sinks, each stating the output modes it can take."""

from rivulet.sinks.base import Target
from rivulet.sinks.catalog import CatalogSpec
from rivulet.sinks.console import ConsoleTarget
from rivulet.sinks.files import FileTarget
from rivulet.sinks.kafka import KafkaTarget, MessageFolderTarget
from rivulet.sinks.tables import TableTarget, UpsertTableTarget

__all__ = [
    "CatalogSpec",
    "ConsoleTarget",
    "FileTarget",
    "KafkaTarget",
    "MessageFolderTarget",
    "TableTarget",
    "Target",
    "UpsertTableTarget",
]
