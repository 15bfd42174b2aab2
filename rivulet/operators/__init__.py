"""Stream operators: tokenising, the running word count, replay removal."""

from rivulet.operators.audit import partition_offsets
from rivulet.operators.dedup import drop_replays, drop_replays_for_good
from rivulet.operators.latency import delivery_latency
from rivulet.operators.lateness import lateness_by_topic
from rivulet.operators.retries import producer_retries
from rivulet.operators.sessions import activity_sessions
from rivulet.operators.wordcount import explode_tokens, word_counts

__all__ = [
    "activity_sessions",
    "delivery_latency",
    "drop_replays",
    "drop_replays_for_good",
    "explode_tokens",
    "lateness_by_topic",
    "partition_offsets",
    "producer_retries",
    "word_counts",
]
