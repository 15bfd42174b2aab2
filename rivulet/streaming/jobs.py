"""The two continuous jobs: a plain copy and a running word count.

Both check everything that can be checked before the stream starts: the
output mode against the job and the sink, the sink's shape rules (a text
folder takes one string column), a missing target table, and the type of
the text expression. A refused job writes no file and leaves no checkpoint.

Legal output modes follow Spark's rules for the job and the sink's own:

- copy: append; update where the sink takes it (Kafka, console), where it
  emits exactly what append emits;
- word count: update (Kafka, console, merge targets) or complete (Kafka,
  tables, console). Append is refused: an aggregate without a watermark
  never finalises a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.wordcount import word_counts
from rivulet.sinks.base import Target, normal_mode
from rivulet.streaming.runs import session_conf
from rivulet.streaming.triggers import Trigger

COPY_MODES = ("append", "update")
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
COUNT_MODES = ("update", "complete")


def legal_modes(job: str, target: Target) -> tuple[str, ...]:
    """Output modes that ``job`` ("copy" or "wordcount") can use with ``target``."""
    job_modes = COPY_MODES if job == "copy" else COUNT_MODES
    return tuple(m for m in job_modes if m in target.modes)


def _check_mode(job: str, mode: str, target: Target) -> str:
    mode = normal_mode(mode)
    allowed = legal_modes(job, target)
    if mode not in allowed:
        works = ", ".join(allowed) if allowed else "none"
        raise ValueError(
            f"the {job} job cannot write {mode} output to the {target.name} sink "
            f"(modes that work with it: {works})"
        )
    return mode


def start_stream(
    df: DataFrame,
    target: Target,
    checkpoint: str,
    mode: str,
    trigger: Trigger,
    name: str | None = None,
    confs: dict | None = None,
) -> StreamingQuery:
    target.check(df, mode)
    rows = target.prepare(df)
    writer = target.writer(rows, mode).outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = trigger.apply(writer)
    with session_conf(df.sparkSession, confs or {}):
        return target.launch(writer, mode)


def copy_stream(
    source: DataFrame,
    target: Target,
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger = Trigger(),
    name: str | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Move every row of ``source`` to ``target`` with no transform but the
    sink's encoding, and return the running query.

    ``state_store`` picks the state store for a source that carries state,
    such as one with replays removed (``"rocksdb"`` keeps it on disk).
    """
    mode = _check_mode("copy", output_mode, target)
    return start_stream(source, target, checkpoint, mode, trigger, name, _state_confs(None, state_store))


def count_words(
    source: DataFrame,
    text_expression: str,
    target: Target,
    checkpoint: str,
    output_mode: str = "update",
    trigger: Trigger = Trigger(),
    state_partitions: int | None = None,
    name: str | None = None,
    state_store: str | None = None,
    carried: DataFrame | None = None,
) -> StreamingQuery:
    """Keep a running ``(word, count)`` over the tokens of ``text_expression``.

    ``state_partitions`` sets the shuffle partitions, and so the number of
    state stores, for a new checkpoint (default: the session's
    ``spark.sql.shuffle.partitions``); Spark keeps the first value for the
    checkpoint's life. Size it to the vocabulary: each partition holds its
    share of the distinct words. ``state_store="rocksdb"`` keeps the state
    on local disk instead of the executor heap, for vocabularies too large
    for memory. ``carried`` is a stream of ``(word, count)`` to start from, see
    ``rivulet.jobs.handover``.
    """
    mode = _check_mode("wordcount", output_mode, target)
    counts = word_counts(source, text_expression, carried)
    confs = _state_confs(state_partitions, state_store)
    return start_stream(counts, target, checkpoint, mode, trigger, name, confs)


def _state_confs(state_partitions: int | None, state_store: str | None) -> dict:
    """Session confs that a new checkpoint freezes: state partitions and store."""
    confs = {}
    if state_partitions:
        confs["spark.sql.shuffle.partitions"] = state_partitions
    if state_store is not None:
        if state_store not in STATE_STORES:
            raise ValueError(f"unknown state store {state_store!r}; use {', '.join(STATE_STORES)}")
        confs["spark.sql.streaming.stateStore.providerClass"] = STATE_STORES[state_store]
    return confs
