"""Packs the token ids of documents into training sequences of a fixed length.

A document fills whole sequences as long as it can; what remains of it, less
than one sequence, is packed with the remainders of other documents. For each
window, dynamic programming over a bitset of reachable sums picks the remaining
lengths that together with the longest one come closest to its capacity. Since
only lengths matter, a choice is repeated for as long as the lengths last: the
whole plan comes from a histogram of lengths, and its size depends on the
length of a sequence and not on the number of documents. Every document then
finds its place from its rank among those of its length.
"""

from __future__ import annotations

import collections
import itertools
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.packed import library_encoder
from rivulet.llm.tables import stored
from rivulet.llm.texts import text_blocks

SEQUENCE = 1024
# Most tokens of padding for which a window keeps its documents whole.
SLACK = 8

_RANKS = 44  # bits for the rank of a document among those of its length


def fullest(counts: Mapping[int, int], room: int) -> collections.Counter:
    """How many of each length to take for the largest sum that fits the room."""
    most, reached, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, size = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... at a time
            size = min(size, left)
            steps.append((length, size, reached))
            reached |= reached << length * size & most
            left, size = left - size, size * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, collections.Counter()
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += size
            total -= length * size
    return chosen


@dataclass(frozen=True)
class Plan:
    """Where remainders go, as positions in sequences laid end to end.

    A run of documents of one length begins at ``keys`` (length and rank); each
    ``together`` of them lie side by side, and each such group ``apart`` tokens
    after the one before.
    """

    keys: np.ndarray
    positions: np.ndarray
    together: np.ndarray
    apart: np.ndarray
    size: int
    whole: int  # position of the first whole sequence of a long document
    ends: np.ndarray  # places after ``whole sequences`` at which the last, shorter ones begin

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The positions of remainders, given their lengths and ranks."""
        keys = lengths << _RANKS | ranks
        run = np.maximum(np.searchsorted(self.keys, keys, "right") - 1, 0)
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        group, member = np.divmod(keys - self.keys[run], self.together[run])
        return self.positions[run] + group * self.apart[run] + member * lengths

    def sequence(self, positions: np.ndarray) -> np.ndarray:
        """The number of the sequence that holds a position."""
        full = self.ends[0] // self.size
        return np.where(positions < self.ends[0], positions // self.size,
                        full + np.searchsorted(self.ends, positions, "right") - 1)

    def start(self, sequences: np.ndarray) -> np.ndarray:
        """The position at which a sequence begins."""
        short = np.maximum(sequences - self.ends[0] // self.size, 0)
        return np.where(short > 0, self.ends[short], sequences * self.size)


def plan_windows(counts: Mapping[int, int], whole: int = 0, size: int = SEQUENCE, slack: int = SLACK) -> Plan:
    """Plan the packing of remainders, given how many there are of each length.

    ``whole`` sequences are left free for long documents. Remainders that no
    choice brings within ``slack`` tokens of a full window are laid end to end
    and cut where a window ends; the last few tokens fill sequences whose
    lengths are powers of two, so they need no padding.
    """
    left = {n: c for n, c in counts.items() if c}
    used, runs, loose, position = collections.Counter(), [], [], 0
    while left:
        longest = max(left)
        chosen = fullest(left | {longest: left[longest] - 1}, size - longest)
        chosen[longest] += 1
        if sum(n * c for n, c in chosen.items()) < size - slack:
            loose.append((longest, left.pop(longest)))
            continue
        repeats, at = min(left[n] // c for n, c in chosen.items()), position
        for length, together in chosen.items():
            runs.append((length << _RANKS | used[length], at, together, size))
            at += length * together
            used[length] += together * repeats
            left[length] -= together * repeats
            if not left[length]:
                del left[length]
        position += repeats * size
    first_whole, position = position, position + whole * size
    for length, count in loose:
        runs.append((length << _RANKS | used[length], position, 1, length))
        position += length * count
    rest = position % size
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    ends = np.array(list(itertools.accumulate(powers, initial=position - rest)), np.int64)
    keys, positions, together, apart = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(keys, positions, together, apart, size, first_whole, ends)


def _encode(tokenizer: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        seen, wholes = np.zeros(size, np.int64), 0
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                ids, bounds = encoder.encode(data, offsets)
                ids, bounds = np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))
                tokens = np.diff(bounds)
                whole, rest = np.divmod(tokens, size)
                order = np.argsort(rest, kind="stable")
                ordered = rest[order]
                rank = np.empty_like(rest)
                rank[order] = seen[ordered] + np.arange(len(rest)) - np.searchsorted(ordered, ordered)
                seen += np.bincount(rest, minlength=size)
                earlier = wholes + np.cumsum(whole) - whole
                wholes += int(whole.sum())
                yield pa.record_batch(
                    [batch["doc_id"][first:last], pa.array(tokens), _cut(ids, bounds),
                     pa.array(np.full(last - first, part, np.int32)), pa.array(rest), pa.array(rank), pa.array(whole), pa.array(earlier)],
                    ["doc_id", "doc_tokens", "ids", "part", "rest", "rank", "whole", "earlier"])

    return run


def _cut(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids between each two bounds as binary values, without copying them."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])


def _lay_out(plan: Plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch[name].to_numpy(zero_copy_only=False).astype(np.int64)
            tokens, rest = column("doc_tokens"), column("rest")
            # Two stretches a document: its whole sequences, then its remainder.
            begin = np.column_stack([plan.whole + column("earlier") * plan.size, plan.places(rest, column("rank"))]).ravel()
            length = np.column_stack([tokens - rest, rest]).ravel()
            document = np.repeat(np.arange(len(tokens)), 2)[length > 0]
            begin, length = begin[length > 0], length[length > 0]
            first = plan.sequence(begin)
            pieces = plan.sequence(begin + length - 1) - first + 1
            stretch = np.repeat(np.arange(len(begin)), pieces)
            sequence = first[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(begin[stretch], plan.start(sequence))
            end = np.minimum((begin + length)[stretch], plan.start(sequence + 1))
            document, size = document[stretch], end - start
            cuts = np.concatenate([[0], np.cumsum(size)])
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4")
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(document)), pa.array(cuts[:-1] - (np.cumsum(tokens) - tokens)[document]),
                 pa.array(size), _cut(ids, cuts), pa.array(tokens[document]), pa.array(sequence),
                 pa.array(start - plan.start(sequence))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, slack: int = SLACK, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and pack them into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: doc_id, start (its place in the
    document's tokens), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id (from 0 without gaps) and offset in that sequence.
    Every token is in exactly one piece. A sequence is full but for at most
    ``slack`` tokens, or its length is a power of two. Each document ends with
    ``end_id``, so a null or empty text has one token. A null id stays null,
    repeated rows are packed each, other columns are left out, and an empty
    table gives no pieces.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = stored(docs.mapInArrow(
        _encode(tokenizer, end_id, size), "doc_id long, doc_tokens long, ids binary, part int, rest long, rank long, "
        "whole long, earlier long"), "encoded")
    # One row for each part of the table and length of a remainder.
    parts = encoded.groupBy("part", "rest").agg(F.count("*").alias("documents"), F.sum("whole").alias("wholes"))
    lengths = parts.groupBy("rest").agg(F.sum("documents"), F.sum("wholes")).collect()  # at most ``size`` rows
    plan = plan_windows({rest: count for rest, count, _ in lengths if rest}, sum(wholes for *_, wholes in lengths), size, slack)
    earlier = (Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    wholes = parts.groupBy("part").agg(F.sum("wholes").alias("wholes")).select("part", before("wholes", Window).alias("part_wholes"))
    ranks = parts.select("part", "rest", before("documents", Window.partitionBy("rest")).alias("part_rank"))
    placed = encoded.join(ranks.join(wholes, "part"), ["part", "rest"]).select(
        "doc_id", "doc_tokens", "ids", "rest", (F.col("rank") + F.col("part_rank")).alias("rank"),
        (F.col("earlier") + F.col("part_wholes")).alias("earlier"))
    return placed.mapInArrow(_lay_out(plan), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and list the pieces with the checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
