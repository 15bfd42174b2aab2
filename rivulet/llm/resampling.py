"""Draws the documents of a corpus that read most like a target collection.

Texts are described by their words and pairs of words, hashed into buckets. How
much more frequent a bucket is in the target than in the corpus is its gain,
and a document's mean gain its weight. Random noise of the right shape
(Gumbel's) added to the weights makes the highest scores a sample without
replacement that follows the weights.

Documents are ranked by parallel sorting by regular sampling. Each task sorts
its own documents and hands in some at regular steps; these give the scores
that split the order into segments of about the same size. Segments are
exchanged and sorted apart, and the sizes of earlier segments give exact ranks.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.texts import text_blocks, word_spans

BUCKETS = 10_000
# Most segments that documents are ranked in: the driver sees at most twice as
# many samples from each of as many tasks.
MOST_SEGMENTS = 512

_ALL = np.uint32(0xFFFFFFFF)
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@functools.cache
def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _append(states: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = 64) -> np.ndarray:
    """CRC states after each word's bytes, all words a byte at a time.

    States are kept without the final inversion. The few words over ``longest``
    bytes are left to zlib.
    """
    table, sizes = _crc_table(), ends - starts
    order = np.argsort(-np.minimum(sizes, longest + 1), kind="stable")
    long = order[: np.count_nonzero(sizes > longest)]
    order = order[len(long) :]
    state, at = states[order], starts[order]
    going = len(order) - np.cumsum(np.bincount(sizes[order], minlength=longest + 1))
    for step, n in enumerate(going[going > 0].tolist()):
        state[:n] = table[(state[:n] ^ data[at[:n] + step]) & np.uint32(0xFF)] ^ state[:n] >> np.uint32(8)
    out = np.empty_like(states)
    out[order] = state
    for i in long.tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]], int(states[i] ^ _ALL)) ^ 0xFFFFFFFF
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word, that of the word with the next one, and where each text's words begin.

    The last word of a text has the bucket -1 for its pair.
    """
    data = np.frombuffer(data.tobytes().translate(_FOLD), np.uint8)
    starts, ends, bounds = word_spans(data, offsets, _GAPS)
    words = _append(np.full(len(starts), _ALL), data, starts, ends)
    pairs = np.full(len(starts), -1, np.int64)
    follows = np.ones(len(starts), bool)
    follows[bounds[1:][np.diff(bounds) > 0] - 1] = False
    first = np.flatnonzero(follows)
    spaced = _crc_table()[(words[first] ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ words[first] >> np.uint32(8)
    pairs[first] = (_append(spaced, data, starts[first + 1], ends[first + 1]) ^ _ALL) % buckets
    return ((words ^ _ALL) % buckets).astype(np.int64), pairs, bounds


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                words, pairs, _ = feature_buckets(data, offsets, buckets)
                counts += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    counted = texts.mapInArrow(_count(buckets), "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    counts = np.zeros(buckets, np.int64)
    for bucket, features in counted.collect():  # at most one row for each bucket
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_corpus, all_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.append(gains, 0)  # -1: no pair
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                words, pairs, bounds = feature_buckets(data, offsets, len(gains))
                sums = np.concatenate([[0], np.cumsum(table[words] + table[pairs])])
                features = np.maximum(2 * np.diff(bounds) - 1, 0)
                weights = (sums[bounds[1:]] - sums[bounds[:-1]]) // np.maximum(features, 1)
                yield pa.record_batch([batch["doc_id"][first:last], pa.array(features), pa.array(weights)],
                                      ["doc_id", "n_features", "weight"])

    return run


def _sample(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a sorted run at regular steps, between ``most`` and twice as many of a long run."""
        scores, ids, step, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, 0
        for batch in batches:
            taken = np.arange(-seen % step, batch.num_rows, step)
            seen += batch.num_rows
            columns = (batch[name].to_numpy(zero_copy_only=False) for name in ("score", "doc_id"))
            scores, ids = (np.concatenate([old, new[taken]]) for old, new in zip((scores, ids), columns))
            while len(scores) > 2 * most:
                scores, ids, step = scores[::2], ids[::2], 2 * step
        yield pa.record_batch([pa.array(scores), pa.array(ids), pa.array(np.full(len(ids), step))], ["score", "doc_id", "step"])

    return run


def _assign(scores: np.ndarray, ids: np.ndarray):
    """Put each row in the segment that begins at the last splitter not after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (batch[name].to_numpy(zero_copy_only=False) for name in ("score", "doc_id"))
            score, doc_id = (np.concatenate(pair) for pair in zip((scores, ids), own))
            order = np.lexsort((doc_id, -score))  # stable: a splitter stands before rows equal to it
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < len(ids))
            yield batch.append_column("segment", pa.array(segment[len(ids) :]))

    return run


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 1, by descending ``score`` and then ascending ``doc_id``.

    Both are longs and never null. Rows equal in both are ranked in any order.
    """
    spark = rows.sparkSession
    segments = max(1, min(MOST_SEGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    runs = rows.select("score", "doc_id").coalesce(segments).sortWithinPartitions(F.desc("score"), "doc_id")
    samples = runs.mapInArrow(_sample(segments), "score long, doc_id long, step long").toArrow()
    score, doc_id, step = (samples[name].to_numpy() for name in ("score", "doc_id", "step"))
    order = np.lexsort((doc_id, -score))
    reached = np.cumsum(step[order])
    cuts = order[np.searchsorted(reached, np.arange(1, segments) * (reached[-1] / segments))] if len(order) else order
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", segment long"
    placed = rows.mapInArrow(_assign(score[cuts], doc_id[cuts]), schema)
    sizes = dict(placed.groupBy("segment").count().collect())  # at most one row for each segment
    starts, total = [], 0
    for segment in range(segments + 1):
        starts.append(total)
        total += sizes.get(segment, 0)
    within = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id")
    start = F.get(F.lit(np.array(starts, np.int64)), F.col("segment").cast("int"))
    return placed.withColumn("rank", start + F.row_number().over(within)).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those most like the ``target`` texts being likelier.

    Returns for every document: doc_id, n_features (its words and pairs of
    words, repeats counted), weight, score, and rank: 1, 2, 3... for the drawn
    ones in order of their scores, null for the rest. Only documents with at
    least ``least_words`` words are drawn. A-Z count as a-z; words are runs of
    letters, digits and characters beyond ASCII. A null or empty text has no
    features and the weight 0. The noise depends on the seed and the id alone,
    so reruns agree and rows with the same id share it; a null id has one of
    its own and is never drawn. Other columns are left out, and an empty table
    gives no rows. The target has its texts in the column ``text_col`` too.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs.select("text"), buckets),
                         bucket_counts(target.select(F.col(text_col).alias("text")), buckets))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(docs.mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")
    eligible = (F.col("n_features") >= 2 * least_words - 1) & F.col("doc_id").isNotNull() & (F.col("n_features") > 0)
    wanted = scored.where(eligible).count() * percent // 100
    result = ranked(scored.where(eligible)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return result.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts and draw a quarter of them."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
