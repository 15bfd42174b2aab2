"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are rotated at random and dealt to lists by their nearest centre. A
query scans the lists nearest to it in blocks of columns: after each block a
hypothesis test on the partial distance abandons the candidates that are very
unlikely to come among the nearest. What is left is measured exactly on the
original vectors.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

# Vectors that centres and the number of lists to scan are fitted on.
FIT_ROWS = 20_000
# At most this many lists, so that the centres stay small.
MOST_LISTS = 4096
# Rows of a list that one task scans at a time.
LIST_BLOCK = 1 << 16
COLUMNS = 16
# How sure a candidate's abandonment must be, in standard deviations.
CARE = 2.5


@dataclasses.dataclass
class Lists:
    """Centres of lists in rotated space, and how many lists a query scans."""

    rotation: np.ndarray
    centres: np.ndarray
    scanned: int


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def fit_lists(sample: np.ndarray, rows: int, k: int, wanted: float = 0.97) -> Lists:
    """Centres by k-means, and the fewest lists that hold ``wanted`` of the sample's neighbours."""
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    sample = sample @ rotation
    count = int(min(MOST_LISTS, max(1, math.isqrt(rows) // 4), max(1, len(sample) // 8)))
    centres = sample[random.choice(len(sample), count, replace=False)]
    for _ in range(8):
        own = _squares(sample, centres).argmin(1)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    own = _squares(sample, centres).argmin(1)
    asked = sample[random.choice(len(sample), min(400, len(sample)), replace=False)]
    near = np.argsort(_squares(asked, sample), axis=1)[:, 1 : k + 1]
    turn = np.argsort(np.argsort(_squares(asked, centres), axis=1), axis=1)
    turns = np.take_along_axis(turn, own[near], 1).ravel()
    return Lists(rotation, centres, int(np.quantile(turns, wanted)) + 1 if len(turns) else 1)


def _scan(rows: np.ndarray, turned: np.ndarray, ids: np.ndarray, query: np.ndarray, query_turned: np.ndarray,
          query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest rows of one list to one query, each id once: places and exact distances.

    A list that holds k other ids gives k rows, whatever the test abandons.
    """
    width = turned.shape[1]
    first = np.sort(np.unique(ids[: 8 * k], return_index=True)[1])
    first = first[ids[first] != query_id]
    limit, kept = np.inf, first[:0]
    if len(first) >= k:
        far = ((turned[first] - query_turned) ** 2).sum(1)
        nearest = np.argpartition(far, k - 1)[:k]
        limit, kept = far[nearest].max(), first[nearest]
    live, sums = np.flatnonzero(ids != query_id), 0.0
    for start in range(0, width, COLUMNS):
        end = min(width, start + COLUMNS)
        sums = sums + ((turned[live, start:end] - query_turned[start:end]) ** 2).sum(1)
        bound = limit * (1 + 1e-9) + 1e-12
        if end < width:
            bound = bound * end / width * (1 + CARE / math.sqrt(end)) ** 2
        keep = sums <= bound
        live, sums = live[keep], sums[keep]
    live = np.union1d(live, kept)
    exact = np.sqrt(((rows[live] - query) ** 2).sum(1))
    order = np.lexsort((ids[live], exact))
    order = order[np.sort(np.unique(ids[live[order]], return_index=True)[1])[:k]]
    return live[order], exact[order]


def usable(vector: Column | str) -> Column:
    """Whether a vector can be searched: not null or zero, all numbers finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each row for which ``asked`` holds.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision on the original vectors; ties go to the smaller id. Rows
    with the query's own id don't count, and repeated rows count once. Vectors
    that are null, zero, not finite throughout or not of the most common length
    take no part, nor do rows with a null id. A query gets fewer than ``k`` rows
    only if the table has fewer other ids; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
        asked.alias("asked")).dropna(subset=["vec_id"])
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(rows.where(F.size("vector") == lengths["length"]).distinct(), "vectors")
    drawn = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()
    lists = spark.sparkContext.broadcast(fit_lists(_matrix(drawn["vector"]), rows.count(), k))

    def deal(batches):
        """Each row's own list."""
        for batch in batches:
            if len(batch):
                far = _squares(_matrix(batch["vector"]) @ lists.value.rotation, lists.value.centres)
                yield pa.record_batch([batch["vec_id"], batch["vector"], far.argmin(1)], ["vec_id", "vector", "list"])

    dealt = rows.mapInArrow(deal, "vec_id long, vector array<double>, list long")
    # An id whose rows are in several lists counts in one of them.
    held_ids = dealt.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().toArrow()
    ids = np.zeros(len(lists.value.centres), np.int64)
    ids[held_ids["list"].to_numpy()] = held_ids["count"].to_numpy()

    def ask(batches):
        """The lists each query scans: as many as fitted, and more until they hold k other ids."""
        for batch in batches:
            if len(batch):
                far = _squares(_matrix(batch["vector"]) @ lists.value.rotation, lists.value.centres)
                near = np.argsort(far, axis=1, kind="stable")
                enough = (np.cumsum(ids[near], axis=1) <= k).sum(1) + 1
                scanned = [n[: max(lists.value.scanned, e)] for n, e in zip(near.tolist(), enough.tolist())]
                yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(scanned, pa.list_(pa.int64()))],
                                      ["query_id", "query", "scanned"])

    asking = rows.where("asked").select("vec_id", "vector").mapInArrow(
        ask, "query_id long, query array<double>, scanned array<long>")
    sizes = dealt.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).alias("blocks"))
    held = dealt.join(F.broadcast(sizes), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector")
    queries = asking.select("query_id", "query", F.explode("scanned").alias("scanned")).join(
        F.broadcast(sizes.withColumnRenamed("list", "scanned")), "scanned").select(
        "scanned", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), "query_id", "query")

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            own, ids = _matrix(left["vector"]), left["vec_id"].to_numpy()
            turned, sought = own @ lists.value.rotation, _matrix(right["query"])
            for query, rotated, name in zip(sought, sought @ lists.value.rotation, right["query_id"].to_numpy()):
                places, scores = _scan(own, turned, ids, query, rotated, name, k)
                out.append((np.full(len(places), name), ids[places], scores))
        query, row, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    found = held.groupBy("list", "block").cogroup(queries.groupBy("scanned", "part")).applyInArrow(scan, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
