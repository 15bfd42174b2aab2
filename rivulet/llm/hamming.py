"""Exact nearest binary codes by multi-index hashing.

Codes of 64 bits are cut into four segments, each with a direct index of the
codes by segment value. A search looks up all segment values within a radius of
the query's and verifies what it finds. Two codes that differ in fewer than
4 * (radius + 1) bits agree within the radius in some segment, so the search
ends as soon as the k-th best verified distance is below that bound; until
then the radius grows by one.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SEGMENTS, BITS = 4, 16
# Codes and queries that one task searches at a time.
CODE_BLOCK = 1 << 19
QUERY_BLOCK = 1 << 12


@F.arrow_udf(LongType())
def sign_code(vectors: pa.Array) -> pa.Array:
    """The signs of a vector's first 64 numbers as bits, missing ones as 0; null for a null vector."""
    codes = np.zeros((len(vectors), 64), np.uint8)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = vectors.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    keep = column < 64
    codes[row[keep], column[keep]] = values[keep] > 0
    packed = np.packbits(codes, axis=1).view(">i8").ravel().astype(np.int64)
    return pa.array(packed, mask=vectors.is_null().to_numpy(zero_copy_only=False))


@functools.cache
def _flips(radius: int) -> np.ndarray:
    """All changes of exactly ``radius`` bits of a segment."""
    return np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(BITS), radius)], np.int64)


def _segment(codes: np.ndarray, number: int) -> np.ndarray:
    return (codes >> np.uint64(BITS * number) & np.uint64((1 << BITS) - 1)).astype(np.int64)


def search(ids: np.ndarray, codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of every query code: query place, id and distance, ties to smaller ids."""
    order = np.lexsort((ids, codes))
    ids, codes = ids[order], codes[order]
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    keep = np.arange(len(codes)) - np.repeat(first, counts) < k  # of equal codes only the smallest ids can win
    ids, codes = ids[keep], codes[keep]
    index = []
    for number in range(SEGMENTS):
        values = _segment(codes, number)
        index.append((np.argsort(values, kind="stable"), np.searchsorted(np.sort(values), np.arange((1 << BITS) + 1))))
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    done, live = [], np.arange(len(queries))
    for radius in range(BITS + 1):
        parts = [best]
        for number, (places, starts) in enumerate(index):
            own = _segment(queries[live], number)
            for flips in np.array_split(_flips(radius), max(1, len(live) * len(_flips(radius)) >> 20)):
                probes = (own[:, None] ^ flips).ravel()
                sizes = starts[probes + 1] - starts[probes]
                query = np.repeat(np.repeat(live, len(flips)), sizes)
                found = places[np.repeat(starts[probes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                apart = [np.bitwise_count(_segment(queries[query] ^ codes[found], s)) for s in range(SEGMENTS)]
                # A code is met in every segment within reach; count it in the first closest one.
                new = np.all([apart[s] > radius if s < number else apart[s] >= radius for s in range(SEGMENTS)], axis=0)
                parts.append((query[new], ids[found[new]], np.sum(apart, axis=0, dtype=np.int64)[new]))
        query, row, distance = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((row, distance, query))
        query, row, distance = query[order], row[order], distance[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, row, distance, rank = (x[rank < k] for x in (query, row, distance, rank))
        sure = query[(rank == min(k, len(codes)) - 1) & (distance < SEGMENTS * (radius + 1))]
        over = np.isin(query, sure)
        done.append((query[over], row[over], distance[over]))
        best = query[~over], row[~over], distance[~over]
        live = np.setdiff1d(live, sure, assume_unique=True)
        if not len(live):
            break
    return tuple(np.concatenate(x) for x in zip(*done))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance.

    Both tables have ``id`` and ``code`` (long). Returns query_id, rank from 1,
    id and distance, ties to the smaller id; with fewer than ``k`` other rows,
    all of them. Rows with the query's own id don't count; rows with a null id
    or code take no part; repeated rows count once. Empty tables give no rows.
    """
    codes = codes.select(F.col("id").cast("long"), "code").dropna().distinct()
    queries = queries.select(F.col("id").cast("long"), "code").dropna().distinct()
    n_codes = max(1, -(-codes.count() // CODE_BLOCK))
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    part = lambda n: F.pmod(F.xxhash64("id", "code"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = codes.withColumn("a", part(n_codes)).withColumn("b", every(n_queries))
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"),
                           part(n_queries).alias("asked_b"), every(n_codes).alias("asked_a"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, asked_ids = left["id"].to_numpy(), right["query_id"].to_numpy()
        place, row, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(ids) and len(asked_ids):
            # One more than asked for, since the query itself may be among them.
            place, row, distance = search(ids, left["code"].to_numpy().view(np.uint64),
                                          right["query"].to_numpy().view(np.uint64), k + 1)
        return pa.table({"query_id": asked_ids[place], "id": row, "distance": distance})

    found = rows.groupBy("a", "b").cogroup(asked.groupBy("asked_a", "asked_b")).applyInArrow(
        run, "query_id long, id long, distance long").where("id != query_id").distinct()
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings whose signs differ least from those of every fiftieth one."""
    codes = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"))
