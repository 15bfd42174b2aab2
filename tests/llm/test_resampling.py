"""Importance resampling against a plain computation over made-up texts."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from rivulet.llm import resampling


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target):
    found = [(i, *features(t)) for i, t in rows]
    corpus = collections.Counter(b for *_, buckets in found for b in buckets)
    wanted = collections.Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out, eligible = [], []
    for doc_id, words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(buckets), weight, score, None])
        if words >= 20 and doc_id is not None:
            eligible.append(out[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return collections.Counter(map(tuple, out))


def test_draws_match_a_plain_computation(spark):
    random = np.random.default_rng(4)
    words = ["Maß", "it's", "x-1", "A", "zebra", "漢字", "0", "long" * 40, "b_c", *(f"w{i}" for i in range(60))]
    rows = [(None, " ".join(words)), (5000, None), (5001, ""), (5002, "!?"), (5003, "one"), (5004, " ".join(words * 3000))]
    rows += [(i, " ".join(random.choice(words, int(random.integers(0, 120))))) for i in range(500)]
    target = [None, "", " ".join(words[:30]), "it's a zebra"]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, score int, segment string").repartition(7)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert collections.Counter(map(tuple, got.collect())) == expected(rows, target)


@pytest.mark.parametrize("scores", [1, 30, 10**9])
def test_ranks_are_exact_whatever_the_ties(spark, scores):
    random = np.random.default_rng(scores)
    rows = [(int(s), i) for i, s in enumerate(random.integers(0, scores, 5000))]
    got = resampling.ranked(spark.createDataFrame(rows, "score long, doc_id long").repartition(9)).collect()
    assert [(r.score, r.doc_id) for r in sorted(got, key=lambda r: r.rank)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r.rank for r in got) == list(range(1, 5001))


def test_segments_have_about_the_same_size():
    """Samples of sorted runs keep regular steps however long the run is."""
    import pyarrow as pa

    for n in (0, 5, 1000, 12_345):
        batches = [pa.record_batch([pa.array(np.arange(a, min(a + 700, n))), pa.array(np.arange(a, min(a + 700, n)))],
                                   ["score", "doc_id"]) for a in range(0, n, 700)]
        out = next(resampling._sample(16)(iter(batches)))
        steps = np.diff(out["doc_id"].to_numpy())
        assert out.num_rows <= 32 and (n < 33 or out.num_rows >= 16) and (not len(steps) or set(steps) == {out["step"][0].as_py()})


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []


def test_query_returns_every_document(spark, small):
    got = resampling.resampled_documents(spark, small)
    assert got.dtypes == [(name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    assert collections.Counter(map(tuple, got.collect())) == expected(docs, target)
