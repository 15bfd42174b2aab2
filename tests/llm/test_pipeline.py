"""The corpus pipeline over a small folder of made-up documents."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"w{i}" for i in range(500)]


def tables(spark, work):
    """Clean documents, ten copies of one of them, and documents with made-up insults."""
    random = np.random.default_rng(11)
    texts = [" ".join(random.choice(WORDS, 60)) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(1000 + i, texts[7] + " again" * (i % 2)) for i in range(10)]
    rows += [(2000 + i, " ".join([*random.choice(WORDS, 40), "grumblefax", "snorkwit"])) for i in range(60)]
    rows += [(3000, None), (3001, "")]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 10 else None) for i, t in rows],
                                 "doc_id long, text string, source string")
    docs.write.parquet(f"{work}/documents.parquet")
    docs.select("doc_id", F.col("doc_id").between(2000, 2999).cast("int").alias("toxic")).write.parquet(f"{work}/labels.parquet")
    return dict(rows), docs


def test_stages_drop_toxic_documents_and_copies_only(spark, work):
    rows, docs = tables(spark, work)
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, work)
    assert {r.doc_id for r in clean.collect()} == {i for i in rows if not 2000 <= i < 3000}
    single = stages["near copies"](spark, clean, work)
    assert single.columns == docs.columns
    kept = {r.doc_id for r in single.collect()}
    assert len(kept & {7, *range(1000, 1010)}) == 1
    assert set(range(300)) - {7} <= kept


def test_run_encodes_what_the_stages_keep(spark, work):
    rows, _ = tables(spark, work)
    tokens = corpus_pipeline.run(spark, work).collect()
    assert tokens and not {r.doc_id for r in tokens} & set(range(2000, 3000))
    for r in tokens:
        assert r.n_tokens == len(r.token_ids)
        assert r.decoded_sha256 == hashlib.sha256((rows[r.doc_id] or "").encode()).hexdigest()


def test_training_order_outlives_the_files(spark, work):
    """Files are read largest first, here in the reverse of the training order."""
    docs = spark.createDataFrame([(i, "word " * (20 + i), f"s{i % 3}") for i in range(200)],
                                 "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)
    mixed = stages["source mix"](spark, docs, work)
    want = [r.doc_id for r in mixed.collect()]
    half = mixed.orderBy("position").limit(len(want) // 4)
    half.coalesce(1).write.parquet(f"{work}/mixed")
    mixed.join(half, "position", "left_anti").coalesce(1).write.mode("append").parquet(f"{work}/mixed")
    tokens = stages["encoding"](spark, spark.read.parquet(f"{work}/mixed"), work)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == want
