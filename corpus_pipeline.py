"""From raw documents to token ids in training order.

Each stage takes what the one before it kept and is written as Parquet before
the next begins: toxic documents go, one document of each group of near copies
stays, sources are mixed to their target weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import encode, rank_file
from rivulet.llm.mixing import mix_sources, order_column, training_order, word_count
from rivulet.llm.similar import first_of_each_group
from rivulet.llm.tables import stored
from rivulet.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same 5-word shingles."""
    return first_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as training sees them, numbered in order and repeated as their source's weight asks."""
    return training_order(mix_sources(docs, word_count("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its position in training and the checksum of the text they decode to."""
    position = order_column(docs.columns)
    encoded = encode(docs, rank_file(), with_decoded=True, keep=[position])
    return encoded.select(F.col(position).alias("position"), "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.col("ids").alias("token_ids"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
