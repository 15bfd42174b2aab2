"""Token counts of a corpus from an exact histogram of document lengths.

Documents are counted by encoded length. Sums over the histogram then answer
for any context limit how many tokens there are, how many documents are longer
and how many tokens remain when longer documents are cut at the limit, without
another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.bpe import rank_encoder, rank_file
from rivulet.llm.tables import stored
from rivulet.llm.texts import text_blocks

# Neighbouring lengths summed together before the running sums, so that no
# task sums over the whole histogram.
SPAN = 1024


def _lengths(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(path)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                yield pa.record_batch([pa.array(encoder.counts(data, offsets))], ["length"])

    return run


def length_histogram(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """How many documents encode to each length, with running sums.

    One row per distinct ``length``, in tokens: ``documents`` of that length;
    ``documents_longer``; ``tokens_within``, the tokens of documents no longer
    than that; ``tokens_truncated``, the tokens left if every document is cut
    to that length; ``share_within``, the share of documents no longer than
    that; and ``tokens_total`` of the corpus. Null and empty texts have length
    0, repeated rows count each time, and an empty table gives no rows.
    """
    lengths = docs.select(F.col(text_col).alias("text")).mapInArrow(_lengths(ranks), "length long")
    # Written once, since the sums below use the counts twice.
    counts = stored(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    counts = counts.withColumns({"span": F.floor(F.col("length") / SPAN), "tokens": F.col("length") * F.col("documents")})
    spans = counts.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum("tokens").alias("span_tokens"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_documents").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("span_tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("span_documents").over(everything).alias("documents_total"),
        F.sum("span_tokens").over(everything).alias("tokens_total"),
    )
    within = Window.partitionBy("span").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.join(spans, "span").withColumns({
        "documents_within": F.col("documents_before") + F.sum("documents").over(within),
        "tokens_within": F.col("tokens_before") + F.sum("tokens").over(within),
    })
    longer = F.col("documents_total") - F.col("documents_within")
    return sums.select(
        "length", "documents", longer.alias("documents_longer"), "tokens_within",
        (F.col("tokens_within") + F.col("length") * longer).alias("tokens_truncated"),
        (F.col("documents_within") / F.col("documents_total")).alias("share_within"), "tokens_total")


def tokens_at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for a context limit: documents_longer and tokens_truncated.

    Both are null for an empty histogram. A limit below the shortest length
    cuts every document to it.
    """
    longer = F.coalesce(F.sum(F.when(F.col("length") > limit, F.col("documents"))), F.lit(0))
    within = F.coalesce(F.sum(F.when(F.col("length") <= limit, F.col("length") * F.col("documents"))), F.lit(0))
    known = F.count("*") > 0
    return histogram.agg(F.when(known, longer).alias("documents_longer"),
                         F.when(known, within + limit * longer).alias("tokens_truncated"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents keep within."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents under the English vocabulary."""
    return length_histogram(spark.read.parquet(f"{folder}/documents.parquet"), rank_file())
