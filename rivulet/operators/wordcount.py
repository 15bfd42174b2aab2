"""The running word count.

``explode_tokens`` gives one ``word`` row per token of a text expression and
drops every other column; ``word_counts`` groups them into ``(word, count)``.
On a stream the count is an exact aggregate over all history whose state
never expires. Spark plans it as a partial count before the shuffle on
``word`` (so a hot word costs one row per task, not one per occurrence),
the state store in between, and a final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import text_column, tokens


def explode_tokens(df: DataFrame, text_expression: str) -> DataFrame:
    """One row per token of ``text_expression``; the single column is ``word``."""
    text = text_column(df, text_expression)
    return df.select(F.explode(tokens(text)).alias("word"))


def word_counts(df: DataFrame, text_expression: str, carried: DataFrame | None = None) -> DataFrame:
    """``(word string, count bigint)`` over the tokens of ``text_expression``.

    ``carried`` holds counts of the same shape that an earlier job reached; they
    are added in.
    """
    words = explode_tokens(df, text_expression)
    if carried is None:
        return words.groupBy("word").count()
    counts = words.select("word", F.lit(1).cast("bigint").alias("count")).unionByName(carried.select("word", "count"))
    return counts.groupBy("word").agg(F.sum("count").alias("count"))
