"""A training mix of sources with weights that change over the run.

Each source gets a share of all words by weight, at most a few times its own
size. Its weight follows a schedule over the run from 0 to 1; the integral of
the schedule says how many of the source's words are due by any time. Laying
the source's documents one after the other and inverting that integral gives
each copy of a document its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rivulet.llm.tables import stored
from rivulet.llm.texts import text_blocks, word_spans

WEIGHTS = (5.0, 2.0, 1.0)
# How much the weight of a source rises from the start to the end of the run,
# as a share of its mean: heavy sources early, light ones late.
TRENDS = (-0.5, 0.0, 0.5)
MOST_REPEATS = 3
# Stretches of a source that are summed apart, so that a large one is spread.
STRETCHES = 4096


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of characters other than space and tab to carriage return; null gives 0."""
    return pa.array(np.concatenate([np.diff(word_spans(data, offsets)[2]) for _, _, data, offsets in text_blocks(texts)]
                                   or [np.zeros(0, np.int64)]))


def source_targets(sizes: DataFrame, weights: Sequence[float], trends: Sequence[float], repeats: int) -> DataFrame:
    """Words to take from each source, from a table (source_key, source_size).

    Sources in code point order, null last, take the weights in turn. What a
    source can't take beyond ``repeats`` times its size goes to the others by
    weight.
    """
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(repeats))
    table = sizes.select("*", pick(weights).alias("weight"), pick(trends).alias("trend"), most.alias("most"))
    # Fill all sources at the same pace by weight; those with the least room
    # for their weight are full first.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("pace", (F.sum("source_size").over(everything) - full) / rest)
    room = F.when(F.col("most") > F.col("pace") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "source_key"))
    pace = F.min_by("pace", room).over(everything)  # that of the first source which isn't full
    return table.withColumn("level", pace).select(
        "source_key", "source_size", "trend",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def _due(share: Column, trend: Column) -> Column:
    """The time at which a share of a source's words is due.

    The weight runs from 1 - trend to 1 + trend, so its integral up to time t
    is t + trend * (t * t - t); this is the inverse.
    """
    lead = 1 - trend
    return 2 * share / (lead + F.sqrt(lead * lead + 4 * trend * share))


def mix_sources(docs: DataFrame, size: Column | str, source: Column | str = "source",
                weights: Sequence[float] = WEIGHTS, trends: Sequence[float] = TRENDS,
                repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how often each document is used and where in training.

    Returns one row per input row: ``document`` (a struct of all its columns,
    whatever their names), ``size``, ``source_size``, ``target``, ``copies``
    (0 to ``repeats``) and ``positions``, the times between 0 and 1 of its
    copies. Only whole documents are taken. Each source is taken as often as a
    whole as its target allows. For the rest, documents of about the same size
    are drawn from their contents; what large ones leave missing or take too
    much is made up for among the smallest. A rerun gives the
    same mix. A null source is one of its own, after the others. Rows with a
    null or zero size add no words. Repeated rows count each time, and an
    empty table gives no rows.
    """
    drawn = F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in _hashable(docs.schema)))
    rows = docs.select(
        F.coalesce(F.concat(F.lit("0"), F.col(source) if isinstance(source, str) else source), F.lit("1")).alias("source_key"),
        F.pmod(drawn, F.lit(STRETCHES)).alias("stretch"), drawn.alias("drawn"),
        F.greatest(F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.struct("*").alias("document"))
    rows = rows.withColumn("grade", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0))  # sizes within a factor of two
    grade, stretch = ["source_key", "grade"], ["source_key", "grade", "stretch"]
    sizes = stored(rows.select(*stretch, "drawn", "size"), "sizes")
    words = sizes.groupBy(*stretch).agg(F.sum("size").alias("words"))
    before = (Window.unboundedPreceding, -1)
    starts = words.select(*stretch, F.coalesce(
        F.sum("words").over(Window.partitionBy(*grade).orderBy("stretch").rowsBetween(*before)), F.lit(0)).alias("start"))

    def placed(table: DataFrame, goals: DataFrame) -> DataFrame:
        """Documents of a grade laid end to end, each from ``begin`` on, with their grade's goals.

        These reach documents by stretch, so that a large grade is spread over tasks.
        """
        within = Window.partitionBy(*stretch).orderBy("drawn", "size").rowsBetween(*before)
        earlier = F.coalesce(F.sum("size").over(within), F.lit(0))
        return table.withColumn("earlier", earlier).join(starts.join(goals, grade), stretch).withColumn("begin", F.col("start") + F.col("earlier"))

    grades = words.groupBy(*grade).agg(F.sum("words").alias("words"))
    targets = source_targets(grades.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, trends, repeats)
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    goals = grades.join(targets, "source_key").withColumns({"whole": F.floor(share).cast("int"), "part": share - F.floor(share)})
    goals = goals.withColumn("wanted", F.col("part") * F.col("words"))
    middle = F.col("begin") + F.col("size") / 2
    drawn_words = placed(sizes, goals.select(*grade, "wanted")).where(middle < F.col("wanted")).groupBy(*grade).agg(
        F.max(F.col("begin") + F.col("size")).alias("taken"))
    goals = goals.join(drawn_words, grade, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    # Words too few or too many in all, made up for in the smallest grades first.
    missing = F.sum(F.col("wanted") - F.col("taken")).over(Window.partitionBy("source_key"))
    smaller = Window.partitionBy("source_key").orderBy("grade").rowsBetween(*before)

    def made_up(words: Column, available: Column) -> Column:
        in_smaller = F.coalesce(F.sum(available).over(smaller), F.lit(0))
        return F.greatest(F.lit(0.0), F.least(available, words - in_smaller))

    goals = goals.withColumn("limit", F.col("taken") + made_up(missing, F.col("words") - F.col("taken"))
                             - made_up(-missing, F.col("taken")))
    once_more = F.when(F.col("size") > 0, middle < F.col("limit")).otherwise(F.col("stretch") < F.col("part") * STRETCHES)
    # How far into its turn a copy comes; the last turn takes only a part of the source.
    turn_share = lambda turn: F.coalesce(F.when(turn < F.col("whole"), F.try_divide(middle, "words")).otherwise(
        F.try_divide(middle, "limit") * F.col("part")), F.lit(0.0))
    time = lambda turn: F.least(F.lit(1.0), F.coalesce(
        F.try_divide((turn + turn_share(turn)) * F.col("source_size"), "target"), F.lit(0.0)))
    return placed(rows, goals).withColumn("copies", F.col("whole") + once_more.cast("int")).select(
        "document", "size", "source_size", "target", "copies",
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                                                lambda turn: _due(time(turn), F.col("trend"))))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def _hashable(schema: StructType) -> list[str]:
    """Columns that a hash can be taken of: those without maps in them."""
    return [f.name for f in schema if "map<" not in f.dataType.simpleString()]


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with their own columns, one row per copy, in training order.

    The last column numbers the copies in that order, with gaps, so that it
    outlives a table's files, which readers may take in any order. It is named
    ``position``, with as many underscores after it as no column has yet.
    """
    schema, name = mixed.schema["document"].dataType, "position"
    while name.lower() in (field.name.lower() for field in schema):
        name += "_"
    copies = mixed.select("document", F.explode("positions").alias("time"))
    ordered = copies.orderBy("time", F.xxhash64(*(F.col(f"document.`{field}`") for field in _hashable(schema))))
    return ordered.select("document.*", F.monotonically_increasing_id().alias(name))


def order_column(columns: Sequence[str]) -> str:
    """The column in which ``training_order`` numbered the copies."""
    return max((name for name in columns if name.rstrip("_") == "position"), key=len)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, in order of first use."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", word_count("text").alias("words"))
    mixed = mix_sources(stored(docs, "word-counts"), "words")
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "copies", F.try_element_at("positions", F.lit(1)).alias("position")).orderBy("position", "doc_id")
