"""Words whose use rises from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import tokens, utf8_text

DAY_MICROS = 86_400_000_000


def rising_words(records: DataFrame, most: int = 20) -> DataFrame:
    """``(day, rank, word, count, previous)``: per UTC day the ``most`` words with the largest rise.

    ``records`` has a timestamp and a binary value. Every day's counts are also
    laid on the day after as the previous ones, so both meet in one grouping.
    Empty words and null values don't count; ties go to the smaller word by its
    UTF-8 bytes.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / DAY_MICROS).cast("int")).alias("day")
    words = records.select(day, F.explode(tokens(utf8_text(F.col("value")))).alias("word")).where("word != ''")
    counts = words.groupBy("day", "word").agg(F.count("*").alias("n"))
    uses = F.array(F.struct("day", F.col("n").alias("count"), F.lit(0).cast("bigint").alias("previous")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("count"), F.col("n").alias("previous")))
    both = counts.select("word", F.inline(uses)).groupBy("day", "word").agg(
        F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("day").orderBy(F.desc(F.col("count") - F.col("previous")), "word")
    ranked = both.where("count > previous").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("day", "rank", "word", "count", "previous")
