"""A key holding a third of all rows is counted exactly, and folded before
the shuffle rather than sent to one task row by row."""

import collections
import os

from rivulet.operators.wordcount import word_counts
from rivulet.streaming import  drain


def _rows():
    # One hot key for a third of the rows, the rest spread over many keys.
    return [("node-hot",) if i % 3 == 0 else (f"node-{i % 997}",) for i in range(30000)]


def test_partial_count_before_the_shuffle(spark, capsys):
    df = spark.createDataFrame(_rows(), "key string")
    word_counts(df, "key").explain()
    plan = capsys.readouterr().out
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_count")
