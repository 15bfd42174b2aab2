"""Connected components of a link table, as joins and minimum aggregates.

Each round points every node at the smallest neighbour it can see and replaces
links by links to that neighbour, so trees flatten in a few rounds. No round
gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    if larger_only:
        near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        near = links
    smallest = near.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    moved = near.join(smallest, "high")
    if larger_only:
        moved = moved.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            smallest.select("high", F.col("least").alias("low")))
    return moved.where(F.col("high") > F.col("low")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node of its component: (node, root).

    Rows with a null end and links of a node to itself add nothing; nodes
    without links have no row. An empty table gives an empty one.
    """
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    links = stored(links.where(F.col("high") > F.col("low")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, links.agg(mark).first()[0]
    while now != before:
        links = stored(_star(_star(links, True), False), "links")
        before, now = now, links.agg(mark).first()[0]
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
