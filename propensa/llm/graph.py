"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.storage import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    rest = links.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return rest.union(least.select("node", F.col("least").alias("to"))).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Tie all larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return (
        both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
    )


def _is_done(links: DataFrame) -> bool:
    """Whether every component is a star: each node has one link, and no
    centre is itself tied to another node."""
    uses = links.select("node", F.lit(1).alias("tied"), F.lit(0).alias("centre")).union(
        links.select("to", F.lit(0), F.lit(1))
    )
    return uses.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre")).where(
        "tied > 1 or tied = 1 and centre = 1"
    ).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, to: bigint), where
    component is the smallest node that can be reached.

    Each round ties neighbours to smaller ones until every component is a star
    around its smallest node; rounds grow with the logarithm of the longest
    path.  No node's links are ever gathered in one place."""
    links = saved(
        links.where("node != to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()
    )
    while not _is_done(links):
        links = saved(_to_smallest(_larger_to_smallest(links)))
    centres = links.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return links.select("node", F.col("to").alias("component")).union(centres)
