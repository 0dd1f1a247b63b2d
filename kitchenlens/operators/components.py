"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    In each round every node points to its smallest neighbour, if that is smaller. The pointers are
    followed to their ends, by twice as many steps each time, and the links move there, until none
    joins two nodes. At least half of the linked nodes go each round, so the rounds grow with the
    logarithm of the graph's size. Links with a null end are ignored.
    """
    links = cut_lineage(links.select("a", "b").where("a is not null and b is not null"))
    placed = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("at", F.col("node"))
    links = links.where("a != b").distinct()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("next")))
        moving = True
        while moving:
            further = moves.select(F.col("a").alias("next"), F.col("next").alias("last"))
            ahead = cut_lineage(moves.join(further, "next").select("a", F.col("last").alias("next"),
                                                                   (F.col("last") != F.col("next")).alias("moved")))
            moving, moves = not ahead.where("moved").isEmpty(), ahead.select("a", "next")
        placed = cut_lineage(placed.join(moves, placed["at"] == moves["a"], "left")
                             .select("node", F.coalesce("next", "at").alias("at")))
        start, end = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        links = cut_lineage(links.join(start, "a").join(end, "b").where("new_a != new_b")
                            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    return placed.groupBy("node").agg(F.min("at").alias("component"))
