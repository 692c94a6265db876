"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchbay.session import shared_dir


def star_step(links: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the smallest node around them.

    ``links`` holds each link once, as ``(u, v)`` with u > v.  With
    ``upward`` every node hands its smallest neighbour to its larger
    neighbours, otherwise to its smaller ones and itself.  Minima are
    aggregated before they are joined, so a node with very many links is
    never one task's load.
    """
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upward else links
    least = around.groupBy("u").agg(F.min("v").alias("m"))
    pairs = around.join(least, "u")
    if upward:
        moved = pairs.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        moved = pairs.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.withColumnRenamed("m", "v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def all_settled(links: DataFrame) -> bool:
    """Whether every node either points at one other node or is only pointed at."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("points")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("points")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.points").alias("links"), F.min("end.points").alias("least"))
    return nodes.where("links > least").count() == 0


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked node.

    ``links`` has two columns of equal type.  Returns ``node`` and ``group``,
    the group's smallest node, for all nodes but those smallest ones.  Large
    and small star steps alternate until every link points at its group's
    smallest node; each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    while not all_settled(now):
        now = star_step(star_step(now, True), False).checkpoint()
    return now.select(F.col("u").alias("node"), F.col("v").alias("group"))
