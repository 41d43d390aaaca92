"""Connected components of a graph as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpointed

EDGES_PER_TASK = 200_000  # a small graph takes few tasks and files, however many partitions shuffles have


def _hang_on_least(edges: DataFrame, towards_all: bool, tasks: int) -> DataFrame:
    """Each node's neighbours, hung on the least node among it and them.

    With ``towards_all`` a node looks at all neighbours and moves the larger
    ones; without, it looks at smaller ones and moves those and itself.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if towards_all:
        near = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = near.where("b > a")
    else:
        near = down
        moved = down.unionByName(down.select("a", F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return hung.coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it is connected with.

    Large and small stars alternate until no edge changes, in a number of
    steps that grows with the logarithm of the graph. Each step's edges are
    checkpointed; only their count and a checksum reach the driver.
    """
    edges = checkpointed(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen or not state[0]:
            break
        seen = state
        tasks = 1 + state[0] // EDGES_PER_TASK
        edges = checkpointed(_hang_on_least(_hang_on_least(edges.coalesce(tasks), True, tasks), False, tasks))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
