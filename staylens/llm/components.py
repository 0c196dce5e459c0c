"""Connected groups of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.kept import write_once


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b: long); root is one node of its group.

    Each step points every node to its smallest neighbour, follows the pointers
    once more, and contracts the edges accordingly, so a group of n nodes takes
    about log n steps and no task gathers a node's neighbours. Repeated edges
    and loops are allowed; an empty table has no nodes.

    Steps are written as Parquet, not checkpointed: a checkpoint keeps Spark's
    estimate of its size, which each join multiplies, until the numbers alone
    fill the driver's memory.
    """
    edges = write_once(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        near = near.select("node", F.least("node", "low").alias("up"))
        further = near.select(F.col("node").alias("up"), F.col("up").alias("root"))
        step = write_once(near.join(further, "up").select("node", "root"), "group_steps")
        steps.append(step)
        contracted = (
            edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = write_once(contracted, "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    groups = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("last"))
        groups = groups.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    # Callers use the groups several times; without this each use repeats all joins.
    return write_once(groups, "groups")
