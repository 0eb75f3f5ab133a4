"""Connected components, in memory within a task or distributed over an edge table of any size."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.lookups import skew_aware_join
from wattledger.sources.folders import materialize, scratch_tables

NUM_SALTS = 4096


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index reachable from each index, given existing labels and new edges."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Return the smallest reachable node as `component` for each `node` that reaches a smaller one.

    `links` is a two-column edge list. In each iteration, a node picks its smallest neighbour as
    parent, reattaches its other smaller neighbours to that parent, and jumps to its grandparent.
    Path lengths halve each time, so the iteration count is logarithmic in the longest path.

    To avoid skew, the edges of a high-degree node are never sent to a single task. Edges to smaller
    neighbours are salted into `NUM_SALTS` buckets, and edges from larger ones are only counted.
    """
    spark, columns = links.sparkSession, links.columns
    edges = links.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("target")
    )
    edges = edges.filter("node != target")
    with scratch_tables(spark) as checkpoint:
        while True:
            assigned = checkpoint(_with_parents(edges.distinct()))
            parents = assigned.filter("target = parent").selectExpr(
                "node AS parent", "parent AS next"
            )
            grandparents = checkpoint(
                assigned.groupBy("parent").count().join(parents, "parent")
            )
            if grandparents.isEmpty() and assigned.filter("target != parent").isEmpty():
                return materialize(
                    assigned.selectExpr("node", "parent AS component"), "components"
                )
            edges = skew_aware_join(
                assigned, grandparents, ["parent"], "left"
            ).selectExpr(
                "if(target = parent, node, target) AS node",
                "coalesce(next, parent) AS target",
            )


def _with_parents(edges: DataFrame) -> DataFrame:
    """Add `parent`: the minimum `target` per salt bucket or, for that minimum edge, per node."""
    salted_window = Window.partitionBy("node", "lane")
    return (
        edges.withColumn("lane", F.pmod(F.xxhash64("target"), NUM_SALTS))
        .withColumn("least", F.min("target").over(salted_window))
        .withColumn("lane", F.expr("if(target = least, NULL, lane)"))
        .select("node", "target", F.min("least").over(salted_window).alias("parent"))
    )
