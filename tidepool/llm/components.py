"""Connected components of an edge table, by alternating star contractions.

Every round links each node's neighbours to the smallest node it knows, first
towards larger neighbours and then towards smaller ones, until each component
is one star around its smallest node.  Both steps are aggregates and joins, so
a node with very many neighbours is combined map-side and split by skew joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tidepool.session import materialize


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to (node, root) rows, one for each node that is not its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, root) but the smallest of each component."""
    edges = materialize(edges.where("node > root").distinct(), "stars")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        edges = (both.where("root > node").join(low, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = edges.groupBy("node").agg(F.min("root").alias("low"))
        small = edges.join(low, "node")
        edges = (small.select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .unionByName(low.withColumnRenamed("low", "root")).where("node > root").distinct())
        edges = materialize(edges, "stars")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("root", "component")
