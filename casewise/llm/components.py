"""Distributed connected components over a DataFrame of edges.

Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the component size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.spreading import (
    group_by_part,
    hash_to_part,
    salted_join,
    num_parts_for,
)
from casewise.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Union-find over the nodes in one task. Each tree's root is its smallest node."""

    def __init__(self, members: np.ndarray):
        self._nodes, self._node_of = np.unique(members, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes, given as indices into ``members``."""
        left = self._node_of[left]
        right = self._node_of[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to its root."""
        roots = self._nodes[self._roots]
        non_root = roots != self._nodes
        return pa.table({"node": self._nodes[non_root], "root": roots[non_root]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. The result has one row per
    connected node, excluding the smallest node of each component.
    """
    edges = materialize(edges)
    edge_count = edges.count()
    while True:
        edges = materialize(
            _contract_edges(edges, num_parts_for(edge_count, links_per_task))
        )
        nodes = materialize(_aggregate_neighbourhoods(edges))
        if nodes.filter("smallest < root AND n_rows > 1").isEmpty():
            return edges
        edge_count = edges.count()
        joined = salted_join(edges, nodes, "root", spread_by="node")
        edges = joined.select("node", F.col("smallest").alias("root"))


def _contract_edges(edges: DataFrame, num_parts: int) -> DataFrame:
    """Contract each partition's edges into stars. Hashing by node avoids skew from hot roots."""

    def to_stars(partition: pa.Table) -> pa.Table:
        forest = UnionFind(
            np.concatenate([partition["node"].to_numpy(), partition["root"].to_numpy()])
        )
        indices = np.arange(len(partition))
        forest.link(indices, indices + len(partition))
        return forest.links()

    partitioned = edges.withColumn("part", hash_to_part(num_parts, "node"))
    return group_by_part(partitioned, "part", num_parts).applyInArrow(
        to_stars, EDGE_SCHEMA
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node (as ``root``), the minimum of itself and its neighbours, and its degree."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "root")
    return (
        endpoints.groupBy("end")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("n_rows"))
        .withColumnRenamed("end", "root")
    )
