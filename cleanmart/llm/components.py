"""Connected components over integer node ids, computed by contracting bounded blocks of edges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import MeasuredDataFrame, measure, scratch_table
from cleanmart.llm.arrays import mix64
from cleanmart.operators.skew import lookup

LINKS_PER_BLOCK = 250_000


def find_connected_components(edges: DataFrame) -> MeasuredDataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``."""
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    roots = _find_component_roots(canonical_edges.distinct(), seed=0)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return measure(lookup(roots, component_ids, "root").select("node", "component"))


def find_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node id in each node's component, given edges ``(a[i], b[i])``.

    Nodes are numbered from 0 to ``num_nodes - 1``.
    """
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent


def _find_component_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``root`` shared by all nodes in its component.

    Edges are hash-partitioned into blocks on both endpoints to avoid skew from high-degree nodes.
    Each block is contracted to its local roots. A node with different roots in several blocks
    connects those roots, and this smaller graph is solved recursively. Roots are chosen by hash, so
    even a path graph shrinks by a constant factor in each round.
    """
    materialized_edges = scratch_table(edges, "links")
    num_blocks = max(math.ceil(materialized_edges.count() / LINKS_PER_BLOCK), 1)

    def contract_block(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        _, first_indices, local_ids = np.unique(
            mix64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_local_components(*local_ids.reshape(2, -1), len(nodes))
        return pa.table({"node": nodes, "root": nodes[roots]})

    partitioned = materialized_edges.withColumn(
        "block", F.pmod(F.xxhash64("a", "b"), F.lit(num_blocks))
    )
    contracted = partitioned.groupBy("block").applyInArrow(
        contract_block, "node bigint, root bigint"
    )
    local_roots = scratch_table(contracted, "roots")
    if num_blocks == 1:
        return local_roots

    min_roots = measure(local_roots.groupBy("node").agg(F.min("root").alias("chosen")))
    root_edges = lookup(local_roots, min_roots, "node").filter("root != chosen")
    merged_roots = _find_component_roots(
        root_edges.selectExpr("chosen AS a", "root AS b").distinct(), seed + 1
    )
    resolved = lookup(min_roots.df, merged_roots.toDF("chosen", "root"), "chosen")
    return scratch_table(
        resolved.select("node", F.coalesce("root", "chosen").alias("root")), "roots"
    )
