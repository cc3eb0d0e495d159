"""Greedy leader selection and connected components for a graph given as a DataFrame of edges."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import MeasuredDataFrame, measure, scratch_table
from cleanmart.operators.joins import apply_corrections
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.skew import lookup

# Each task stores one flag per node, so this limit bounds its memory use.
EDGES_PER_TASK = 500_000


def edges_from_leaders(edges: DataFrame | MeasuredDataFrame) -> DataFrame:
    """Keep the edges whose ``senior`` endpoint is a leader.

    ``edges`` has the string columns ``senior`` and ``junior`` and a sortable ``junior_rank``;
    ``senior`` ranks before ``junior``. A node is a leader unless an earlier-ranked neighbour is
    one. This is equivalent to visiting the nodes sequentially in rank order, which gives the
    lexicographically first maximal independent set (Blelloch, Fineman and Shun, SPAA 2012).

    Each pass range-partitions the unresolved edges by rank, resolves the nodes that do not depend
    on an earlier partition, and removes the followers found. The first partition has no
    dependencies, so even a long chain needs only about as many passes as there are partitions.
    """
    all_edges = unresolved_edges = measure(edges)
    followers = []
    while unresolved_edges.rows > EDGES_PER_TASK:
        tasks = math.ceil(unresolved_edges.rows / EDGES_PER_TASK)
        new_followers = measure(
            _find_followers(_flag_dependent_seniors(unresolved_edges.df), tasks)
        )
        followers.append(new_followers.df)
        remaining = _exclude_nodes(
            _exclude_nodes(unresolved_edges.df, "senior", new_followers),
            "junior",
            new_followers,
        )
        unresolved_edges = measure(scratch_table(remaining, "open-edges"))
    # The remaining edges fit in one partition, so there are no cross-partition dependencies.
    followers.append(
        _find_followers(
            unresolved_edges.df.withColumn("contested", F.lit(False)), tasks=1
        )
    )
    return _exclude_nodes(all_edges.df, "senior", measure(union_sources(*followers)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Build a correction table that maps each node to the representative node of its component.

    ``edges`` has two columns. In each pass every node merges into the neighbour with the lowest
    hash, which shrinks any graph by a constant factor in expectation (Bögeholz, Brand and Todor,
    "In-database Connected Component Analysis", ICDE 2020).
    """
    links = _distinct_links(edges.toDF("a", "b"))
    labels = None
    for seed in itertools.count():
        endpoints = F.array("a", "b")
        neighbours = links.select(
            F.explode(endpoints).alias("value"), F.explode(endpoints).alias("near")
        )
        representative = F.min_by(
            "near", F.struct(F.xxhash64("near", F.lit(seed)), "near")
        )
        merges = measure(
            neighbours.groupBy("value").agg(representative.alias("replacement"))
        )
        if labels is None:
            labels = merges.df
        else:
            labels = scratch_table(
                apply_corrections(labels, "replacement", merges), "components"
            )
        links = _distinct_links(
            apply_corrections(apply_corrections(links, "a", merges), "b", merges)
        )
        if links.isEmpty():
            return labels


def _distinct_links(links: DataFrame) -> DataFrame:
    normalized = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return scratch_table(normalized.distinct(), "links")


def _exclude_nodes(edges: DataFrame, end: str, nodes: MeasuredDataFrame) -> DataFrame:
    return lookup(edges, nodes.project(**{end: "node"}), end, "left_anti")


def _flag_dependent_seniors(edges: DataFrame) -> DataFrame:
    """Flag ``senior`` nodes that are also a ``junior``, as another partition may resolve them."""
    juniors = edges.selectExpr("junior AS senior", "true AS contested").distinct()
    return lookup(edges, juniors, "senior")


def _find_followers(edges: DataFrame, tasks: int) -> DataFrame:
    """Return the nodes confirmed to be followers. A high-degree node may span several tasks."""
    return (
        edges.repartitionByRange(tasks, "junior_rank", "junior", "senior")
        .sortWithinPartitions("junior_rank", "junior")
        .select("junior", "senior", "contested")
        .mapInArrow(_resolve_rank_range, "node string")
    )


def _resolve_rank_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve one partition's ``junior`` nodes in rank order and yield the followers.

    A state of ``None`` means that the node depends on an earlier partition.
    """
    leader_states: dict[str, bool | None] = {}
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    for junior, incoming in itertools.groupby(edges, key=itemgetter(0)):
        senior_states = {
            leader_states.get(senior, None if is_dependent else True)
            for _, senior, is_dependent in incoming
        }
        if True in senior_states:
            leader_states[junior] = False
        else:
            # The first node may have more edges in the previous partition.
            leader_states[junior] = (
                None if None in senior_states or not leader_states else True
            )
    followers = [
        node for node, is_leader in leader_states.items() if is_leader is False
    ]
    yield pa.record_batch({"node": pa.array(followers, pa.string())})
