import random

import pytest

from cleanmart.operators.graphs import connected_components, edges_from_leaders
from cleanmart.sources.tables import literal_table
from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows

EDGE_SCHEMA = "senior string, junior string, junior_rank int"
RNG = random.Random(8)
GRAPHS = {
    "chain": [(node, node + 1) for node in range(150)],
    "hubs": [(0, node) for node in range(1, 50)]
    + [(node, 99) for node in range(40, 99)],
    "random": sorted({tuple(sorted(RNG.sample(range(120), 2))) for _ in range(150)}),
}


def to_named_edges(edges):
    return [(f"n{src}", f"n{dst}", dst) for src, dst in edges]


@pytest.mark.parametrize("shape", GRAPHS)
def test_leaders_match_greedy_selection_in_rank_order(spark, scale, shape):
    followers = set()
    for src, dst in sorted(GRAPHS[shape]):
        if src not in followers:
            followers.add(dst)
    edges = literal_table(spark, to_named_edges(GRAPHS[shape]), EDGE_SCHEMA)
    expected = to_named_edges(
        edge for edge in GRAPHS[shape] if edge[0] not in followers
    )
    assert_same_rows(edges_from_leaders(edges), expected)


@pytest.mark.parametrize("shape", GRAPHS)
def test_each_component_is_labeled_by_a_member_node(spark, shape):
    edges = [*GRAPHS[shape], (500, 501), (501, 500), (500, 500)]
    labels = dict(
        rows(connected_components(literal_table(spark, edges, "a int, b int")))
    )
    components = brute.components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == components.keys()
    for node, members in components.items():
        assert labels[node] in members and {labels[member] for member in members} == {
            labels[node]
        }
