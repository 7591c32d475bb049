"""Tests for connected components on graphs far larger than the per-task row limit."""

import random
from itertools import pairwise

from billwright.operators.linking import connected_components
from tests.support import records


def test_finds_components_in_long_chains_and_star_graph(spark, small_tasks):
    shuffled_nodes = random.Random(3).sample(range(1000, 1300), 300)
    star_edges = [(2400, leaf) for leaf in range(2000, 2400)]
    edges = [
        *pairwise(range(500)),
        *pairwise(shuffled_nodes),
        *star_edges,
        (-1, -2),
        (9000, 9000),
    ]

    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))

    nodes_by_component = {}
    for node, component in records(labels):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-2, -1], range(500), range(1000, 1300), range(2000, 2401)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))
