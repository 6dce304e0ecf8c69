"""Test that a giant strongly connected component is contracted around a pivot before label propagation."""

import pytest

from knotwork.algorithms import components
from tests import brute_force
from tests.support import build_adjacency, assert_same_rows, create_topology


@pytest.mark.parametrize(
    "detour", [[], [(1, 50), (50, 51), (51, 2)]], ids=["wholly merged", "partly merged"]
)
def test_label_propagation_runs_only_on_contracted_graph(spark, monkeypatch, detour):
    original_propagate = components._smallest_either_way
    sizes = []
    monkeypatch.setattr(
        components,
        "_smallest_either_way",
        lambda df, size: sizes.append(size) or original_propagate(df, size),
    )
    monkeypatch.setattr(components, "MIN_PIVOT_EDGES", 1)
    monkeypatch.setattr(components, "MAX_PIVOT_SAVES", 1)
    star_edges = [edge for leaf in range(1, 40) for edge in ((0, leaf), (leaf, 0))]
    graph = build_adjacency(
        range(53),
        [*star_edges, *detour, (0, 41), (41, 42), (42, 41), (43, 0)],
        directed=True,
    )
    components_df = components.strongly_connected_components(
        create_topology(spark, graph)
    )
    assert_same_rows(components_df, brute_force.strong_components(graph))
    assert max(sizes) < 10
