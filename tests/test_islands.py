"""In-task computation for small components (islands) and message passing for large ones give the same results."""

from dataclasses import replace

import pytest

from knotwork.algorithms import cores, islands, ranking
from knotwork.algorithms.betweenness import betweenness
from knotwork.algorithms.distances import closeness
from knotwork.plans import iteration
from tests import brute_force
from tests.support import build_adjacency, assert_same_rows, settings, create_topology

RING_EDGES = [(n, (n + 1) % 30) for n in range(30)]
KITE_EDGES = [
    (40, 41),
    (40, 42),
    (41, 42),
    (41, 43),
    (42, 43),
    (40, 43),
    (43, 44),
    (44, 45),
]
HUB_EDGES = [(hub, spoke) for hub in (50, 51) for spoke in range(52, 70)] + [(69, 70)]


@pytest.fixture
def hubs_on_mainland(monkeypatch):
    monkeypatch.setattr(islands, "MAX_ISLAND_EDGES", 2 * len(KITE_EDGES))


def test_betweenness_skips_per_level_checkpoints_for_small_components(
    spark, saved_rows
):
    graph = build_adjacency(range(72), RING_EDGES + KITE_EDGES + HUB_EDGES)
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        assert_same_rows(
            betweenness(create_topology(spark, graph)),
            brute_force.betweenness(graph).items(),
        )
    assert len(saved_rows) < 20


def test_betweenness_with_parallel_source_batches_on_mixed_size_components(
    spark, hubs_on_mainland, monkeypatch
):
    monkeypatch.setattr(iteration, "MIN_LANE_EDGES", 1)
    graph = build_adjacency(range(39, 72), KITE_EDGES + HUB_EDGES)
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        scores_df = betweenness(create_topology(spark, graph), state_rows=250)
        assert_same_rows(scores_df, brute_force.betweenness(graph).items())


def test_closeness_skips_per_level_checkpoints_for_small_components(spark, saved_rows):
    graph = build_adjacency(range(47), RING_EDGES + KITE_EDGES, directed=True)
    assert_same_rows(
        closeness(create_topology(spark, graph)), brute_force.closeness(graph)
    )
    assert len(saved_rows) < 20


def test_closeness_with_two_source_batches_on_mixed_size_components(
    spark, hubs_on_mainland
):
    star_edges = [(50, spoke) if spoke % 2 else (spoke, 50) for spoke in range(51, 350)]
    graph = build_adjacency(range(39, 350), KITE_EDGES + star_edges, directed=True)
    assert_same_rows(
        closeness(create_topology(spark, graph), state_rows=1),
        brute_force.closeness(graph),
    )


def test_core_numbers_skip_message_passing_for_small_components(spark, monkeypatch):
    monkeypatch.delattr(cores, "until_stable")
    graph = build_adjacency(range(72), RING_EDGES + KITE_EDGES + HUB_EDGES)
    assert_same_rows(
        cores.core_numbers(create_topology(spark, graph)),
        brute_force.core_numbers(graph).items(),
    )


def test_core_numbers_converge_quickly_on_long_chain_with_mixed_size_components(
    spark, hubs_on_mainland, saved_rows
):
    graph = build_adjacency(
        range(400),
        RING_EDGES + KITE_EDGES + HUB_EDGES + [(n, n + 1) for n in range(70, 399)],
    )
    assert_same_rows(
        cores.core_numbers(create_topology(spark, graph)),
        brute_force.core_numbers(graph).items(),
    )
    assert len(saved_rows) <= 40


@pytest.mark.parametrize(
    "large",
    [[], RING_EDGES, HUB_EDGES],
    ids=["islands alone", "island is slower", "mainland is slower"],
)
def test_pagerank_stops_all_components_at_the_same_iteration(
    spark, hubs_on_mainland, monkeypatch, large
):
    if not large:
        monkeypatch.delattr(ranking, "_damped_scores")
    graph = build_adjacency(range(72), KITE_EDGES + large)
    scores_df = ranking.pagerank(replace(create_topology(spark, graph), symmetric=True))
    assert_same_rows(scores_df, brute_force.pagerank(graph).items())
