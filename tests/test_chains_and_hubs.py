"""Test that long chains do not need one iteration per vertex and that hubs do not cause task skew."""

import random

import pytest

from knotwork import Topology
from knotwork.algorithms import components
from knotwork.algorithms.betweenness import betweenness
from knotwork.algorithms.cores import core_numbers
from knotwork.algorithms.greedy import independent_set
from knotwork.plans import iteration
from knotwork.plans.workspace import CheckpointedState
from tests import brute_force
from tests.support import build_adjacency, assert_same_rows, settings, create_topology

CHAIN_LENGTH = 10_000


@pytest.fixture
def saves(monkeypatch) -> list:
    """Return a list that records one entry per `CheckpointedState.save` call."""
    original_save, calls = CheckpointedState.save, []
    monkeypatch.setattr(
        CheckpointedState,
        "save",
        lambda *args, **kwargs: calls.append(1) or original_save(*args, **kwargs),
    )
    return calls


def test_core_numbers_on_chain_with_ring_needs_few_checkpoints(spark, saves):
    ring_size = 100
    edges = spark.range(CHAIN_LENGTH + ring_size).selectExpr(
        "id AS src",
        f"if(id + 1 = {CHAIN_LENGTH + ring_size}, {CHAIN_LENGTH}, id + 1) AS dst",
    )
    cores = core_numbers(Topology(spark.range(CHAIN_LENGTH + ring_size), edges))
    assert_same_rows(cores, enumerate([1] * CHAIN_LENGTH + [2] * ring_size))
    assert len(saves) <= 30


def test_independent_set_on_ordered_chain_needs_few_checkpoints(spark, saves):
    edges = spark.range(CHAIN_LENGTH - 1).selectExpr("id AS src", "id + 1 AS dst")
    actual = independent_set(Topology(spark.range(CHAIN_LENGTH), edges))
    assert_same_rows(
        actual, [(vertex, vertex % 2 == 0) for vertex in range(CHAIN_LENGTH)]
    )
    assert len(saves) <= 20


def test_scc_on_long_cycle_needs_few_checkpoints(spark, saves):
    edges = spark.range(CHAIN_LENGTH).selectExpr(
        "id AS src", f"(id + 1) % {CHAIN_LENGTH} AS dst"
    )
    actual = components.strongly_connected_components(
        Topology(spark.range(CHAIN_LENGTH), edges)
    )
    assert_same_rows(
        actual, [(vertex, 0, CHAIN_LENGTH) for vertex in range(CHAIN_LENGTH)]
    )
    assert len(saves) <= 60


def test_scc_coarsening_does_not_merge_weakly_connected_cycles(spark, monkeypatch):
    monkeypatch.setattr(components, "SAVES_BEFORE_COARSENING", 1)
    rng, length = random.Random(1), 14
    cycle_edges = [
        (start + n, start + (n + 1) % length)
        for start in (0, length, 2 * length)
        for n in range(length)
    ]
    cross_edges = [
        (vertex, vertex + length) for vertex in rng.sample(range(2 * length), 4)
    ]
    graph = build_adjacency(range(3 * length), cycle_edges + cross_edges, directed=True)
    actual = components.strongly_connected_components(create_topology(spark, graph))
    assert_same_rows(
        actual, [(vertex, vertex - vertex % length, length) for vertex in graph]
    )


def test_betweenness_preaggregates_path_counts_for_hubs(spark, monkeypatch):
    monkeypatch.setattr(iteration, "MIN_LANE_EDGES", 1)
    graph = build_adjacency(
        range(42),
        [(hub, spoke) for hub in (0, 1) for spoke in range(2, 41)] + [(40, 41)],
    )
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        assert_same_rows(
            betweenness(create_topology(spark, graph)),
            brute_force.betweenness(graph).items(),
        )
