"""Test that adjacency-list pair search gives exact path fractions and materializes few rows at any frontier size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from knotwork.algorithms import pair_search, sampled_betweenness
from knotwork.plans.frames import create_local_dataframe
from tests import brute_force
from tests.support import build_adjacency, collect_rows, settings, create_topology

CALL_COLUMNS = "call_id bigint, source bigint, target bigint"


def create_calls_df(spark, pairs):
    return create_local_dataframe(
        spark, [(call_id, *pair) for call_id, pair in enumerate(pairs)], CALL_COLUMNS
    )


@pytest.mark.parametrize("limit", [2**20, 25], ids=["in tasks", "some too large"])
def test_all_pairs_path_fractions_sum_to_exact_betweenness(spark, monkeypatch, limit):
    monkeypatch.setattr(pair_search, "MAX_SEARCH_EDGES", limit)
    monkeypatch.setattr(pair_search, "KNOWN_DEGREES", 3)
    edges = random.Random(5).sample(list(combinations(range(16), 2)), 30)
    adjacency = build_adjacency(range(19), [*edges, (16, 17)])
    topology = create_topology(spark, adjacency).undirected()
    expected = brute_force.betweenness(adjacency)
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        search = pair_search.PairSearch(topology)
        calls_df = create_calls_df(spark, combinations(range(19), 2))
        fractions_df, lengths_df = sampled_betweenness._search_pairs(
            search, topology, calls_df, 19
        )
    totals = Counter()
    for vertex, fraction in collect_rows(fractions_df):
        totals[vertex] += fraction
    assert {vertex: totals[vertex] for vertex in expected} == pytest.approx(expected)
    assert sum(length - 1 for (length,) in collect_rows(lengths_df)) == pytest.approx(
        sum(expected.values())
    )


def test_search_traverses_salted_hubs_unless_edge_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(pair_search, "MIN_LANE_EDGES", 10)
    adjacency = build_adjacency(
        range(52), [(hub, leaf) for hub in (0, 1) for leaf in range(2, 52)]
    )
    search = pair_search.PairSearch(create_topology(spark, adjacency).undirected())
    calls_df = create_calls_df(spark, [(0, 1)])
    solved_df, oversized_df = search.shares(calls_df)
    assert (
        collect_rows(solved_df) == [(2, list(range(2, 52)), [1 / 50] * 50)]
        and oversized_df is None
    )
    monkeypatch.setattr(pair_search, "MAX_SEARCH_EDGES", 40)
    solved_df, oversized_df = search.shares(calls_df)
    assert solved_df.isEmpty() and collect_rows(oversized_df) == [(0, 0, 1)]


def test_betweenness_estimate_does_not_materialize_row_per_traversed_edge(
    spark, saved_rows
):
    edges = [(left, right) for left in range(60) for right in range(60, 120)]
    sampled_betweenness.betweenness_estimate(
        create_topology(spark, build_adjacency(range(120), edges)), 0.2, 0.02, 0.2
    )
    assert max(saved_rows) <= 2 * len(edges)
