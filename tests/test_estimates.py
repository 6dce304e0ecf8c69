"""Accuracy tests that compare sampling and hashing algorithms with exact results."""

import math
import random
from collections import Counter

import pytest

from knotwork import GraphStore
from knotwork.algorithms import minhash, sampled_betweenness
from knotwork.jobs.centrality import betweenness_approximate
from knotwork.plans.frames import create_local_dataframe
from tests import brute_force
from tests.support import (
    build_adjacency,
    group_by_key,
    collect_rows,
    settings,
    create_topology,
)


def validate_and_compute_recall(
    rows: list[tuple], feature_sets: dict, top_k: int
) -> float:
    """Assert that `(id, other, overlap, score, rank)` rows form full, correctly scored rankings, and return the recall."""
    ids_by_feature = group_by_key(
        (feature, key) for key, features in feature_sets.items() for feature in features
    )
    matches_by_id = group_by_key(
        (key, (rank, other, overlap, score))
        for key, other, overlap, score, rank in rows
    )
    hits = []
    for key, features in feature_sets.items():
        overlaps = Counter(
            other
            for feature in features
            for other in ids_by_feature[feature]
            if other != key
        )
        scores = {
            other: shared / (len(features) + len(feature_sets[other]) - shared)
            for other, shared in overlaps.items()
        }
        top_scores = sorted(scores.values(), reverse=True)[:top_k]
        ranked_ids = sorted(
            (other for _, other, _, _ in matches_by_id[key]),
            key=lambda other: (-scores[other], other),
        )
        assert sorted(matches_by_id[key]) == [
            (n, other, overlaps[other], scores[other])
            for n, other in enumerate(ranked_ids, 1)
        ]
        assert len(set(ranked_ids)) == len(top_scores)
        hits += [scores[other] >= top_scores[-1] for other in ranked_ids]
    return sum(hits) / len(hits)


def create_features_df(spark, feature_sets: dict):
    return create_local_dataframe(
        spark,
        [(key, n) for key in feature_sets for n in feature_sets[key]],
        "id bigint, feature bigint",
    )


def generate_hub_feature_sets(size: int) -> dict:
    """Generate sets with ten of twelve hub features and six group-specific features. A third of the sets are identical."""
    rng = random.Random(size)
    group_features = (
        rng.sample(range(key // 8 * 9, key // 8 * 9 + 9), 6) for key in range(size)
    )
    feature_sets = {
        key: {*rng.sample(range(-12, 0), 10), *features}
        for key, features in enumerate(group_features)
    }
    return feature_sets | dict.fromkeys(range(0, size, 3), feature_sets[0])


def test_minhash_handles_shared_hubs_without_exact_search(spark, monkeypatch):
    monkeypatch.delattr(minhash, "most_similar")
    feature_sets = generate_hub_feature_sets(600)
    matches_df = minhash.most_similar_estimate(
        create_features_df(spark, feature_sets), top_k=3, hashes=96, bucket_size=48
    )
    assert validate_and_compute_recall(collect_rows(matches_df), feature_sets, 3) >= 0.9


def test_candidates_are_bounded_per_vertex_when_all_pairs_share_hubs(spark):
    size, num_hashes, bucket_size = 6000, 12, 16
    signatures_df = minhash.compute_signatures(
        create_features_df(spark, generate_hub_feature_sets(size)), num_hashes, seed=1
    )
    buckets = [
        ids
        for _, ids in collect_rows(
            minhash.build_band_buckets(signatures_df, num_hashes, bucket_size)
        )
    ]
    assert max(map(len, buckets)) <= bucket_size
    assert Counter(key for ids in buckets for key in ids) == dict.fromkeys(
        range(size), num_hashes
    )


def assert_within_tolerance(
    estimates: dict, exact: dict, rel_tol: float, abs_tol: float, sum_rel_tol: float
) -> None:
    assert estimates.keys() == exact.keys() and estimates != pytest.approx(exact)
    for vertex, value in exact.items():
        max_error = rel_tol * value + abs_tol * math.comb(len(exact), 2) if value else 0
        assert abs(estimates[vertex] - value) <= max_error
    assert sum(estimates.values()) == pytest.approx(
        sum(exact.values()), rel=sum_rel_tol
    )


def test_sampled_betweenness_meets_error_bound_on_citation_graph(spark, small, folder):
    estimates = dict(collect_rows(betweenness_approximate(spark, small.folder, folder)))
    assert_within_tolerance(
        estimates, brute_force.betweenness(small.linked), 0.1, 0.005, 0.05
    )
    assert "betweenness" in GraphStore(spark, folder).load().table("Paper").columns


def test_seeded_estimate_is_deterministic_on_disconnected_graph(spark):
    hub_edges = [(hub, leaf) for hub in (0, 1) for leaf in range(2, 70)]
    neighbors = build_adjacency(
        range(150),
        [*hub_edges, *((100, leaf) for leaf in range(101, 140)), (2, 70), (140, 141)],
    )

    def estimate_betweenness() -> dict:
        return dict(
            collect_rows(
                sampled_betweenness.betweenness_estimate(
                    create_topology(spark, neighbors), 0.2, 0.02, 0.2
                )
            )
        )

    baseline = estimate_betweenness()
    assert_within_tolerance(
        baseline, brute_force.betweenness(neighbors), 0.2, 0.02, 0.2
    )
    assert baseline[0] == pytest.approx(baseline[1])
    with settings(spark, shuffle_partitions="2"):
        assert estimate_betweenness() == baseline
