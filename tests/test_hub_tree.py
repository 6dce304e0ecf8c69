"""The bounding-box tree must match a brute-force all-pairs search while making far fewer comparisons."""

import random

import numpy as np
import pytest

from knotwork.algorithms import hub_tree
from knotwork.algorithms.hub_tree import POSITIVE_PRODUCT, SHARED_COSINE, top_k_by_tree
from knotwork.algorithms.recommendation import recommend_all
from knotwork.algorithms.similarity import most_similar
from tests.support import assert_same_rows
from tests.test_similarity import (
    best,
    cosine,
    generate_skewed_vectors,
    create_features_df,
)

NUM_VERTICES = 4000


def positive_product(a: dict, b: dict) -> float | None:
    product = sum(a[feature] * b[feature] for feature in a.keys() & b.keys())
    return product if product > 0 else None


def shared_cosine(a: dict, b: dict) -> float | None:
    return cosine(
        *(
            {feature: vector[feature] for feature in a.keys() & b.keys()}
            for vector in (a, b)
        )
    )


@pytest.mark.parametrize(
    ("likeness", "plain"),
    [(POSITIVE_PRODUCT, positive_product), (SHARED_COSINE, shared_cosine)],
    ids=["dot", "cosine"],
)
def test_top_k_is_exact_with_ties_zeros_negative_values_and_missing_hubs(
    spark, likeness, plain
):
    vectors = {
        v_id: {key: value / 8 for key, value in weights.items()}
        for v_id, weights in generate_skewed_vectors(4).items()
    }
    candidates = {v_id: vector for v_id, vector in vectors.items() if v_id % 5}
    expected = []
    for v_id, vector in vectors.items():
        scores = {
            other: plain(vector, candidates[other])
            for other in candidates.keys() - {v_id}
        }
        top_ids = best(
            {other: score for other, score in scores.items() if score is not None}, 4
        )
        expected += [
            (v_id, other, scores[other], rank)
            for rank, other in enumerate(top_ids, start=1)
        ]
    queries_df = create_features_df(spark, vectors).toDF("id", "feature", "value")
    candidates_df = create_features_df(spark, candidates).toDF(
        "other", "feature", "other_value"
    )
    assert_same_rows(
        top_k_by_tree(
            queries_df, candidates_df, spark.range(3).toDF("feature"), likeness, 4
        ),
        expected,
    )


def test_top_k_without_hub_features(spark):
    features_df = create_features_df(spark, {1: {7: 0.5}, 2: {7: 0.25}, 3: {8: 1.0}})
    queries_df = features_df.toDF("id", "feature", "value")
    candidates_df = features_df.toDF("other", "feature", "other_value")
    result_df = top_k_by_tree(
        queries_df, candidates_df, spark.range(0).toDF("feature"), POSITIVE_PRODUCT, 2
    )
    assert_same_rows(result_df, [(1, 2, 0.125, 1), (2, 1, 0.125, 1)])


@pytest.fixture(scope="module")
def crowd() -> dict[int, dict]:
    """Return randomly weighted vectors that share three hub features and each have one unique feature."""
    rng = random.Random(5)
    return {
        v_id: {key: rng.uniform(0.1, 10) for key in (0, 1, 2, 3 + v_id)}
        for v_id in range(NUM_VERTICES)
    }


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record an upper bound on the comparisons against bounding boxes or leaf entries at each traversal level."""
    original_children, counts = hub_tree._children, []

    def count_comparisons(frontier, probes, level):
        counts.append(frontier.count() * hub_tree.FAN_OUT)
        return original_children(frontier, probes, level)

    monkeypatch.setattr(hub_tree, "_children", count_comparisons)
    monkeypatch.setattr(hub_tree, "TRIES_PER_DESCENT", 1)
    return counts


def reference_top_k_neighbors(
    vectors: dict[int, dict], norm_dims: int, top_k: int
) -> list[list[int]]:
    """Return each vertex's top-k neighbors by hub dot product, divided by the norms of the first `norm_dims` weights."""
    weights = np.array([list(vector.values()) for vector in vectors.values()])
    normalized = weights[:, :3] / np.linalg.norm(
        weights[:, :norm_dims], axis=1, keepdims=True
    )
    scores = np.rint(normalized @ normalized.T * 1e9)
    np.fill_diagonal(scores, -np.inf)
    return np.argsort(-scores, axis=1, kind="stable")[:, :top_k].tolist()


def test_cosine_top_k_prunes_comparisons_with_shared_hubs(spark, crowd, compared):
    result_df = most_similar(create_features_df(spark, crowd), "cosine", top_k=3)
    neighbor_lists = enumerate(reference_top_k_neighbors(crowd, 4, 3))
    expected = [
        (v_id, other, rank)
        for v_id, neighbors in neighbor_lists
        for rank, other in enumerate(neighbors, start=1)
    ]
    assert_same_rows(result_df.select("id", "other", "rank"), expected)
    assert 0 < sum(compared) < NUM_VERTICES**2 / 8


def test_recommendations_prune_comparisons_with_shared_hubs(spark, crowd, compared):
    result_df = recommend_all(create_features_df(spark, crowd), peers=3, top_k=3)
    expected = []
    for user, peers in enumerate(reference_top_k_neighbors(crowd, 3, 3)):
        item_scores = {3 + peer: crowd[peer][3 + peer] for peer in peers}
        expected += [
            (user, item, item_scores[item], 1, rank)
            for rank, item in enumerate(best(item_scores, 3), start=1)
        ]
    assert_same_rows(result_df, expected)
    assert 0 < sum(compared) < NUM_VERTICES**2 / 8
