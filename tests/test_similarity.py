"""Optimizations for high-frequency (hub) features must exactly match a brute-force all-pairs comparison."""

import math
import random

import pytest

from knotwork.algorithms import recommendation, similarity
from knotwork.algorithms.similarity import knn_labels, most_similar
from knotwork.plans.frames import create_local_dataframe
from tests.support import assert_same_rows, group_by_key, collect_rows


def generate_skewed_vectors(seed: int) -> dict[int, dict]:
    """Generate sparse vectors with three hub features, many ties, and some zero and negative weights."""
    rng = random.Random(seed)
    vectors = {}
    for v_id in rng.sample(range(1000), 150):
        features = [
            hub
            for hub, probability in enumerate((0.8, 0.4, 0.3))
            if rng.random() < probability
        ]
        features += rng.sample(range(10, 70), rng.choice([0, 0, 1, 3]))
        vectors[v_id] = {
            feature: rng.choice([1.0, 1.0, 2.0, 3.5, 0.0, -1.0]) for feature in features
        }
    return vectors


def create_features_df(spark, vectors):
    rows = [
        (v_id, *entry) for v_id, vector in vectors.items() for entry in vector.items()
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, feature bigint, weight double"
    )


def cosine(a: dict, b: dict) -> float | None:
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        sum(a[feature] * b[feature] for feature in a.keys() & b.keys()) / norm_product
        if norm_product
        else None
    )


def jaccard(a: dict, b: dict) -> float:
    return len(a.keys() & b.keys()) / max(len(a | b), 1)


def best(scores: dict, top_k: int) -> list:
    return sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:top_k]


@pytest.mark.parametrize("measure", [cosine, jaccard])
def test_most_similar_is_exact_with_hubs(spark, measure):
    vectors, expected = generate_skewed_vectors(1), []
    for v_id, vector in vectors.items():
        scores = {
            other: score
            for other in vectors.keys() - {v_id}
            if (score := measure(vector, vectors[other]) or 0) > 0
        }
        expected += [
            (v_id, other, scores[other], rank)
            for rank, other in enumerate(best(scores, 2), start=1)
        ]
    result_df = most_similar(
        create_features_df(spark, vectors), measure.__name__, top_k=2, hub_holders=10
    )
    assert_same_rows(result_df.drop("overlap"), expected)


def test_recommendations_are_exact_with_item_and_user_skew(spark, monkeypatch):
    monkeypatch.setattr(recommendation, "PROLIFIC_RATINGS", 10)
    ratings = generate_skewed_vectors(2) | {
        -1: {item: 1 + item * 7 % 11 / 4 for item in range(200)}
    }
    expected = []
    for user, user_ratings in ratings.items():
        similarities = {}
        for other in ratings.keys() - {user}:
            co_rated = user_ratings.keys() & ratings[other].keys()
            similarities[other] = cosine(
                {item: user_ratings[item] for item in co_rated},
                {item: ratings[other][item] for item in co_rated},
            )
        peers = best(
            {
                other: score
                for other, score in similarities.items()
                if score is not None
            },
            5,
        )
        candidates = group_by_key(
            entry
            for peer in peers
            for entry in ratings[peer].items()
            if entry[0] not in user_ratings
        )
        means = {
            item: sum(weights) / len(weights) for item, weights in candidates.items()
        }
        expected += [
            (user, item, means[item], len(candidates[item]), rank)
            for rank, item in enumerate(best(means, 3), start=1)
        ]
    assert_same_rows(
        recommendation.recommend_all(
            create_features_df(spark, ratings), peers=5, top_k=3
        ),
        expected,
    )


def test_single_source_knn_label_matches_batch_result(spark):
    vectors = generate_skewed_vectors(3)
    features_df = create_features_df(spark, vectors)
    labels_df = create_local_dataframe(
        spark,
        [(v_id, [None, "a", "b", "c"][v_id % 4]) for v_id in vectors],
        "id bigint, label string",
    )
    batch_row = max(
        collect_rows(knn_labels(features_df, labels_df)), key=lambda row: row[-1]
    )
    assert collect_rows(knn_labels(features_df, labels_df, source=batch_row[0])) == [
        batch_row
    ]


def test_overlapping_hubs_do_not_cause_all_pairs_join(spark, monkeypatch):
    num_vertices = 2100
    original_join = similarity._matches
    join_row_counts = []
    features = {
        v: {hub for hub in (1, 2, 4) if (v % 7 + 1) & hub} | {-v, 10 + v // 2}
        for v in range(num_vertices)
    }

    def spy_on_join(query_df, candidate_df):
        join_row_counts.append(original_join(query_df, candidate_df).count())
        return original_join(query_df, candidate_df)

    monkeypatch.setattr(similarity, "_matches", spy_on_join)
    rows = [
        (vertex, feature, 1.0)
        for vertex, feature_set in features.items()
        for feature in feature_set
    ]
    features_df = create_local_dataframe(
        spark, rows, "id bigint, feature bigint, weight double"
    )
    result_df = most_similar(features_df, "jaccard", top_k=3, hub_holders=50)

    def get_top_neighbors(vertex: int) -> list[tuple]:
        query = features[vertex]
        scores = (
            (-len(query & candidate) / len(query | candidate), v)
            for v, candidate in features.items()
            if v != vertex
        )
        return [
            (vertex, other, rank)
            for rank, (_, other) in enumerate(sorted(scores)[:3], 1)
        ]

    assert_same_rows(
        result_df.select("id", "other", "rank"),
        [row for vertex in features for row in get_top_neighbors(vertex)],
    )
    assert len(join_row_counts) > 1 and sum(join_row_counts) < 60 * num_vertices
