"""Test that candidate pairs outside the top k are pruned within the task that generates them."""

from knotwork.algorithms import similarity
from tests.support import assert_same_rows
from tests.test_similarity import best, create_features_df, jaccard


def test_only_vertices_with_many_features_skip_local_top_k_pruning(spark, monkeypatch):
    original_top_per_group = similarity.top_per_group
    pair_counts = []

    def spy_on_top_per_group(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_top_per_group(pairs_df, *args)

    monkeypatch.setattr(similarity, "top_per_group", spy_on_top_per_group)
    monkeypatch.setattr(similarity, "LANE_FEATURES", 5)
    vectors = {v: dict.fromkeys({0, 1 + v % 4, 5 + v % 7}, 1.0) for v in range(40)} | {
        40: dict.fromkeys(range(12), 1.0)
    }
    expected = []
    for vertex, vector in vectors.items():
        scores = {
            other: jaccard(vector, vectors[other])
            for other in vectors.keys() - {vertex}
        }
        expected += [
            (vertex, other, scores[other], rank)
            for rank, other in enumerate(best(scores, 2), 1)
        ]
    assert_same_rows(
        similarity.most_similar(create_features_df(spark, vectors), "jaccard", 2).drop(
            "overlap"
        ),
        expected,
    )
    assert pair_counts == [40 * 2 + 40]
