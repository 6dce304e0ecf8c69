"""Test that MinHash scores large and small sets exactly without materializing a row per band or candidate."""

from knotwork.algorithms import minhash
from tests.support import collect_rows
from tests.test_estimates import create_features_df, validate_and_compute_recall


def test_scores_are_exact_without_materializing_row_per_band(
    spark, saved_rows, monkeypatch
):
    monkeypatch.setattr(minhash, "LISTED_FEATURES", 8)
    feature_sets = {
        key: {key // 6 * 20 + n for n in range(6 + key % 6)} for key in range(60)
    }
    num_hashes = 64
    most_similar_df = minhash.most_similar_estimate(
        create_features_df(spark, feature_sets), top_k=1, hashes=num_hashes
    )
    assert (
        validate_and_compute_recall(collect_rows(most_similar_df), feature_sets, 1)
        >= 0.9
    )
    assert max(saved_rows) < len(feature_sets) * num_hashes / 2
