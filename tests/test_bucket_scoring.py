"""Test that the vector index scores each bucket in bulk and emits only top-k candidates."""

import numpy as np

from knotwork.search import vector_index
from knotwork.search.sign_hashes import SignHashes
from tests.support import collect_rows
from tests.test_vector_index import validate_and_compute_recall, create_vectors_df


def test_search_prunes_comparisons_and_emitted_candidates(spark, folder, monkeypatch):
    rng = np.random.default_rng(2)
    original_meet_groups = vector_index.meet_groups
    pair_counts = []
    output_counts = []
    centers = rng.standard_normal((40, 16))
    items = dict(
        enumerate(
            np.float32(
                centers[rng.integers(40, size=6000)]
                + 0.1 * rng.standard_normal((6000, 16))
            )
        )
    )
    queries = dict(enumerate(np.float32(centers)))

    def record_counts(entries, probes, join_keys, *args):
        pair_counts.append(entries.join(probes, join_keys).count())
        output_counts.append(
            original_meet_groups(entries, probes, join_keys, *args).count()
        )
        return original_meet_groups(entries, probes, join_keys, *args)

    monkeypatch.setattr(vector_index, "meet_groups", record_counts)
    monkeypatch.setattr(vector_index, "LANE_ENTRIES", 100)
    index = vector_index.VectorIndex(spark, folder)
    index.build(create_vectors_df(spark, items), SignHashes(16, tables=1))
    assert (
        validate_and_compute_recall(
            collect_rows(index.search(create_vectors_df(spark, queries))),
            queries,
            items,
            10,
        )
        >= 0.95
    )
    assert 2 * sum(output_counts) < sum(pair_counts) < len(queries) * len(items) / 10
