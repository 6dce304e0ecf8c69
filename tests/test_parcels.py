"""Test that shuffling vectors in batches produces the same sums as a join."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from knotwork.algorithms.embeddings import random_projection
from knotwork.plans import parcels
from knotwork.plans.frames import create_local_dataframe
from tests.support import (
    build_adjacency,
    assert_same_rows,
    collect_rows,
    settings,
    create_topology,
)


@pytest.mark.parametrize(
    "key", ["{}", "struct(string({0} % 2) AS kind, string({0} div 2) AS name)"]
)
def test_sums_handle_hubs_and_missing_or_duplicate_vectors(spark, monkeypatch, key):
    monkeypatch.setattr(parcels, "TASK_BYTES", 2**14)
    monkeypatch.setattr(parcels, "LANE_ORDERS", 40)
    pairs = [
        *np.random.default_rng(0).integers(100, size=(400, 2)).tolist(),
        *((0, n) for n in range(100)),
    ]
    pairs += [(n, 1) for n in range(100)]
    vectors = [(n, [n / 7, 1.0]) for n in [*range(90), 5]]
    expected = defaultdict(float)
    for source, target in pairs:
        for vector in (vector for vertex, vector in vectors if vertex == source):
            expected[target] += np.array(vector)
    requests_df = create_local_dataframe(
        spark, pairs, "id bigint, dst bigint"
    ).selectExpr(key.format("id"), "dst", "dst")
    vectors_df = create_local_dataframe(
        spark, vectors, "id bigint, vector array<double>"
    ).selectExpr(key.format("id"), "vector")
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        sums_df = parcels.Orders(requests_df, len(vectors), 16).sums(vectors_df)
        assert_same_rows(
            sums_df, [(target, total.tolist()) for target, total in expected.items()]
        )


def test_sums_are_empty_when_no_request_matches_a_vector(spark):
    requests = parcels.Orders(spark.range(3).selectExpr("id", "id", "id"), 1, 8)
    assert requests.sums(spark.range(9, 10).selectExpr("id", "array(1D)")).isEmpty()


def test_hub_shuffles_one_vector_as_source_or_target():
    leaves = np.arange(1, 500)
    hub = np.zeros(499, np.int64)
    star_batch = parcels.VectorBatch(
        np.ones((500, 3)), np.append(hub, leaves), pa.array(np.append(leaves, hub))
    )
    assert [
        batch.vectors.tolist() for batch in parcels._with_partial_sums(star_batch)
    ] == [[[1] * 3], [[499] * 3]]


def test_random_projection_sizes_partitions_by_bytes_without_changing_results(
    spark, monkeypatch
):
    topology = create_topology(
        spark,
        build_adjacency(
            range(61), [pair for n in range(1, 60) for pair in ((0, n), (n - 1, n))]
        ),
    )
    baseline_df = random_projection(topology, 16, (1, 2))
    monkeypatch.setattr(parcels, "TASK_BYTES", 2**13)
    monkeypatch.setattr(parcels, "LANE_ORDERS", 10)
    small_partitions_df = random_projection(topology, 16, (1, 2))
    assert len(small_partitions_df.inputFiles()) > len(baseline_df.inputFiles())
    assert sorted(collect_rows(small_partitions_df)) == sorted(
        collect_rows(baseline_df)
    )
