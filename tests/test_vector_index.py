"""Check the stored vector index against a reference dictionary and its searches against exact cosine similarity."""

from datetime import datetime

import numpy as np
import pytest

from knotwork import files
from knotwork.jobs.vector_index import maintain_vector_index, update_vector_index
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.tiers import count_parts_to_compact
from knotwork.search.sign_hashes import CODE_BITS, ProbeSequence, SignHashes
from knotwork.search.vector_index import VectorIndex
from tests.support import assert_same_rows, group_by_key, collect_rows


def create_vectors_df(spark, vectors: dict):
    rows = [
        (key, None if vector is None else list(map(float, vector)))
        for key, vector in vectors.items()
    ]
    return create_local_dataframe(spark, rows, "id bigint, vector array<float>")


def validate_and_compute_recall(
    results: list[tuple], queries: dict, items: dict, top_k: int
) -> float:
    """Assert `(query, item, score, rank)` results are complete, unique, sorted and correctly scored; return recall."""
    matrix = np.array(list(items.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    results_by_query = group_by_key(
        (query, (rank, item, score)) for query, item, score, rank in results
    )
    hits = []
    assert results_by_query.keys() == queries.keys()
    for query, vector in queries.items():
        similarities = dict(
            zip(items, matrix @ vector / np.linalg.norm(vector), strict=True)
        )
        ranks, item_ids, scores = zip(*sorted(results_by_query[query]), strict=True)
        assert ranks == tuple(range(1, min(top_k, len(items)) + 1)) and len(
            set(item_ids)
        ) == len(item_ids)
        assert scores == pytest.approx(
            [similarities[item] for item in item_ids], abs=1e-6
        )
        assert np.all(np.diff(scores) <= 1e-9)
        hits += [
            score >= sorted(similarities.values())[-len(ranks)] - 1e-6
            for score in scores
        ]
    return np.mean(hits)


@pytest.mark.parametrize("cosine", [0.5, 0.9])
def test_predicted_miss_probability_matches_observed_rate(cosine):
    miss_probabilities, observed_misses = [], []
    for seed in range(1500):
        hashes = SignHashes(2, tables=2, seed=seed)
        probes = ProbeSequence(hashes, np.array([[3.0, 0]]), depth=10)
        item_buckets = (
            hashes.codes(hashes.margins(np.array([[cosine, np.sqrt(1 - cosine**2)]])))
            >> CODE_BITS - 10
        )
        miss_probabilities.append(probes.miss_chances(np.array([cosine]))[0])
        observed_misses.append(
            (probes.buckets == item_buckets[..., None])[0].any(axis=0).cumsum() == 0
        )
    assert np.mean(observed_misses, axis=0) == pytest.approx(
        np.mean(miss_probabilities, axis=0), abs=0.035
    )


def test_tiered_compaction_bounds_write_amplification_and_skips_large_part():
    part_sizes = [10**6]
    rows_written = 0
    max_parts = 0
    for _ in range(10_000):
        part_sizes.append(1)
        if num_to_compact := count_parts_to_compact(part_sizes):
            part_sizes[-num_to_compact:] = [sum(part_sizes[-num_to_compact:])]
            rows_written += part_sizes[-1]
        max_parts = max(max_parts, len(part_sizes))
    assert part_sizes[0] == 10**6 and rows_written < 8 * 10_000 and max_parts < 20


def test_updates_are_incremental_and_atomic(spark, folder, monkeypatch):
    rng = np.random.default_rng(1)
    index = VectorIndex(spark, folder)
    initial_vectors = {key: rng.integers(1, 9, 4).tolist() for key in range(300)}
    invalid_vectors = {300: [0] * 4, 301: [1], None: [1] * 4}
    assert index.build(
        create_vectors_df(spark, initial_vectors | invalid_vectors), SignHashes(4, 2)
    ) == (300, 0, 0, 300)
    initial_files = set(index.vectors().inputFiles())

    target_vectors = {
        key: vector for key, vector in initial_vectors.items() if key > 2
    } | {3: [-1, 2, 3, 4], 500: [1, 0, 0, 0]}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_json", lambda *args: 1 / 0)
        index.update(create_vectors_df(spark, target_vectors))
    assert (
        index.status(create_vectors_df(spark, target_vectors))
        == index.update(create_vectors_df(spark, target_vectors))
        == (1, 1, 3, 298)
    )
    assert index.update(
        create_vectors_df(spark, target_vectors)
    ).count == 0 and index.versions() == [1, 2]

    for changes in (
        {3: [-2] * 4, 0: initial_vectors[0], 4: None},
        {500: None, 5: None, 6: None},
        {3: [np.nan] * 4},
        {7: None},
    ):
        index.apply(create_vectors_df(spark, changes))
    remaining_vectors = {
        key: vector for key, vector in initial_vectors.items() if key == 0 or key > 7
    }
    assert_same_rows(
        index.vectors(),
        [(key, list(map(float, vector))) for key, vector in remaining_vectors.items()],
    )
    new_files = set(index.vectors().inputFiles()) - initial_files
    assert (
        initial_files < set(index.vectors().inputFiles())
        and spark.read.parquet(*new_files).count() == 2 * 9
    )
    with pytest.raises(FileExistsError):
        index.build(create_vectors_df(spark, initial_vectors), SignHashes(4))


def test_search_compares_few_pairs_despite_many_duplicate_vectors(
    spark, folder, monkeypatch
):
    rng = np.random.default_rng(2)
    index = VectorIndex(spark, folder)
    original_probe = VectorIndex._probe
    pair_counts = []
    centers = rng.standard_normal((150, 16))
    items = dict(
        enumerate(
            np.float32(
                centers[rng.integers(150, size=4000)]
                + 0.2 * rng.standard_normal((4000, 16))
            )
        )
    )
    items |= dict.fromkeys(range(4000, 6000), items[0])
    noisy_centers = centers + 0.2 * rng.standard_normal(centers.shape)
    queries = dict(
        enumerate(
            np.float32(
                [*noisy_centers, *rng.standard_normal((3, 16)), items[0], items[0]]
            )
        )
    )

    def probe_spy(self, manifest, probes_df, depth, top_k):
        unfiltered_df = probes_df.selectExpr("* EXCEPT (to_beat)", "-1D AS to_beat")
        pair_counts.append(
            original_probe(self, manifest, unfiltered_df, depth, top_k).count()
        )
        return original_probe(self, manifest, probes_df, depth, top_k)

    monkeypatch.setattr(VectorIndex, "_probe", probe_spy)
    index.build(create_vectors_df(spark, items), SignHashes(16))
    queries_df = create_vectors_df(spark, queries | {900: None, 901: [0] * 16})
    results_df = index.search(queries_df)
    recall = validate_and_compute_recall(collect_rows(results_df), queries, items, 10)
    assert recall >= 0.95 and sum(pair_counts) < len(queries) * len(items) / 10
    assert index.measured_recall(queries_df, results_df) == pytest.approx(
        recall, abs=0.002
    )


@pytest.mark.parametrize("items", [{}, {1: [1, 0], 2: [-1, 0], 3: [0, 2]}])
def test_search_returns_all_vectors_when_index_is_smaller_than_top_k(
    spark, folder, items
):
    index = VectorIndex(spark, folder)
    index.build(create_vectors_df(spark, items), SignHashes(2))
    expected = [(7, 1, 1.0, 1), (7, 3, 0.0, 2), (7, 2, -1.0, 3)]
    assert_same_rows(
        index.search(create_vectors_df(spark, {7: [5, 0]})), expected[: len(items)]
    )


def test_maintenance_job_reports_update_counts_and_searches_current_nodes(
    spark, odd, folder
):
    def is_valid_vector(vector) -> bool:
        return (
            bool(vector)
            and len(vector) == 24
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    def is_current(node) -> bool:
        parent = nodes.get(node["parent_id"], {})
        is_synced_with_document = (
            parent.get("node_kind") == "Document"
            and parent["updated_at"] <= node["updated_at"]
        )
        return node["node_kind"] != "DocumentChunk" or is_synced_with_document

    nodes = odd.by_id("doc_nodes")
    valid_nodes = {
        key: node for key, node in nodes.items() if is_valid_vector(node["embedding"])
    }
    initial_ids = {
        key
        for key, node in valid_nodes.items()
        if node["updated_at"] < datetime(2024, 3, 1)
    }
    current_vectors = {
        key: node["embedding"] for key, node in valid_nodes.items() if is_current(node)
    }
    queries = {
        row["call_id"]: row["question_vector"]
        for row in odd.rows("query_calls")
        if row["endpoint"] == "search"
    }
    added = len(current_vectors.keys() - initial_ids)
    removed = len(initial_ids - current_vectors.keys())

    rows = collect_rows(maintain_vector_index(spark, odd.folder, folder))
    assert {row[4:] for row in rows} == {(added, removed, len(current_vectors))}
    results = [
        (call_id, node_id, cosine, rank) for call_id, rank, node_id, cosine, *_ in rows
    ]
    assert (
        validate_and_compute_recall(
            results,
            {
                call_id: vector
                for call_id, vector in queries.items()
                if is_valid_vector(vector)
            },
            current_vectors,
            10,
        )
        >= 0.9
    )
    status_df = spark.read.parquet(f"{folder}/status").select(
        "step", "added", "removed"
    )
    assert_same_rows(
        status_df,
        [("before", added, removed), ("update", added, removed), ("after", 0, 0)],
    )
    assert collect_rows(update_vector_index(spark, odd.folder, folder)) == [
        ("update", 2, 0, 0, 0, len(current_vectors))
    ]
