import random
from itertools import pairwise, product

import pytest

from knotwork.jobs import traversal
from knotwork.operators import paths as path_search
from knotwork.operators import set_paths
from knotwork.operators.paths import all_paths, shortest_paths
from knotwork.operators.set_paths import all_paths_between, shortest_paths_between
from knotwork.plans import iteration
from knotwork.plans.frames import create_local_dataframe
from tests import brute_force
from tests.support import (
    build_adjacency,
    assert_same_rows,
    group_by_key,
    collect_rows,
    settings,
    create_topology,
)

# Covers two tied shortest paths from 1 to 5, longer paths, a cycle that walks could repeat, and an isolated vertex.
ROAD_ADJACENCY = build_adjacency(
    range(1, 10),
    [
        *pairwise([1, 2, 3, 4, 5]),
        *pairwise([1, 6, 7, 4]),
        *pairwise([7, 8, 4]),
        (8, 2),
        (3, 6),
        (7, 6),
    ],
    directed=True,
)
CALLS = [
    (call_id, *endpoints)
    for call_id, endpoints in enumerate(product([*ROAD_ADJACENCY, 99, None], repeat=2))
]


@pytest.fixture
def calls(spark):
    return create_local_dataframe(
        spark, 2 * CALLS, "call_id bigint, source bigint, target bigint"
    )


def reference_paths_by_call(max_length: int) -> dict:
    return group_by_key(
        (call_id, path)
        for call_id, source, target in CALLS
        if source in ROAD_ADJACENCY
        for path in brute_force.simple_paths(ROAD_ADJACENCY, source, max_length)
        if path[-1] == target
    )


@pytest.mark.parametrize("max_length", [3, 6, 1000])
def test_all_shortest_paths(spark, calls, max_length):
    expected_vertices, expected_edges = set(), set()
    for call_id, paths in reference_paths_by_call(max_length).items():
        for path in (path for path in paths if len(path) == min(map(len, paths))):
            expected_vertices |= {
                (call_id, vertex, step, len(path) - 1)
                for step, vertex in enumerate(path)
            }
            expected_edges |= {
                (call_id, *edge, step, len(path) - 1)
                for step, edge in enumerate(pairwise(path), start=1)
            }
    result = shortest_paths(
        create_topology(spark, ROAD_ADJACENCY), calls, max_length, all_shortest=True
    )
    assert_same_rows(result.vertices, expected_vertices)
    assert_same_rows(result.edges, expected_edges)


def test_all_paths_never_repeat_a_vertex(spark, calls):
    lengths = group_by_key(
        ((call_id, *edge), len(path) - 1)
        for call_id, paths in reference_paths_by_call(6).items()
        for path in paths
        for edge in pairwise(path)
    )
    result = all_paths(create_topology(spark, ROAD_ADJACENCY), calls, 6)
    assert_same_rows(
        result.edges, [(*key, min(values)) for key, values in lengths.items()]
    )
    assert_same_rows(
        result.vertices.drop("min_length"),
        {(call_id, vertex) for call_id, *edge in lengths for vertex in edge},
    )


def test_hubs_are_salted_and_cached_edges_are_not_reshuffled(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(iteration, "MIN_LANE_EDGES", 1)
    monkeypatch.setattr(iteration, "MIN_PARTITION_EDGES", 1)
    original_materialize = path_search.materialize_counted
    plans = []

    def explain_and_materialize(df):
        df.explain()
        plans.append(
            capsys.readouterr().out.partition("InMemoryRelation")[0].splitlines()
        )
        return original_materialize(df)

    monkeypatch.setattr(path_search, "materialize_counted", explain_and_materialize)
    calls_df = create_local_dataframe(
        spark, [(0, 6, 5)], "call_id bigint, source bigint, target bigint"
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        result = shortest_paths(create_topology(spark, ROAD_ADJACENCY), calls_df, 3)
    assert_same_rows(result.vertices.select("step", "id"), enumerate([6, 7, 4, 5]))
    # The cache's partitioning is only available to the planner after the first step populates it.
    assert len(plans) == 4
    for plan in plans[2:]:
        operators_above_cache = "".join(plan[-4:])
        assert (
            "InMemoryTableScan" in operators_above_cache
            and "_lane" in operators_above_cache
        )
        assert "Exchange" not in operators_above_cache


def test_all_paths_between_counts_source_target_pairs(spark):
    schema = "request int, id bigint"
    sources_df = create_local_dataframe(
        spark, [(1, 6), (1, 6), (1, 8), (1, None), (2, 9)], schema
    )
    targets_df = create_local_dataframe(
        spark, [(1, 4), (1, 8), (1, 99), (2, 1)], schema
    )
    result = all_paths_between(
        create_topology(spark, ROAD_ADJACENCY), sources_df, targets_df, max_length=2
    )
    assert_same_rows(
        result.edges,
        [(1, 6, 7, 2, 2), (1, 7, 4, 1, 2), (1, 7, 8, 1, 2), (1, 8, 4, 1, 1)],
    )
    assert_same_rows(
        result.vertices, [(1, 6, 2, 2), (1, 7, 2, 2), (1, 4, 2, 1), (1, 8, 2, 1)]
    )


@pytest.mark.parametrize("max_length", [4, 11])
def test_shortest_paths_between_sets_spanning_multiple_bitset_words(spark, max_length):
    rng = random.Random(5)
    adjacency = build_adjacency(
        range(150),
        [(rng.randrange(150), rng.randrange(150)) for _ in range(260)],
        directed=True,
    )
    endpoints = [
        [(1, v) for v in rng.sample(range(150), 70)]
        + [(2, v) for v in (3, 4, 4, 999, None)]
        for _ in range(2)
    ]
    distances = {
        vertex: brute_force.distances(adjacency, vertex) for vertex in adjacency
    }
    pairs = {
        (request, src, dst)
        for (request, src), (dst_request, dst) in product(*endpoints)
        if request == dst_request and 0 < distances.get(src, {}).get(dst, 0)
    }
    pairs = [
        (request, src, dst, distances[src][dst])
        for request, src, dst in pairs
        if distances[src][dst] <= max_length
    ]

    def compute_expected_stats(subpaths, subpath_length: int) -> list[tuple]:
        lengths = group_by_key(
            ((request, *subpath), length)
            for request, src, dst, length in pairs
            for subpath in subpaths
            if distances[src].get(subpath[0], 999)
            + subpath_length
            + distances[subpath[-1]].get(dst, 999)
            == length
        )
        return [(*key, len(values), min(values)) for key, values in lengths.items()]

    args = [
        create_topology(spark, adjacency),
        *(
            create_local_dataframe(spark, rows, "request int, id bigint")
            for rows in endpoints
        ),
    ]
    result = shortest_paths_between(*args, max_length)
    expected_edges = compute_expected_stats(collect_rows(args[0].edges), 1)
    assert_same_rows(result.edges, expected_edges)
    assert_same_rows(
        result.vertices, compute_expected_stats([(vertex,) for vertex in adjacency], 0)
    )
    if max_length == 4:
        single_path_edges = collect_rows(
            shortest_paths_between(*args, max_length, all_shortest=False).edges
        )
        assert {row[:3] for row in single_path_edges} < {
            row[:3] for row in expected_edges
        }
        assert sum(row[3] for row in single_path_edges) == sum(
            length for *_, length in pairs
        )


def test_shortest_paths_between_scales_with_set_sizes_not_cross_product(
    spark, monkeypatch
):
    original_materialize = set_paths.materialize_counted
    row_counts = []

    def materialize_and_record_count(df):
        materialized_df, row_count = original_materialize(df)
        row_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(set_paths, "materialize_counted", materialize_and_record_count)
    sources, targets = range(1, 301), range(301, 601)
    single_hub_graph = build_adjacency(
        range(601), [*product(sources, [0]), *product([0], targets)], directed=True
    )
    endpoint_dfs = (
        create_local_dataframe(
            spark, [(1, v) for v in vertices], "request int, id bigint"
        )
        for vertices in (sources, targets)
    )
    result = shortest_paths_between(
        create_topology(spark, single_hub_graph), *endpoint_dfs
    )
    assert collect_rows(result.edges.groupBy("pairs", "min_length").count()) == [
        (300, 2, 600)
    ]
    assert max(row_counts) < 2000


def test_one_shortest_path_per_call(spark, odd):
    steps_by_call = group_by_key(
        (row.call_id, (row.step, row.paper_id, row.path_length))
        for row in traversal.shortest_path(spark, odd.folder).collect()
    )
    reachable_count = 0
    for call in (
        c
        for c in odd.rows("query_calls")
        if c["endpoint"] == "shortestpath" and c["source_id"] in odd.cited
    ):
        length = brute_force.distances(odd.cited, call["source_id"]).get(
            call["target_id"], 99
        )
        if length <= 6:
            steps, path, lengths = zip(
                *sorted(steps_by_call[call["call_id"]]), strict=True
            )
            assert steps == tuple(range(length + 1)) and set(lengths) == {length}
            assert (path[0], path[-1]) == (call["source_id"], call["target_id"])
            assert all(edge in odd.citations for edge in pairwise(path))
            reachable_count += 1
    assert len(steps_by_call) == reachable_count > 0
