"""Test graph algorithms against reference implementations."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from knotwork import GraphStore
from knotwork.algorithms import (
    betweenness,
    communities,
    components,
    cores,
    distances,
    motifs,
    ranking,
)
from knotwork.algorithms.catalog import REQUIRED, AlgorithmCatalog
from knotwork.algorithms.embeddings import neighbor_means
from knotwork.algorithms.link_prediction import link_scores
from knotwork.jobs import algorithms, centrality, structure, traversal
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


def test_pagerank_is_stored_exported_and_ranked(spark, odd, folder):
    scores = brute_force.pagerank(odd.cited)
    top_vertices = sorted(scores, key=lambda v: (-round(scores[v], 9), v))[:100]
    expected = [
        (v, score, top_vertices.index(v) + 1 if v in top_vertices else None)
        for v, score in scores.items()
    ]
    assert_same_rows(
        centrality.pagerank(spark, odd.folder, folder, file_path=f"{folder}/scores"),
        expected,
    )
    assert_same_rows(
        GraphStore(spark, folder).load().table("Paper").select("v_id", "pagerank"),
        scores.items(),
    )
    assert spark.read.csv(f"{folder}/scores", header=True).count() == len(scores)


def test_weighted_pagerank(spark, odd):
    weights = {
        edge: row["weight"]
        for edge, row in odd.citations.items()
        if (row["weight"] or 0) > 0
    }
    out_weights = group_by_key(
        (source, weight) for (source, _), weight in weights.items()
    )
    transition_probs = {
        edge: weight / sum(out_weights[edge[0]]) for edge, weight in weights.items()
    }
    assert_same_rows(
        centrality.pagerank_weighted(spark, odd.folder),
        brute_force.pagerank_scores(odd.cited, transition_probs).items(),
    )


def test_article_rank(spark, odd):
    weights = {
        (src, dst): 1 / (len(odd.cited[src]) + len(odd.citations) / len(odd.cited))
        for src, dst in odd.citations
    }
    assert_same_rows(
        centrality.article_rank(spark, odd.folder),
        brute_force.pagerank_scores(odd.cited, weights).items(),
    )


def test_eigenvector(spark, odd):
    scores = dict.fromkeys(odd.cited, 1.0)
    for _ in range(20):
        sums = dict.fromkeys(scores, 0.0)
        for source, target in odd.citations:
            sums[target] += scores[source]
        norm = math.hypot(*sums.values())
        scores = {vertex: total / norm for vertex, total in sums.items()}
    assert_same_rows(
        centrality.eigenvector_centrality(spark, odd.folder), scores.items()
    )


def test_betweenness(spark, odd):
    assert_same_rows(
        centrality.betweenness_centrality(spark, odd.folder),
        brute_force.betweenness(odd.friends).items(),
    )


def test_closeness(spark, odd):
    assert_same_rows(
        centrality.closeness_harmonic_centrality(spark, odd.folder),
        brute_force.closeness(odd.friends),
    )


def test_approximate_closeness_is_within_tolerance(spark, odd):
    estimates = dict(collect_rows(centrality.closeness_approximate(spark, odd.folder)))
    assert estimates == pytest.approx(
        {row[0]: row[2] for row in brute_force.closeness(odd.linked)}, rel=0.1
    )


def test_single_source_distances_form_shortest_path_tree(spark, odd):
    levels = brute_force.distances(
        odd.cited, min(odd.cited, key=lambda v: (-len(odd.cited[v]), v))
    )
    parents = group_by_key(
        (dst, src)
        for src, dst in odd.citations
        if src in levels and levels[dst] == levels[src] + 1
    )
    expected = [(v, levels.get(v), min(parents[v], default=None)) for v in odd.cited]
    assert_same_rows(traversal.single_source_distances(spark, odd.folder), expected)


def test_strongly_connected_components(spark, odd):
    assert_same_rows(
        structure.strongly_connected_components(spark, odd.folder),
        brute_force.strong_components(odd.cited),
    )


def test_connected_components(spark, odd):
    assert_same_rows(
        structure.connected_components(spark, odd.folder),
        brute_force.strong_components(odd.friends),
    )


def test_core_numbers(spark, odd):
    assert_same_rows(
        structure.k_core_numbers(spark, odd.folder),
        brute_force.core_numbers(odd.friends).items(),
    )


def test_label_propagation(spark, odd):
    assert_same_rows(
        structure.label_propagation(spark, odd.folder),
        brute_force.label_propagation(odd.friends),
    )


def test_louvain_modularity_is_close_to_sequential_reference(spark, odd):
    rows = structure.louvain_communities(spark, odd.folder).collect()
    assignments = {row.paper_id: row.community for row in rows}
    members = group_by_key((row.community, row.paper_id) for row in rows)
    assert all(
        (row.community, row.community_size)
        == (min(members[row.community]), len(members[row.community]))
        for row in rows
    )
    assert all(
        set(group) <= brute_force.distances(odd.linked, label).keys()
        for label, group in members.items()
    )
    assert rows[0].modularity == pytest.approx(
        brute_force.modularity(odd.linked, assignments)
    )
    assert rows[0].modularity >= 0.95 * brute_force.modularity(
        odd.linked, brute_force.sequential_louvain(odd.linked)
    )


def test_coloring_is_proper_and_greedy(spark, odd):
    colors = dict(collect_rows(structure.graph_coloring(spark, odd.folder)))
    for vertex, neighbors in odd.friends.items():
        neighbor_colors = {colors[neighbor] for neighbor in neighbors}
        assert colors[vertex] not in neighbor_colors and neighbor_colors >= set(
            range(1, colors[vertex])
        )


def test_independent_sets(spark, odd):
    in_ordered_set = {}
    for vertex in sorted(odd.friends):
        in_ordered_set[vertex] = not any(map(in_ordered_set.get, odd.friends[vertex]))
    assert_same_rows(
        structure.independent_set_ordered(spark, odd.folder), in_ordered_set.items()
    )
    in_random_set = dict(
        collect_rows(structure.independent_set_random(spark, odd.folder))
    )
    assert all(
        in_random_set[v] != any(map(in_random_set.get, neighbors))
        for v, neighbors in odd.linked.items()
    )


def test_feature_table(spark, odd):
    friends = odd.friends
    ranks = brute_force.pagerank(odd.friends)
    ages = {
        v: math.nan if row["age"] is None else row["age"]
        for v, row in odd.by_id("persons").items()
    }
    expected = [
        (
            v,
            len(neighbors),
            sum(b in friends[a] for a, b in combinations(neighbors, 2)),
            ranks[v],
            sum(ages[neighbor] > ages[v] for neighbor in neighbors),
        )
        for v, neighbors in friends.items()
    ]
    assert_same_rows(algorithms.vertex_feature_table(spark, odd.folder), expected)


def test_catalog_validates_algorithm_names_and_parameters():
    catalog = AlgorithmCatalog()
    assert "pagerank" in catalog.names("centrality")
    assert (
        catalog["pagerank"].parameters.items()
        >= {
            "e_type": REQUIRED,
            "damping": 0.85,
            "maximum_iteration": 25,
        }.items()
    )
    for name, parameters, message in [
        ("page_rank", {}, "Unknown algorithm"),
        ("pagerank", {}, "Missing mandatory"),
        ("pagerank", {"e_type": "Cite", "speed": 2}, "Unknown parameters"),
    ]:
        with pytest.raises(ValueError, match=message):
            catalog.run(None, name, parameters)


@pytest.fixture
def awkward(monkeypatch) -> dict:
    """Build a directed graph with a hub split across partitions, a long ring, chained cycles and isolated vertices."""
    monkeypatch.setattr(iteration, "MIN_LANE_EDGES", 8)
    monkeypatch.setattr(iteration, "MIN_PARTITION_EDGES", 20)
    rng = random.Random(5)
    edges = [(0, n) for n in range(1, 120)] + [(n, 0) for n in range(1, 120, 7)]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    edges += pairwise([*range(130, 146), 130])
    edges += [
        edge
        for n in range(150, 162, 3)
        for edge in pairwise([n, n + 1, n + 2, n, n + 3])
    ]
    return build_adjacency(range(165), edges, directed=True)


def to_undirected(adjacency: dict) -> dict:
    return build_adjacency(
        adjacency,
        [(src, dst) for src, neighbors in adjacency.items() for dst in neighbors],
    )


def test_hub_splitting_does_not_affect_results(spark, awkward):
    topology = create_topology(spark, awkward)
    assert_same_rows(ranking.pagerank(topology), brute_force.pagerank(awkward).items())
    assert_same_rows(
        components.strongly_connected_components(topology),
        brute_force.strong_components(awkward),
    )
    assert_same_rows(
        cores.core_numbers(topology),
        brute_force.core_numbers(to_undirected(awkward)).items(),
    )


def test_triangles_at_split_hubs_are_counted_once(spark, awkward, monkeypatch):
    monkeypatch.setattr(motifs, "LISTS_PER_LANE", 2)
    graph = to_undirected(awkward)
    expected = [
        (v, sum(b in graph[a] for a, b in combinations(neighbors, 2)))
        for v, neighbors in graph.items()
    ]
    assert_same_rows(motifs.triangles(create_topology(spark, awkward)), expected)


def test_giant_component_label_lookup_avoids_skew(spark):
    vertices = spark.range(6000).selectExpr("xxhash64(id) AS id")
    min_id, second_id = (row.id for row in vertices.orderBy("id").take(2))
    state = vertices.selectExpr(
        "id",
        f"if(id <= {second_id}L, {min_id}L, {second_id}L) AS label",
        "false AS changed",
    )
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        relabeled = components.jump_labels(["label"], state).selectExpr(
            "spark_partition_id()", "label"
        )
        partitions = group_by_key(map(tuple, relabeled.collect()))
    assert (
        sum(partitions.values(), []) == [min_id] * 6000
        and max(map(len, partitions.values())) < 4500
    )


def test_hub_label_lookup_avoids_skew_with_sequential_ids(spark):
    state = spark.range(6000).selectExpr(
        "id", "if(id <= 1, 0L, 1L) AS label", "false AS changed"
    )
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        relabeled = components.jump_labels(["label"], state).selectExpr(
            "spark_partition_id()", "label"
        )
        partitions = group_by_key(map(tuple, relabeled.collect()))
    assert (
        sum(partitions.values(), []) == [0] * 6000
        and max(map(len, partitions.values())) < 4500
    )


def test_neighbor_means_handles_hubs_across_arrow_batches(spark, awkward):
    topology = create_topology(spark, awkward)
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        means = neighbor_means(
            topology,
            topology.vertices.selectExpr("id", "array(double(id))"),
            length=1,
            hops=1,
        )
    assert_same_rows(
        means,
        [
            (v, len(neighbors), [sum(neighbors) / max(len(neighbors), 1)])
            for v, neighbors in to_undirected(awkward).items()
        ],
    )


def test_betweenness_with_multiple_source_batches(spark, awkward):
    scores = betweenness.betweenness(create_topology(spark, awkward), state_rows=10_000)
    assert_same_rows(scores, brute_force.betweenness(to_undirected(awkward)).items())


@pytest.mark.parametrize("state_rows", [1, 1000], ids=["two waves", "one wave"])
def test_closeness_respects_edge_direction_for_any_state_limit(spark, state_rows):
    tree = build_adjacency(
        range(300), [(n // 20, n) for n in range(300)], directed=True
    )
    assert_same_rows(
        distances.closeness(create_topology(spark, tree), state_rows),
        brute_force.closeness(tree),
    )


def test_louvain_iterates_until_no_gain_exceeds_tolerance(spark):
    clique_edges = [
        edge
        for start in range(0, 24, 4)
        for edge in combinations(range(start, start + 4), 2)
    ]
    ring = build_adjacency(
        range(24),
        [*clique_edges, *((n, (n + 1) % 24) for n in range(3, 24, 4))],
        directed=True,
    )
    actual = communities.louvain(create_topology(spark, ring), tolerance=0).select(
        "id", "community"
    )
    assert_same_rows(actual, [(n, n - n % 4) for n in range(24)])


def test_connected_components_converges_on_long_chain(spark):
    chain = build_adjacency(range(3000), pairwise(range(3000)), directed=True)
    assert_same_rows(
        components.connected_components(create_topology(spark, chain)),
        [(n, 0, 3000) for n in chain],
    )


def test_counts_cycles_longer_than_four_edges(spark, awkward):
    paths = (
        path
        for source in awkward
        for path in brute_force.simple_paths(awkward, source, 5)
    )
    cycles = group_by_key(
        (len(path), path)
        for path in paths
        if path[0] == min(path) and path[0] in awkward[path[-1]]
    )
    expected = [
        (n, len(cycles[n]), len({v for cycle in cycles[n] for v in cycle}))
        for n in range(2, 7)
    ]
    assert_same_rows(
        motifs.cycle_counts(create_topology(spark, awkward), max_length=6), expected
    )


def test_link_scores_for_explicit_pairs(spark):
    square = create_topology(
        spark,
        build_adjacency(
            range(5), [(0, 1), (1, 2), (2, 3), (3, 0), (1, 3)], directed=True
        ),
    )
    scores = link_scores(
        square, create_local_dataframe(spark, [(2, 0), (0, 4)], "a bigint, b bigint")
    )
    assert_same_rows(
        scores, [(2, 0, 2, 2, 4, 2 / math.log(3), 2 / 3), (0, 4, 0, 2, 0, 0.0, 0.0)]
    )


def test_graphs_without_edges(spark):
    edgeless = create_topology(spark, {1: set(), 2: set()})
    assert_same_rows(communities.louvain(edgeless), [(1, 1, 1, 0.0), (2, 2, 1, 0.0)])
    assert_same_rows(ranking.eigenvector(edgeless, iterations=2), [(1, 0.0), (2, 0.0)])
    assert_same_rows(betweenness.betweenness(edgeless), [(1, 0.0), (2, 0.0)])
