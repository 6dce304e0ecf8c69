"""Test that Louvain batches candidate moves for the shuffle on large graphs without changing the result."""

from knotwork.algorithms import communities
from knotwork.plans import iteration
from tests.support import build_adjacency, create_topology


def test_batched_shuffle_selects_same_moves_including_hub(spark, monkeypatch, capsys):
    graph = build_adjacency(
        range(40),
        [(0, n) for n in range(1, 30)] + [(n, n + 1) for n in range(1, 39) if n != 37],
    )
    topology = create_topology(spark, graph)
    total_weight = sum(map(len, graph.values()))
    state_df = topology.out_degrees().selectExpr(
        "id", "1D * degree AS strength", "0D AS inside", "id div 2 AS community"
    )
    edges_df = topology.edges.join(
        state_df.selectExpr("id AS dst", "1D AS weight", "strength AS dst_strength"),
        "dst",
    )

    def collect_best_moves() -> list:
        with iteration.Adjacency(edges_df, loops_on=state_df.select("id")) as adjacency:
            moves_df = communities._find_best_moves(adjacency, state_df, total_weight)
            moves_df.explain()
            return sorted(moves_df.collect())

    unbatched_moves = collect_best_moves()
    monkeypatch.setattr(iteration, "MIN_PARTITION_EDGES", 1)
    monkeypatch.setattr(iteration, "MIN_LANE_EDGES", 1)
    assert (
        collect_best_moves() == unbatched_moves
        and len(unbatched_moves) == 40
        and unbatched_moves[-1]["best"] is None
    )
    assert "crate" in capsys.readouterr().out
