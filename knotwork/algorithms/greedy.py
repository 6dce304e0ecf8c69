"""Greedy graph colouring and maximal independent sets. Edges are treated as undirected.

A sequential greedy algorithm assigns each vertex a value based on its predecessors: the neighbours that come earlier
in the vertex order. Updating all vertices in parallel converges to the same result, and needs few iterations when the
order is random.
"""

from functools import partial

from pyspark.sql import DataFrame

from knotwork.functions.draws import random_bits
from knotwork.plans.iteration import (
    FRONTIER_CHECKPOINT_INTERVAL,
    Adjacency,
    aggregate_messages,
    until_stable,
)
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology

# Chain contraction costs about as much as this many checkpoints. Most graphs converge before reaching that many.
CHECKPOINTS_PER_CONTRACTION = 6


def coloring(topology: Topology, seed: int = 42) -> DataFrame:
    """Assign each vertex the smallest `color`, starting at 1, not used by its predecessors in a random order."""
    used_colors = "collect_set(if(id = dst, NULL, color))"
    free_color = f"array_min(array_except(sequence(1, size({used_colors}) + 1), {used_colors})) AS color"
    with Adjacency(
        _orient_edges_by_priority(topology, seed), loops_on=topology.vertices
    ) as adjacency:

        def update_colors(state: DataFrame) -> DataFrame:
            updated = aggregate_messages(
                adjacency.send(state),
                free_color,
                "max(if(id = dst, color, NULL)) AS before",
            )
            return updated.selectExpr("id", "color", "color <> before AS changed")

        return until_stable(
            topology.vertices.selectExpr("id", "1 AS color"), update_colors
        )


def independent_set(topology: Topology, seed: int | None = None) -> DataFrame:
    """Compute a maximal independent set, in which a vertex is `in_set` unless one of its predecessors is.

    Vertices are ordered by id, or randomly if `seed` is given. Each vertex tracks its number of pending predecessors
    in `waiting` and sends its own decision only once.
    """
    dag_edges = _orient_edges_by_priority(topology, seed)
    in_degrees = topology.for_every_vertex(
        dag_edges.groupBy("dst").count().toDF("id", "waiting"), waiting="0L"
    )
    initial_state = in_degrees.selectExpr(
        "*", "if(waiting = 0, true, NULL) AS in_set", "waiting = 0 AS changed"
    )
    with Adjacency(dag_edges) as adjacency:
        step = partial(_propagate_decisions, adjacency)
        contract = partial(_resolve_chains, adjacency)
        return until_stable(
            initial_state,
            step,
            contract,
            FRONTIER_CHECKPOINT_INTERVAL,
            CHECKPOINTS_PER_CONTRACTION,
        ).drop("waiting")


def _orient_edges_by_priority(topology: Topology, seed: int | None) -> DataFrame:
    def sort_key(id_col: str) -> str:
        return (
            id_col
            if seed is None
            else f"struct({random_bits(seed, id_col)} AS draw, {id_col} AS id)"
        )

    return materialize(
        topology.unweighted()
        .undirected()
        .edges.where(f"{sort_key('src')} < {sort_key('dst')}")
    )


def _propagate_decisions(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    inbox = aggregate_messages(
        adjacency.send_changes(state),
        "max(if(id = dst, in_set, NULL)) AS before",
        "max(if(id = dst, waiting, NULL)) - count_if(id <> dst) AS waiting",
        "bool_or(id <> dst AND in_set) AS is_covered",
    )
    decision = "coalesce(before, CASE WHEN is_covered THEN false WHEN waiting = 0 THEN true END)"
    return inbox.selectExpr(
        "id",
        "waiting",
        f"{decision} AS in_set",
        f"{decision} IS DISTINCT FROM before AS changed",
    )


def _resolve_chains(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Resolve dependency chains that would otherwise take one iteration per vertex.

    A vertex with a single pending predecessor, its `leader`, takes the opposite decision. Pointer jumping finds the
    head of each chain and the parity of each vertex's distance to it.
    """
    pending = state.where("in_set IS NULL OR changed").select("id")
    dependents = state.where("in_set IS NULL AND waiting = 1").selectExpr("id AS dst")
    links = (
        adjacency.send(pending)
        .join(dependents, "dst")
        .selectExpr("dst AS id", "id AS leader", "true AS is_odd")
    )
    chain_heads = until_stable(
        materialize(links), _jump_pointers, steps_per_save=FRONTIER_CHECKPOINT_INTERVAL
    )
    resolved = chain_heads.join(
        state.where("changed").selectExpr("id AS leader", "in_set"), "leader"
    )
    return state.join(
        resolved.selectExpr("id", "in_set <> is_odd AS follows"), "id", "left"
    ).selectExpr(
        "id",
        "waiting",
        "coalesce(in_set, follows) AS in_set",
        "changed OR follows IS NOT NULL AS changed",
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    next_links = links.selectExpr(
        "id AS leader", "leader AS further", "is_odd AS flips"
    )
    return links.join(next_links, "leader", "left").selectExpr(
        "id",
        "coalesce(further, leader) AS leader",
        "is_odd <> (flips IS TRUE) AS is_odd",
        "flips IS NOT NULL changed",
    )
