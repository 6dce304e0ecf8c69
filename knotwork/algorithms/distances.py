"""Breadth-first search (BFS) distances, and closeness and harmonic centrality."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.all_sources import (
    sum_over_source_batches,
    assign_component_slots,
)
from knotwork.algorithms.components import component_labels
from knotwork.algorithms.islands import ComponentSplit, ComponentBatch
from knotwork.functions.draws import random_bits
from knotwork.operators.reads import filter_by_ids
from knotwork.plans.frames import union_all
from knotwork.plans.iteration import (
    FRONTIER_CHECKPOINT_INTERVAL,
    Adjacency,
    aggregate_messages,
    until_stable,
)
from knotwork.plans.ranking import top_per_group
from knotwork.plans.workspace import materialize
from knotwork.topology import IntegerIdMapping, Topology

WORD_BITS = 64
WORDS_PER_ROW = 4
SEARCHES_PER_ROW = WORD_BITS * WORDS_PER_ROW
SUM_COLUMNS = ("reached", "distances", "harmonic")


def shortest_distances(topology: Topology, source) -> DataFrame:
    """Return each vertex's `distance` from `source` and smallest shortest-path `parent_id`; null if unreachable."""
    agg_exprs = (
        "min(distance + int(id <> dst)) AS distance",
        "if(bool_or(id = dst), min(if(id = dst, parent_id, NULL)), min(id)) AS parent_id",
        "NOT bool_or(id = dst) AS changed",
    )
    initial_state = filter_by_ids(topology.vertices, "id", [source])
    initial_state = initial_state.selectExpr(
        "id", "0 AS distance", "if(false, id, NULL) AS parent_id", "true AS changed"
    )
    with Adjacency(topology.unweighted().saved().edges) as adjacency:

        def step(state: DataFrame) -> DataFrame:
            return aggregate_messages(adjacency.send_changes(state), *agg_exprs)

        bfs_tree = until_stable(
            initial_state, step, steps_per_save=FRONTIER_CHECKPOINT_INTERVAL
        )
    return topology.for_every_vertex(bfs_tree)


def closeness(topology: Topology, state_rows: int | None = None) -> DataFrame:
    """Compute exact `closeness` and `harmonic` centrality over the vertices reachable from each vertex.

    `reached` is the number of those vertices. Small components are searched locally within a task. For large
    components, `state_rows` limits the number of BFS state rows processed at once.
    """
    id_mapping = IntegerIdMapping(topology.unweighted())
    split = ComponentSplit(id_mapping.topology)
    sums = [
        split.on_islands(
            _small_component_distance_sums,
            "id bigint, reached bigint, distances bigint, harmonic double",
        )
    ]
    if split.mainland:
        slots = assign_component_slots(split.mainland_labels)
        with Adjacency(split.mainland.reversed().edges) as adjacency:
            sums.append(
                sum_over_source_batches(
                    slots,
                    partial(_distance_sums, adjacency),
                    SEARCHES_PER_ROW,
                    state_rows,
                )
            )
    return _compute_centralities(
        topology, id_mapping.restore(materialize(union_all(sums)))
    )


def _small_component_distance_sums(islands: ComponentBatch) -> dict[str, np.ndarray]:
    reached = distances = harmonic = 0
    for bfs in islands.waves():
        for distance, (frontier, _, _) in enumerate(bfs.levels(), 1):
            counts = np.bincount(bfs.source[frontier], minlength=len(islands.ids))
            reached = reached + counts
            distances = distances + counts * distance
            harmonic = harmonic + counts / distance
    return {
        "id": islands.ids,
        "reached": reached,
        "distances": distances,
        "harmonic": harmonic,
    }


def closeness_estimate(
    topology: Topology, landmarks: int = SEARCHES_PER_ROW, seed: int = 42
) -> DataFrame:
    """Estimate closeness from the distances to randomly sampled landmarks in each component.

    The result is exact for components with at most `landmarks` vertices.
    """
    id_mapping = IntegerIdMapping(topology.unweighted())
    random_order = [F.expr(random_bits(seed, "id")), "id"]
    sampled = top_per_group(
        component_labels(id_mapping.topology), ["label"], random_order, landmarks
    )
    with Adjacency(id_mapping.topology.reversed().edges) as adjacency:
        partial_sums = _distance_sums(
            adjacency, materialize(sampled.selectExpr("id", "rank - 1 AS slot"))
        )
    sums = partial_sums.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return _compute_centralities(topology, id_mapping.restore(sums)).select(
        "id", "closeness"
    )


def _compute_centralities(topology: Topology, sums: DataFrame) -> DataFrame:
    scores = sums.selectExpr(
        "id", "reached", "try_divide(reached, distances) AS closeness", "harmonic"
    )
    return topology.for_every_vertex(
        scores, reached="0L", closeness="0D", harmonic="0D"
    )


def _distance_sums(adjacency: Adjacency, targets: DataFrame) -> DataFrame:
    """Return partial `SUM_COLUMNS` aggregates of each vertex's distances to the `(id, slot)` targets.

    Each BFS uses one bit of a bitset, so a single row propagates hundreds of searches along an edge. Components are
    disconnected from each other, so they can reuse the same bits.
    """
    bitset_cols = [f"seen_{word}" for word in range(WORDS_PER_ROW)]
    initial_state = targets.selectExpr(
        "id",
        f"slot div {SEARCHES_PER_ROW} AS block",
        *(
            f"if(slot div {WORD_BITS} % {WORDS_PER_ROW} = {word}, shiftleft(1L, slot % {WORD_BITS}), 0L) AS {name}"
            for word, name in enumerate(bitset_cols)
        ),
        *(
            "0 AS depth",
            "0L AS reached",
            "0L AS distances",
            "0D AS harmonic",
            "true AS changed",
        ),
    )

    def previous_value(column: str) -> str:
        return f"coalesce(max(if(id = dst, {column}, NULL)), 0)"

    newly_reached = " + ".join(
        f"bit_count(bit_or({name}) ^ {previous_value(name)})" for name in bitset_cols
    )
    agg_exprs = (
        *(f"bit_or({name}) AS {name}" for name in bitset_cols),
        "max(depth) + 1 AS depth",
        f"{previous_value('reached')} + {newly_reached} AS reached",
        f"{previous_value('distances')} + ({newly_reached}) * (max(depth) + 1) AS distances",
        f"{previous_value('harmonic')} + ({newly_reached}) / (max(depth) + 1) AS harmonic",
        f"{newly_reached} > 0 AS changed",
    )

    def step(state: DataFrame) -> DataFrame:
        return aggregate_messages(
            adjacency.send_changes(state), *agg_exprs, by=("block",)
        )

    return until_stable(
        initial_state, step, steps_per_save=FRONTIER_CHECKPOINT_INTERVAL
    ).select("id", *SUM_COLUMNS)
