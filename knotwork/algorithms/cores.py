"""K-core decomposition, ignoring edge directions.

Small components are peeled locally within tasks, as a `ComponentBatch`. Large ones use message passing.

Starting from its degree, each vertex lowers its estimate to the h-index of its neighbours' estimates until convergence
(Montresor, De Pellegrini and Miorandi). The `heard` column is a histogram of those estimates, so only changes are sent.
It stays small even for hubs, whose neighbours have few distinct values. `told` is the last estimate the vertex sent.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels
from knotwork.algorithms.islands import ComponentSplit, ComponentBatch
from knotwork.plans.frames import union_all
from knotwork.plans.iteration import (
    FRONTIER_CHECKPOINT_INTERVAL,
    Adjacency,
    aggregate_messages,
    with_pushdown_barrier,
    until_stable,
)
from knotwork.plans.workspace import materialize
from knotwork.topology import IntegerIdMapping, Topology

# Chain detection costs about as much as this many checkpoints, and most graphs converge sooner.
CHECKPOINTS_PER_CONTRACTION = 8
UPDATED_HISTOGRAM = """map_filter(
    map_zip_with(heard, moves, (value, holders, gained) -> zeroifnull(holders) + zeroifnull(gained)),
    (value, holders) -> holders > 0)"""
H_INDEX = """aggregate(
    sort_array(map_entries(heard), false), struct(0L AS seen, 0L AS best),
    (sofar, bar) -> struct(
        sofar.seen + bar.value AS seen, greatest(sofar.best, least(bar.key, sofar.seen + bar.value)) AS best)
).best"""


def core_numbers(topology: Topology) -> DataFrame:
    """For each vertex, return the largest k for which it belongs to a subgraph of minimum degree k."""
    id_mapping = IntegerIdMapping(topology.unweighted().undirected())
    split = ComponentSplit(id_mapping.topology)
    cores = [split.on_islands(_cores_by_peeling, "id bigint, core int")]
    if split.mainland:
        cores.append(_cores_by_messages(split.mainland))
    return topology.for_every_vertex(id_mapping.restore(union_all(cores)), core="0")


def _cores_by_peeling(islands: ComponentBatch) -> dict[str, np.ndarray]:
    """Repeatedly remove the minimum-degree vertices, cascading to any whose degree drops to that minimum or below."""
    degrees = islands.degrees.copy()
    cores = np.zeros(len(islands.ids), np.int32)
    while len(candidates := np.flatnonzero(cores == 0)):
        core = degrees[candidates].min()
        while len(
            peeled := np.unique(
                candidates[(degrees[candidates] <= core) & (cores[candidates] == 0)]
            )
        ):
            cores[peeled] = core
            candidates = islands.dst[islands.edges_from(peeled)]
            np.subtract.at(degrees, candidates, 1)
    return {"id": islands.ids, "core": cores}


def _cores_by_messages(numbered: Topology) -> DataFrame:
    empty_columns = (
        "bigint(NULL) AS told",
        "CAST(map() AS map<bigint, bigint>) AS heard",
    )
    initial_state = numbered.out_degrees().selectExpr(
        "id", "degree AS core", *empty_columns, "true AS changed"
    )
    with Adjacency(numbered.edges) as adjacency:
        step = partial(_lower_core_estimates, adjacency)
        shortcut = partial(_lower_chain_estimates, numbered.edges)
        cores = until_stable(
            initial_state,
            step,
            shortcut,
            FRONTIER_CHECKPOINT_INTERVAL,
            CHECKPOINTS_PER_CONTRACTION,
        )
    return cores.selectExpr("id", "int(core) AS core")


def _lower_core_estimates(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    state = with_pushdown_barrier(state)
    messages = adjacency.deliver(
        adjacency.send(state.where("changed").select("id", "core", "told")).drop("id")
    )
    deltas = messages.selectExpr(
        "dst", "stack(2, core, 1, told, -1) AS (value, gained)"
    ).dropna()
    net_deltas = deltas.groupBy("dst", "value").agg(F.sum("gained").alias("gained"))
    histogram_updates = aggregate_messages(
        net_deltas, "map_from_entries(collect_list(struct(value, gained))) AS moves"
    )
    return (
        state.join(histogram_updates, "id", "left")
        .selectExpr(
            "id",
            "core AS told",
            "moves",
            f"if(moves IS NULL, heard, {UPDATED_HISTOGRAM}) AS heard",
        )
        .selectExpr(
            "id",
            "told",
            "heard",
            f"if(moves IS NULL, told, least(told, {H_INDEX})) AS core",
        )
        .withColumn("changed", F.expr("core < told"))
    )


def _lower_chain_estimates(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Apply in one step the estimate decreases that would otherwise cascade vertex by vertex.

    A vertex is *tight* if losing any supporting neighbour would lower its estimate. Adjacent tight vertices with the
    same estimate depend on each other, so when one estimate drops, it drops for their whole connected component.
    """
    support_expr = "aggregate(map_entries(heard), 0L, (total, bar) -> total + if(bar.key >= told, bar.value, 0))"
    tight_vertices = materialize(
        state.where(f"{support_expr} <= told").select("id", "told", "changed")
    )
    sources, targets = (
        tight_vertices.selectExpr(f"id AS {end}", "told") for end in ("src", "dst")
    )
    tight_edges = (
        edges.join(sources, "src").join(targets, ["dst", "told"]).select("src", "dst")
    )
    chains = component_labels(
        Topology(tight_vertices.select("id"), tight_edges, symmetric=True)
    )
    changed_chains = materialize(
        chains.join(tight_vertices.where("changed"), "id").select("label").distinct()
    )
    affected_vertices = chains.join(changed_chains, "label").selectExpr(
        "id", "true AS falls"
    )
    updates = {
        "core": F.expr("if(falls, least(core, told - 1), core)"),
        "changed": F.expr("changed OR falls IS TRUE"),
    }
    return (
        state.join(affected_vertices, "id", "left").withColumns(updates).drop("falls")
    )
