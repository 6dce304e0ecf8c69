"""Weakly and strongly connected components, using min-label propagation over randomized integer vertex ids."""

from collections.abc import Collection, Mapping
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.plans.iteration import (
    FRONTIER_CHECKPOINT_INTERVAL,
    Adjacency,
    aggregate_messages,
    repeat,
    until_stable,
)
from knotwork.plans.skew import Lanes, join_aggregates
from knotwork.plans.workspace import CheckpointedState, materialize, materialize_counted
from knotwork.topology import (
    IntegerIdMapping,
    Topology,
    contract_edges,
    with_both_directions,
)

STEPS_PER_LEVEL = 4
# A directed search coarsens the graph after this many checkpoints, and again each time the checkpoint count doubles.
SAVES_BEFORE_COARSENING = 8
# A pivot search is only worthwhile with at least MIN_PIVOT_EDGES edges. It stops after MAX_PIVOT_SAVES checkpoints,
# or once the frontier is less than MIN_FRONTIER_FRACTION of the visited vertices.
MIN_PIVOT_EDGES = 2**15
MAX_PIVOT_SAVES = 8
MIN_FRONTIER_FRACTION = 0.01


def _propagate_min_labels(
    adjacency: Adjacency, labels: Mapping[str, str], state: DataFrame
) -> DataFrame:
    """Run one superstep, lowering each column in `{column: edge condition}` to the minimum over matching edges."""
    min_exprs = {
        name: f"min(if(id = dst OR {condition}, {name}, NULL))"
        for name, condition in labels.items()
    }
    changed_expr = " OR ".join(
        f"{sql} < max(if(id = dst, {name}, NULL))" for name, sql in min_exprs.items()
    )
    columns = (f"{sql} AS {name}" for name, sql in min_exprs.items())
    return aggregate_messages(
        adjacency.send_changes(state), *columns, f"{changed_expr} AS changed"
    )


def _min_neighbor_labels(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Take the minimum neighbouring label. All labels are sent, since nearly all change in the first supersteps."""
    return aggregate_messages(adjacency.send(state), "min(label) AS label")


def component_labels(topology: Topology) -> DataFrame:
    """Return materialized `(id, label)` rows, where the label is the smallest id in the vertex's connected component.

    After a few supersteps, vertices that share a label are contracted and the search continues on the much
    smaller graph. With randomly ordered ids, as from `IntegerIdMapping`, even long chains need few such levels.
    """
    vertices = topology.vertices
    edges = topology.unweighted().undirected().saved().edges
    levels, remaining_edges = [], True
    while remaining_edges:
        initial_state = vertices.selectExpr("id", "id AS label")
        with Adjacency(edges, loops_on=vertices) as adjacency:
            levels.append(
                repeat(
                    initial_state,
                    partial(_min_neighbor_labels, adjacency),
                    STEPS_PER_LEVEL,
                )
            )
        edges, remaining_edges = materialize_counted(
            contract_edges(edges, levels[-1]).where("src <> dst")
        )
        vertices = edges.selectExpr("src AS id").distinct()
    return materialize(
        reduce(lambda coarser, finer: relabel_members(finer, coarser), reversed(levels))
    )


def relabel_members(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel materialized `(id, label)` members using `(old label, new label)` rows. Unmapped labels are kept."""
    joined = Lanes.for_lookups(members, "label").join(
        members, label_mapping.toDF("label", "new_label"), "id", "left"
    )
    return joined.selectExpr("id", "coalesce(new_label, label) AS label")


def label_by_min_id(labels: DataFrame, name: str) -> DataFrame:
    """Convert `(id, label)` rows to `(id, <name>, <name>_size)`, identifying each group by its smallest id."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(name), F.count("*").alias(f"{name}_size")
    )
    return join_aggregates(labels, groups, ["label"]).select("id", name, f"{name}_size")


def connected_components(topology: Topology) -> DataFrame:
    """Find groups of vertices connected by paths, ignoring edge directions."""
    id_mapping = IntegerIdMapping(topology.unweighted())
    return label_by_min_id(
        id_mapping.restore(component_labels(id_mapping.topology)), "component"
    )


def strongly_connected_components(topology: Topology) -> DataFrame:
    """Find groups of vertices that are mutually reachable along directed edges.

    Each vertex is labelled with the smallest id upstream and downstream of it. If the two match, it belongs to
    that id's component. Edges whose endpoints have different label pairs cannot be on a cycle and are
    dropped, and the search repeats on the remaining graph. Dead ends are trimmed before every search.

    In a giant component, labels would cross every edge many times. To avoid this, vertices on short cycles through a
    high-degree *pivot* are first contracted, using a forward-backward search that crosses each edge once per direction.
    """
    id_mapping = IntegerIdMapping(topology.unweighted())
    edges, num_edges = materialize_counted(_trim_dead_ends(id_mapping.topology.edges))
    labels = (
        _scc_labels_with_pivot(edges)
        if num_edges >= MIN_PIVOT_EDGES
        else _scc_labels(edges, num_edges)
    )
    components = label_by_min_id(id_mapping.restore(labels), "component")
    return topology.for_every_vertex(components, component="id", component_size="1L")


def _scc_labels_with_pivot(edges: DataFrame) -> DataFrame:
    bidirectional_edges = with_both_directions(edges)
    degree_products = bidirectional_edges.groupBy("src").agg(
        F.expr("double(count_if(forward)) * count_if(NOT forward) AS passages")
    )
    pivot = F.lit(
        degree_products.orderBy(F.desc("passages"), "src").first()["src"]
    ).cast("bigint")
    pivot_members = _find_pivot_scc(bidirectional_edges, pivot)
    for end in ("src", "dst"):
        edges = edges.join(
            pivot_members.select(F.col("id").alias(end), pivot.alias(f"new_{end}")),
            end,
            "left",
        )
    edges = edges.selectExpr(
        "coalesce(new_src, src) AS src", "coalesce(new_dst, dst) AS dst"
    )
    labels = _scc_labels(*materialize_counted(edges.where("src <> dst").distinct()))
    pivot_row = labels.where(F.col("id") == pivot).first()
    pivot_label = F.lit(pivot_row["label"]) if pivot_row else pivot
    return labels.where(F.col("id") != pivot).unionByName(
        pivot_members.withColumn("label", pivot_label)
    )


def _find_pivot_scc(bidirectional_edges: DataFrame, pivot: Column) -> DataFrame:
    """Return the materialized ids of the pivot and the vertices reached by both its forward and backward searches."""
    directions = bidirectional_edges.sparkSession.sql(
        "SELECT explode(array(true, false)) AS forward, true AS changed"
    )
    state = directions.withColumn("id", pivot)
    checkpoint = CheckpointedState()
    with Adjacency(bidirectional_edges, by=["forward"]) as adjacency:
        for _ in range(MAX_PIVOT_SAVES):
            for _ in range(FRONTIER_CHECKPOINT_INTERVAL):
                state = aggregate_messages(
                    adjacency.send_changes(state),
                    "NOT bool_or(id = dst) AS changed",
                    by=("forward",),
                )
            state, metrics = checkpoint.save(
                state, frontier="count_if(changed) / count(*)"
            )
            if metrics["frontier"] < MIN_FRONTIER_FRACTION:
                break
    return materialize(state.groupBy("id").count().where("count = 2").select("id"))


def _scc_labels(edges: DataFrame, num_edges: int) -> DataFrame:
    """Return `(id, label)` for at least the vertices on cycles. Each label is the id of a member of the component."""
    resolved = [edges.toDF("id", "label").limit(0)]
    while num_edges:
        labels = _smallest_either_way(edges, num_edges)
        resolved.append(
            labels.where("upstream = downstream").selectExpr("id", "upstream AS label")
        )
        unresolved = labels.where("upstream <> downstream")
        edges = materialize(
            edges.join(unresolved.withColumnRenamed("id", "src"), "src")
            .join(
                unresolved.withColumnRenamed("id", "dst"),
                ["dst", "upstream", "downstream"],
            )
            .select("src", "dst")
        )
        edges, num_edges = materialize_counted(_trim_dead_ends(edges))
    return union_all(resolved)


def _smallest_either_way(edges: DataFrame, size: int) -> DataFrame:
    """Return `(id, upstream, downstream)`: the smallest id that reaches each vertex and the smallest it can reach.

    Each edge implies that its source's upstream label reaches its target's downstream label. When paths are long,
    these pairs form a much smaller graph with much shorter paths, and searching it does most of the propagation.
    """
    labels = {"upstream": "forward", "downstream": "NOT forward"}
    checkpoint_counter = count(1)

    def shortcut(state: DataFrame) -> DataFrame:
        periods, remainder = divmod(next(checkpoint_counter), SAVES_BEFORE_COARSENING)
        if not remainder and periods.bit_count() == 1:
            coarse_edges, coarse_size = materialize_counted(
                _contract_edges(edges, state)
            )
            if 0 < coarse_size < size:
                state = materialize(
                    jump_labels(
                        labels, state, _smallest_either_way(coarse_edges, coarse_size)
                    )
                )
        return jump_labels(labels, state)

    vertices = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    initial_state = vertices.selectExpr(
        "id", "id AS upstream", "id AS downstream", "true AS changed"
    )
    with Adjacency(with_both_directions(edges)) as adjacency:
        return until_stable(
            initial_state,
            partial(_propagate_min_labels, adjacency, labels),
            shortcut,
            FRONTIER_CHECKPOINT_INTERVAL,
        )


def _contract_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    sources = state.selectExpr("id AS src", "upstream")
    targets = state.selectExpr("id AS dst", "downstream")
    pairs = (
        edges.join(sources, "src").join(targets, "dst").where("upstream <> downstream")
    )
    return pairs.selectExpr("upstream AS src", "downstream AS dst").distinct()


def jump_labels(
    labels: Collection[str], state: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Apply pointer jumping: replace each label with that vertex's own label in `lookup`, which defaults to `state`.

    All vertices of a giant component look up the same label, as do a hub's neighbours, so these hot keys are salted.
    """
    salting = Lanes.for_lookups(
        state.select(F.explode(F.array(*labels)).alias("asked")), "asked"
    )
    result = state
    lookup = state if lookup is None else lookup
    for name in labels:
        parent_labels = lookup.where(f"{name} < id").selectExpr(
            "id AS asked", f"{name} AS further"
        )
        joined = salting.join(
            result.withColumn("asked", F.col(name)), parent_labels, "id", "left"
        )
        updates = {
            name: F.coalesce("further", name),
            "changed": F.expr("changed OR further IS NOT NULL"),
        }
        result = joined.withColumns(updates).drop("asked", "further")
    return result


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge."""
    with_incoming, with_outgoing = (
        edges.selectExpr(end).distinct() for end in ("dst AS src", "src AS dst")
    )
    return edges.join(with_incoming, "src", "left_semi").join(
        with_outgoing, "dst", "left_semi"
    )
