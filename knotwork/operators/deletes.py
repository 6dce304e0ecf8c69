"""Delete vertices, edges and entire types. Vertex deletes always cascade to incident edges."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.conditions import Condition, parse_sort_order
from knotwork.graph import PropertyGraph, conform_to_schema, swap_endpoints
from knotwork.operators.integrity import (
    get_cascade_delete_keys,
    add_tombstones,
    exclude_vertices,
)
from knotwork.operators.merging import MutationResult
from knotwork.operators.reads import (
    EDGE_COLUMNS,
    EdgeLookup,
    select_vertices,
    union_edges,
)
from knotwork.plans.frames import union_all
from knotwork.plans.patches import make_delete_patch
from knotwork.plans.ranking import top_per_group
from knotwork.plans.workspace import materialize


def _validate_sort_and_limit(sort: str | None, limit: int | None) -> None:
    if (not sort) != (limit is None):
        raise ValueError("A deletion takes sort and limit together, or neither.")


def select_vertices_to_delete(
    graph: PropertyGraph,
    v_type: str,
    where: Condition = None,
    sort: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Select vertices to delete by condition, or by sort and limit, and return their materialized `v_id` rows."""
    _validate_sort_and_limit(sort, limit)
    return materialize(
        select_vertices(graph, v_type, where=where, sort=sort, limit=limit).select(
            "v_id"
        )
    )


def delete_vertices(
    graph: PropertyGraph, ids: Mapping[str, DataFrame], permanent: bool = False
) -> MutationResult:
    """Delete vertices, given as `v_id` rows per type. Unknown and duplicate ids are tolerated.

    Permanently deleted ids are tombstoned so that later upserts cannot recreate them. This applies to all ids if
    `permanent` is set, and otherwise to those whose `is_permanent` column is true. The `deleted` report contains
    the number of deleted vertices per type.
    """
    affected_types = [*ids]
    affected_types += [
        e.name
        for e in graph.schema.edge_types
        if any(end in ids for pair in e.ends for end in pair)
    ]
    patches = {
        name: make_delete_patch(get_cascade_delete_keys(graph, name, ids))
        for name in affected_types
    }
    tables = {
        name: exclude_vertices(graph, name, graph.table(name), ids)
        for name in affected_types
    }
    updated = graph.with_tables(tables, patches)
    counts = []
    for v_type, delete_ids in ids.items():
        counts.append(
            patches[v_type].selectExpr(
                f"'{v_type}' AS type_name", "count(*) AS deleted"
            )
        )
        if permanent or "is_permanent" in delete_ids.columns:
            updated = add_tombstones(
                updated,
                v_type,
                delete_ids if permanent else delete_ids.where("is_permanent"),
            )
    return MutationResult(updated, {"deleted": union_all(counts)})


def delete_edges(
    graph: PropertyGraph,
    lookup: EdgeLookup,
    sort: str | None = None,
    limit: int | None = None,
) -> MutationResult:
    """Delete the edges matching a lookup. With `sort` and `limit`, delete only the first `limit` per source vertex.

    The `deleted` report contains the number of deleted edges for every edge type in the graph.
    """
    _validate_sort_and_limit(sort, limit)
    e_types, edge_sets = zip(*lookup.edge_sets(graph), strict=True)
    edges_to_delete = union_edges(edge_sets)
    if sort:
        edge = graph.schema.edge_type(e_types[0])
        order = [
            *parse_sort_order(sort, edge),
            "e_type",
            "to_type",
            "to_id",
            *edge.discriminators,
        ]
        edges_to_delete = top_per_group(edges_to_delete, ["from_id"], order, limit)
    discriminators = {
        name
        for e_type in e_types
        for name in graph.schema.edge_type(e_type).discriminators
    }
    edges_to_delete = materialize(
        edges_to_delete.select(*EDGE_COLUMNS, *discriminators)
    )

    tables, patches, counts = {}, {}, []
    for edge in graph.schema.edge_types:
        keys = edges_to_delete.limit(0)
        if not {edge.name, edge.reverse_name}.isdisjoint(e_types):
            keys = _to_stored_edge_keys(graph, edge.name, edges_to_delete)
            tables[edge.name] = graph.table(edge.name).join(keys, edge.key, "left_anti")
            patches[edge.name] = make_delete_patch(keys)
        counts.append(
            keys.selectExpr(f"'{edge.name}' AS type_name", "count(*) AS deleted")
        )
    return MutationResult(
        graph.with_tables(tables, patches), {"deleted": union_all(counts)}
    )


def _to_stored_edge_keys(
    graph: PropertyGraph, e_type: str, edges: DataFrame
) -> DataFrame:
    """Map edges read in either direction to their distinct storage keys."""
    edge = graph.schema.edge_type(e_type)
    is_reverse = F.col("e_type") == (edge.reverse_name if edge.directed else edge.name)
    forward_edges = edges.where(F.col("e_type") == edge.name)
    string_ids = {
        column: F.col(column).cast("string") for column in ("from_id", "to_id")
    }
    if dict(edges.dtypes)["from_id"] != dict(edges.dtypes)["to_id"]:
        edges = edges.withColumns(string_ids)
        forward_edges = forward_edges.withColumns(string_ids)
    valid_edges = forward_edges.unionByName(
        swap_endpoints(edges.where(is_reverse))
    ).where(edge.has_declared_ends_sql)
    return (
        conform_to_schema(valid_edges, graph.schema, e_type)
        .select(*edge.key)
        .distinct()
    )


def drop_types(
    graph: PropertyGraph,
    drop: Collection[str] = (),
    keep: Collection[str] | None = None,
) -> MutationResult:
    """Restrict the graph to the types in `keep` (all by default), excluding those in `drop`.

    The `deleted` report contains the number of deleted rows for every type.
    """
    dropped = {graph.schema.type(name).name for name in drop}
    subgraph = graph.subgraph(
        set(graph.schema.type_names if keep is None else keep) - dropped
    )
    counts = []
    for element in graph.schema.types:
        deleted = (
            graph.table(element.name).limit(0)
            if element in subgraph.schema.types
            else graph.table(element.name)
        )
        if (
            element.name in subgraph.schema.type_names
            and element not in subgraph.schema.types
        ):
            deleted = deleted.where(
                f"NOT {subgraph.schema.edge_type(element.name).has_declared_ends_sql}"
            )
        counts.append(
            deleted.selectExpr(f"'{element.name}' AS type_name", "count(*) AS deleted")
        )
    removed_types = set(graph.schema.type_names) - set(subgraph.schema.type_names)
    return MutationResult(
        replace(subgraph, dropped_types=graph.dropped_types | removed_types),
        {"deleted": union_all(counts)},
    )
