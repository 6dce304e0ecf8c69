"""Maintain referential integrity between edges and their endpoint vertices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from knotwork.graph import PropertyGraph
from knotwork.plans.frames import union_all

ENDPOINTS = ("from", "to")
TOMBSTONE_LEDGER = "barred_ids"


def _filter_by_endpoints(
    graph: PropertyGraph,
    e_type: str,
    edges: DataFrame,
    vertices: Mapping[str, DataFrame],
    join_type: str,
    endpoints: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    edge = graph.schema.edge_type(e_type)
    columns = edges.columns
    for endpoint in endpoints:
        id_type = graph.schema.id_type(edge.end_types(endpoint))
        vertex_dfs = [
            vertices[name].selectExpr(
                f"'{name}' AS {endpoint}_type",
                f"CAST(v_id AS {id_type}) AS {endpoint}_id",
            )
            for name in edge.end_types(endpoint)
            if name in vertices
        ]
        if vertex_dfs:
            join_keys = [
                column
                for column in (f"{endpoint}_type", f"{endpoint}_id")
                if column in edge.key
            ]
            edges = edges.join(
                union_all(vertex_dfs).select(*join_keys), join_keys, join_type
            )
    return edges.select(*columns)


def drop_dangling_edges(
    graph: PropertyGraph, e_type: str, edges: DataFrame
) -> DataFrame:
    """Keep only the edges whose endpoints both exist in the graph."""
    edge = graph.schema.edge_type(e_type)
    vertices = {
        name: graph.audited_table(name)
        for endpoint in ENDPOINTS
        for name in edge.end_types(endpoint)
    }
    return _filter_by_endpoints(graph, e_type, edges, vertices, "left_semi")


def exclude_vertices(
    graph: PropertyGraph,
    type_name: str,
    df: DataFrame,
    vertices: Mapping[str, DataFrame],
) -> DataFrame:
    """Filter out `vertices` (ids by type) from a vertex table, or their incident edges from an edge table."""
    if graph.schema.type(type_name) in graph.schema.edge_types:
        return _filter_by_endpoints(graph, type_name, df, vertices, "left_anti")
    return (
        df.join(vertices[type_name].select("v_id"), "v_id", "left_anti")
        if type_name in vertices
        else df
    )


def get_cascade_delete_keys(
    graph: PropertyGraph, type_name: str, vertices: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys of the rows that `exclude_vertices` removes. The type must be one that `vertices` affects."""
    element = graph.schema.type(type_name)
    if element not in graph.schema.edge_types:
        return graph.lookup(type_name, vertices[type_name]).select("v_id")
    keys = graph.table(type_name).select(*element.key)
    endpoints = (
        end
        for end in ENDPOINTS
        if not vertices.keys().isdisjoint(element.end_types(end))
    )
    return union_all(
        _filter_by_endpoints(graph, type_name, keys, vertices, "left_semi", [end])
        for end in endpoints
    ).distinct()


def split_ids_by_type(
    graph: PropertyGraph, vertices: DataFrame
) -> dict[str, DataFrame]:
    """Split `(v_type, v_id, ...)` rows by vertex type, casting the ids to each type's id type."""
    return {
        vertex.name: vertices.where(f"v_type = '{vertex.name}'").selectExpr(
            "* EXCEPT (v_id)", f"try_cast(v_id AS {vertex.id_type}) AS v_id"
        )
        for vertex in graph.schema.vertex_types
        if "<" not in vertex.id_type
    }


def tombstone_ledger_name(v_type: str) -> str:
    """Return the name of the ledger that holds a vertex type's permanently deleted ids."""
    return f"{TOMBSTONE_LEDGER}-{v_type}"


def get_tombstones(graph: PropertyGraph) -> dict[str, DataFrame]:
    ledger_names = {
        vertex.name: tombstone_ledger_name(vertex.name)
        for vertex in graph.schema.vertex_types
    }
    return {
        v_type: graph.ledgers[name]
        for v_type, name in ledger_names.items()
        if name in graph.ledgers
    }


def add_tombstones(graph: PropertyGraph, v_type: str, ids: DataFrame) -> PropertyGraph:
    """Tombstone materialized `v_id` rows to block later upserts. Ids already in the ledger are skipped."""
    ledger = tombstone_ledger_name(v_type)
    ids = ids.select("v_id")
    new_ids = (
        ids.join(graph.lookup(ledger, ids), "v_id", "left_anti")
        if ledger in graph.ledgers
        else ids
    )
    return graph.with_ledger_entries(ledger, new_ids.distinct())
