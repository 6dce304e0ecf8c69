"""Vertex and edge queries. See `functions.conditions` for the syntax of `select`, `where` and `sort`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.conditions import (
    Condition,
    parse_filter,
    parse_sort_order,
    parse_selection,
)
from knotwork.graph import PropertyGraph
from knotwork.plans.frames import create_local_dataframe, union_all
from knotwork.plans.ranking import top_ranked
from knotwork.schema import KEY_COLUMNS

EDGE_COLUMNS = ["e_type", "from_type", "from_id", "to_type", "to_id"]
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Id lists up to this size use an IN filter that is pushed down to the scan; longer lists use a semi join.
MAX_FILTER_IDS = 1000

Ids = DataFrame | Sequence


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Return the rows whose `column` is in `ids`, a list or a single-column DataFrame of any size."""
    id_type = dict(df.dtypes)[column]
    if not isinstance(ids, DataFrame):
        if isinstance(ids, str) or not ids:
            raise ValueError("Give the ids as a non-empty list or as a DataFrame.")
        if len(ids) <= MAX_FILTER_IDS and "<" not in id_type:
            return df.where(F.col(column).isin(list(ids)))
        ids = create_local_dataframe(
            df.sparkSession, [(value,) for value in ids], f"id {id_type}"
        )
    return df.join(ids.toDF(column).distinct(), column, "left_semi").select(*df.columns)


def _sort_and_limit(
    df: DataFrame, sort_order: list[Column], tiebreakers: list[str], limit: int | None
) -> DataFrame:
    if limit is None:
        return df.orderBy(*sort_order, *tiebreakers) if sort_order else df
    return top_ranked(df, [*sort_order, *tiebreakers], limit)


def select_vertices(
    graph: PropertyGraph,
    v_type: str,
    select: str | None = None,
    where: Condition = None,
    sort: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return `v_id` and the selected attributes, breaking ties by ascending id. `limit` adds a 1-based `rank`."""
    vertex_type = graph.schema.vertex_type(v_type)
    filtered = graph.table(v_type).where(parse_filter(where, vertex_type))
    df = _sort_and_limit(filtered, parse_sort_order(sort, vertex_type), ["v_id"], limit)
    return df.select(
        *([] if limit is None else ["rank"]),
        "v_id",
        *parse_selection(select, vertex_type),
    )


def get_vertices_by_id(
    graph: PropertyGraph, v_type: str, ids: Ids, select: str | None = None
) -> DataFrame:
    """Return one row for each distinct id in `ids` that exists in the vertex type."""
    return filter_by_ids(select_vertices(graph, v_type, select), "v_id", ids)


@dataclass(frozen=True)
class EdgeLookup:
    """A query for the outgoing edges of some or all vertices of a type, with optional filters.

    `target_type` requires `e_type`, and `target_id` requires `target_type`.
    """

    source_type: str
    source_ids: Ids | None = None
    e_type: str | None = None
    target_type: str | None = None
    target_id: Any = None
    where: Condition = None

    def __post_init__(self):
        if self.target_type is not None and self.e_type is None:
            raise ValueError("A target type needs an edge type.")
        if self.target_id is not None and self.target_type is None:
            raise ValueError("A target id needs a target type.")

    def edge_sets(self, graph: PropertyGraph) -> list[tuple[str, DataFrame]]:
        """Return matching edges oriented from the source, as one `(e_type, edges)` per edge type and target type."""
        for v_type in filter(None, (self.source_type, self.target_type)):
            graph.schema.vertex_type(v_type)
        all_types = [
            edge_type.name for edge_type in graph.schema.edge_types
        ] + graph.schema.reverse_names
        matches = [
            (
                e_type,
                self._narrow(
                    df.where(parse_filter(self.where, graph.schema.edge_type(e_type)))
                ),
            )
            for e_type in ([self.e_type] if self.e_type else all_types)
            for source, target, df in graph.edge_sets(e_type)
            if source == self.source_type and self.target_type in (None, target)
        ]
        if not matches:
            raise ValueError(f"The schema has no such edges from {self.source_type}.")
        return matches

    def _narrow(self, edges: DataFrame) -> DataFrame:
        if self.target_id is not None:
            edges = filter_by_ids(edges, "to_id", [self.target_id])
        return (
            edges
            if self.source_ids is None
            else filter_by_ids(edges, "from_id", self.source_ids)
        )


def union_edges(edge_sets: Sequence[DataFrame]) -> DataFrame:
    """Union edges of several types, casting id columns to string where their data types differ."""
    mixed_type_columns = [
        column
        for column in ("from_id", "to_id")
        if len({dict(df.dtypes)[column] for df in edge_sets}) > 1
    ]
    return union_all(
        df.withColumns(
            {column: F.col(column).cast("string") for column in mixed_type_columns}
        )
        for df in edge_sets
    )


def select_edges(
    graph: PropertyGraph,
    lookup: EdgeLookup,
    select: str | None = None,
    sort: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the edges matching `lookup` with the selected attributes. `limit` adds a 1-based `rank`."""
    e_types, edge_sets = zip(*lookup.edge_sets(graph), strict=True)
    edge_types = [graph.schema.edge_type(e_type) for e_type in e_types]
    selected = dict.fromkeys(
        name for edge_type in edge_types for name in parse_selection(select, edge_type)
    )
    df = _sort_and_limit(
        union_edges(edge_sets),
        parse_sort_order(sort, edge_types[0]),
        EDGE_COLUMNS,
        limit,
    )
    return df.select(*([] if limit is None else ["rank"]), *EDGE_COLUMNS, *selected)


def get_edges_by_type(
    graph: PropertyGraph,
    e_types: Sequence[str],
    endpoint_attributes: Mapping[str, Mapping[str, str]] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return all edges of the given edge and reverse types. A type and its reverse share one scan and its joins.

    `endpoint_attributes`, given as `{label: {vertex type: attribute}}`, adds `from_<label>` and `to_<label>` columns.
    """
    endpoint_attributes = endpoint_attributes or {}
    by_stored_type: dict[str, list[str]] = {}
    for e_type in e_types:
        by_stored_type.setdefault(graph.schema.edge_type(e_type).name, []).append(
            e_type
        )
    endpoint_fields = ["type", "id", *endpoint_attributes]

    def edge_struct_sql(e_type: str, stored_type: str) -> str:
        stored_sides = ("from", "to") if e_type == stored_type else ("to", "from")
        side_pairs = zip(stored_sides, ("from", "to"), strict=True)
        fields = ", ".join(
            f"{stored_side}_{name} AS {side}_{name}"
            for stored_side, side in side_pairs
            for name in endpoint_fields
        )
        return f"struct('{e_type}' AS e_type, {fields})"

    df = union_edges(
        [
            _with_endpoint_attributes(graph, name, endpoint_attributes).selectExpr(
                f"inline(array({', '.join(edge_struct_sql(e_type, name) for e_type in requested_types)}))",
                *graph.schema.edge_type(name).attribute_names,
            )
            for name, requested_types in by_stored_type.items()
        ]
    )
    return df if limit is None else df.limit(limit)


def _with_endpoint_attributes(
    graph: PropertyGraph, e_type: str, attributes: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    edge_type = graph.schema.edge_type(e_type)
    edges = graph.edges(e_type)
    for side in ("from", "to") if attributes else ():
        id_type = graph.schema.id_type(edge_type.end_types(side))
        endpoints = union_all(
            graph.table(v_type).selectExpr(
                f"'{v_type}' AS {side}_type",
                f"CAST(v_id AS {id_type}) AS {side}_id",
                *(
                    f"{by_type.get(v_type, 'string(NULL)')} AS {side}_{label}"
                    for label, by_type in attributes.items()
                ),
            )
            for v_type in edge_type.end_types(side)
        )
        edges = edges.join(endpoints, [f"{side}_type", f"{side}_id"])
    return edges


def as_json(df: DataFrame, v_type: str | None = None) -> Column:
    """Serialize each row as a JSON vertex of `v_type`, or as an edge if it is omitted. Ids are cast to string."""
    key_columns = ["v_id"] if v_type else EDGE_COLUMNS
    fields = [F.col(name).cast("string").alias(name) for name in key_columns]
    fields += [F.lit(v_type).alias("v_type")] if v_type else []
    attributes = F.struct(*(name for name in df.columns if name not in KEY_COLUMNS))
    return F.to_json(F.struct(*fields, attributes.alias("attributes")), JSON_OPTIONS)
