"""Graph counts, statistics and data profiles, each computed in a single pass over each type's table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.conditions import Condition, parse_filter
from knotwork.functions.vectors import is_finite
from knotwork.graph import PropertyGraph, Vertex, swap_endpoints
from knotwork.operators.reads import EdgeLookup, filter_by_ids, union_edges
from knotwork.plans.frames import union_all
from knotwork.schema import Attribute, EdgeType

# 2 ** 15 HyperLogLog registers keep the standard error of a distinct count near 0.5%.
SKETCH_BITS = 15


def type_counts(
    graph: PropertyGraph,
    type_names: Sequence[str] | None = None,
    conditions: Mapping[str, Condition] | None = None,
    source: Vertex | None = None,
) -> DataFrame:
    """Return `total` and `matching` counts per vertex type, and per edge type and endpoint type pair.

    Undirected edges are counted once. If `source` is given, only that vertex and its outgoing edges are counted.
    """
    filters = {
        name: parse_filter(condition, graph.schema.type(name))
        for name, condition in (conditions or {}).items()
    }
    counts = []
    for element in map(graph.schema.type, type_names or graph.schema.type_names):
        for endpoint_types in (
            element.ends if isinstance(element, EdgeType) else [(None, None)]
        ):
            counts.append(
                _get_rows_to_count(graph, element.name, endpoint_types, source).select(
                    F.lit(element.name).alias("type_name"),
                    F.lit(endpoint_types[0]).cast("string").alias("from_type"),
                    F.lit(endpoint_types[1]).cast("string").alias("to_type"),
                    F.count("*").alias("total"),
                    F.count_if(filters.get(element.name, F.lit(True))).alias(
                        "matching"
                    ),
                )
            )
    return union_all(counts)


def _get_rows_to_count(
    graph: PropertyGraph, type_name: str, endpoint_types: tuple, source: Vertex | None
) -> DataFrame:
    is_edge = endpoint_types[0] is not None
    df = graph.table(type_name)
    if is_edge:
        df = graph.edges(type_name).where(
            f"from_type = '{endpoint_types[0]}' AND to_type = '{endpoint_types[1]}'"
        )
    if source is None:
        return df
    graph.schema.vertex_type(source.v_type)
    if not is_edge:
        return (
            filter_by_ids(df, "v_id", [source.v_id])
            if source.v_type == type_name
            else df.limit(0)
        )
    pairs = (
        [endpoint_types]
        if graph.schema.edge_type(type_name).directed
        else [endpoint_types, endpoint_types[::-1]]
    )
    outgoing_dfs = [
        filter_by_ids(edges, "from_id", [source.v_id])
        for from_type, to_type, edges in graph.edge_sets(type_name)
        if from_type == source.v_type and (from_type, to_type) in pairs
    ]
    return union_edges(outgoing_dfs) if outgoing_dfs else df.limit(0)


def edge_counts_by_type(graph: PropertyGraph, lookup: EdgeLookup) -> DataFrame:
    """Count the edges matching `lookup` per source vertex, as `(from_id, e_type, to_type, edges)`."""
    edges = union_edges([df for _, df in lookup.edge_sets(graph)])
    return edges.groupBy("from_id", "e_type", "to_type").agg(
        F.count("*").alias("edges")
    )


def edge_counts_by_vertex(graph: PropertyGraph, e_types: Sequence[str]) -> DataFrame:
    """Return `(v_type, v_id, out_edges, in_edges, edges)` for vertices with edges. Self-loops count once in `edges`."""
    endpoint_dfs = []
    for e_type in e_types:
        edges = graph.edges(e_type)
        is_self_loop = "from_type = to_type AND string(from_id) = string(to_id)"
        endpoint_dfs.append(edges.selectExpr("*", "true AS leaves", "true AS counts"))
        endpoint_dfs.append(
            swap_endpoints(edges).selectExpr(
                "*", "false AS leaves", f"NOT ({is_self_loop}) AS counts"
            )
        )
    return (
        union_edges(
            [
                df.select("from_type", "from_id", "to_id", "leaves", "counts")
                for df in endpoint_dfs
            ]
        )
        .groupBy("from_type", "from_id")
        .agg(
            *map(
                F.expr, ("count_if(leaves)", "count_if(NOT leaves)", "count_if(counts)")
            )
        )
        .toDF("v_type", "v_id", "out_edges", "in_edges", "edges")
    )


def _aggregate_per_attribute(
    graph: PropertyGraph,
    type_names: Sequence[str],
    build_aggregates: Callable[[Attribute], dict[str, str] | None],
) -> DataFrame:
    """Return one row of aggregates per type and attribute.

    `build_aggregates` returns SQL aggregate expressions keyed by output column, or None to skip the attribute.
    """
    summary_dfs = []
    for element in map(graph.schema.type, type_names):
        struct_exprs = [
            f"struct('{attribute.name}' AS attribute, {', '.join(f'{sql} AS {n}' for n, sql in aggregates.items())})"
            for attribute in element.attributes
            if (aggregates := build_aggregates(attribute))
        ]
        if struct_exprs:
            summary_df = graph.table(element.name).selectExpr(
                f"array({', '.join(struct_exprs)}) AS attributes"
            )
            summary_dfs.append(
                summary_df.selectExpr(
                    f"'{element.name}' AS type_name", "inline(attributes)"
                )
            )
    if not summary_dfs:
        raise ValueError(f"None of {list(type_names)} has an attribute to report on.")
    return union_all(summary_dfs)


def attribute_statistics(graph: PropertyGraph, type_names: Sequence[str]) -> DataFrame:
    """Compute the min, max and mean of finite values for numeric attributes, and true counts for boolean ones."""

    def build_aggregates(attribute: Attribute) -> dict[str, str] | None:
        column = f"`{attribute.name}`"
        is_boolean = attribute.kind == "BOOL"
        if not is_boolean and not attribute.is_numeric:
            return None
        finite_sql = (
            "double(NULL)"
            if is_boolean
            else f"if({is_finite(f'double({column})')}, double({column}), NULL)"
        )
        return {
            "filled": f"count({column if is_boolean else finite_sql})",
            "min_value": f"min({finite_sql})",
            "max_value": f"max({finite_sql})",
            "avg_value": f"avg({finite_sql})",
            "true_count": f"count_if({column})" if is_boolean else "bigint(NULL)",
        }

    return _aggregate_per_attribute(graph, type_names, build_aggregates)


def attribute_completeness(
    graph: PropertyGraph, type_names: Sequence[str]
) -> DataFrame:
    """Return the total and non-null row counts for each attribute of each type."""
    return _aggregate_per_attribute(
        graph,
        type_names,
        lambda a: {"total": "count(*)", "filled": f"count(`{a.name}`)"},
    )


def profile_attributes(graph: PropertyGraph, type_names: Sequence[str]) -> DataFrame:
    """Return each attribute's kind, exact null counts and, for non-nested types, approximate distinct count."""

    def build_aggregates(attribute: Attribute) -> dict[str, str]:
        column = f"`{attribute.name}`"
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return {
            "kind": f"'{attribute.kind}'",
            "filled": f"count({column})",
            "missing": f"count(*) - count({column})",
            "distinct_values": (
                "bigint(NULL)"
                if "<" in attribute.data_type
                else f"hll_sketch_estimate({sketch})"
            ),
        }

    return _aggregate_per_attribute(graph, type_names, build_aggregates)


def profile_feed(
    edge: EdgeType, feed: DataFrame, order: str, discriminator: str
) -> DataFrame:
    """Profile a feed of edge writes in one row: duplicate pairs, self-loops, mutual pairs and discriminator uniqueness.

    Endpoint order is not normalized. Rows with the same `order` value are duplicates and are counted once.
    """
    same_type = all(source == target for source, target in edge.ends)
    pairs = (
        feed.where("from_id IS NOT NULL AND to_id IS NOT NULL")
        .select(order, "from_id", "to_id", discriminator)
        .distinct()
        .groupBy("from_id", "to_id", discriminator)
        .count()
        .groupBy("from_id", "to_id")
        .agg(F.expr("sum(count) AS writes"), F.expr("max(count) AS most_alike"))
    )
    pair_window = "PARTITION BY least(from_id, to_id), greatest(from_id, to_id)"
    return pairs.selectExpr(
        "*", f"{f'count(*) OVER ({pair_window})' if same_type else 1} AS directions"
    ).selectExpr(
        f"'{edge.name}' AS e_type",
        f"'{','.join(edge.end_types('from'))}' AS from_type",
        f"'{','.join(edge.end_types('to'))}' AS to_type",
        f"{edge.directed} AS directed",
        "coalesce(sum(writes), 0) AS writes",
        "count(*) AS pairs",
        "count_if(writes > 1) AS repeated_pairs",
        f"count_if({'from_id = to_id' if same_type else 'false'}) AS self_loops",
        "count_if(directions = 2) AS mutual_pairs",
        "coalesce(max(most_alike), 1) = 1 AS discriminator_unique",
    )
