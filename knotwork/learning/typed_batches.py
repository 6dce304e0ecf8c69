"""Batching across multiple vertex and edge types, with one output DataFrame per type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.draws import random_below
from knotwork.graph import PropertyGraph
from knotwork.learning.batches import (
    MAX_BATCH_ROWS,
    BatchConfig,
    build_batch_columns,
    cantor_remainder,
)
from knotwork.operators.integrity import ENDPOINTS
from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.ordinals import with_group_ordinal, with_ordinal
from knotwork.plans.workspace import materialize, materialize_counted, run_concurrently
from knotwork.topology import end_types


@dataclass(frozen=True)
class TypeSelection:
    """The columns and rows to select for one type. `filter_by` overrides `BatchConfig.filter_by`."""

    features: Sequence[str] = ()
    attributes: Sequence[str] = ()
    filter_by: str | None = None

    def rows(
        self, graph: PropertyGraph, type_name: str, batching: BatchConfig
    ) -> DataFrame:
        element_type = graph.schema.type(type_name)
        is_eligible = replace(
            batching, filter_by=self.filter_by or batching.filter_by
        ).eligible(element_type)
        return (
            graph.table(type_name)
            .where(is_eligible)
            .selectExpr(*self.columns(graph, type_name))
        )

    def columns(self, graph: PropertyGraph, type_name: str) -> list[str]:
        return build_batch_columns(
            graph.schema.type(type_name), self.features, self.attributes
        )


def build_mixed_batches(
    graph: PropertyGraph, types: Mapping[str, TypeSelection], batching: BatchConfig
) -> dict[str, DataFrame]:
    """Build disjoint batches that mix rows of several types. `batch_id` and `position` are assigned across types."""
    selected_dfs = {
        name: selection.rows(graph, name, batching) for name, selection in types.items()
    }
    combined_df = union_all(
        df.select(
            F.lit(name).alias("_type"),
            F.to_json(F.struct(*graph.schema.type(name).key)).alias("_key"),
            F.struct("*").alias(name),
        )
        for name, df in selected_dfs.items()
    )
    batched_df = batching.cut(combined_df, ["_type", "_key"])
    return {
        name: batched_df.where(F.col("_type") == name).select(
            f"{name}.*", "batch_id", "position"
        )
        for name in types
    }


def typed_subgraph_batches(
    graph: PropertyGraph,
    edge_types: Mapping[str, TypeSelection],
    vertex_types: Mapping[str, TypeSelection],
    batching: BatchConfig,
) -> dict[str, DataFrame]:
    """Assign edges of several types to batches, including their endpoint vertices in each batch.

    Vertices are numbered by type and id, and an edge's batch is derived from its endpoint numbers. Within a batch,
    vertices get a zero-based `index` per type, which edges reference as `from_index` and `to_index`. Batch sizes
    vary but match the requested size on average. Filters apply to edges only.
    """
    v_types = end_types(graph, list(edge_types))
    if unknown_types := vertex_types.keys() - set(v_types):
        raise ValueError(
            f"The types {sorted(unknown_types)} are at no end of {list(edge_types)}."
        )
    vertex_columns = {
        name: vertex_types.get(name, TypeSelection()).columns(graph, name)
        for name in v_types
    }
    selected_dfs = {
        name: selection.rows(graph, name, batching)
        for name, selection in edge_types.items()
    }
    numbers = with_ordinal(graph.vertex_ids(v_types), ["v_type", "v_id"], "number")

    def join_endpoint_numbers(name: str) -> tuple[DataFrame, int]:
        edge_type = graph.schema.edge_type(name)
        df = selected_dfs[name]
        for end in reversed(ENDPOINTS):
            join_condition = f"v_type = {edge_type.end_type_sql(end)} AND v_id = CAST({end}_id AS {graph.schema.id_type(v_types)})"
            df = df.join(
                numbers.withColumnRenamed("number", f"_{end}"), F.expr(join_condition)
            ).drop("v_type", "v_id")
        return materialize_counted(df)

    edge_dfs, edge_counts = zip(
        *run_concurrently(
            graph.spark, [partial(join_endpoint_numbers, name) for name in selected_dfs]
        ),
        strict=True,
    )
    n_batches = batching.count_for(sum(edge_counts))
    assign_batch = (
        partial(random_below, n_batches, batching.seed)
        if batching.shuffle
        else partial(cantor_remainder, n_batches)
    )
    batch_id = F.expr(assign_batch("_from", "_to"))
    edges = {
        name: df.withColumn("batch_id", batch_id)
        for name, df in zip(selected_dfs, edge_dfs, strict=True)
    }
    batch_sizes_df = (
        union_all(df.select("batch_id") for df in edges.values())
        .groupBy("batch_id")
        .count()
    )
    if (
        sum(edge_counts) <= MAX_BATCH_ROWS
        or batch_sizes_df.where(f"count > {MAX_BATCH_ROWS}").isEmpty()
    ):
        batch_vertices_df, edges = _index_within_partitions(
            graph, edges, graph.schema.id_type(v_types)
        )
    else:
        batch_vertices_df, edges = _index_with_joins(edges, numbers)

    vertex_tables = {}
    for name, columns in vertex_columns.items():
        v_id_sql = f"try_cast(v_id AS {graph.schema.id_type([name])}) AS v_id"
        typed_vertices_df = batch_vertices_df.where(F.col("v_type") == name).selectExpr(
            "batch_id", "index", v_id_sql
        )
        vertex_tables[name] = typed_vertices_df.join(
            graph.table(name).selectExpr(*columns), "v_id"
        )
    return vertex_tables | edges


def _index_within_partitions(
    graph: PropertyGraph, edges: Mapping[str, DataFrame], id_type: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return `(batch_id, v_type, v_id, index)` vertices and indexed edges, shuffling the edges once by batch."""
    end_type_sql = {name: graph.schema.edge_type(name).end_type_sql for name in edges}
    combined_df = union_all(
        df.select(
            "batch_id",
            *(
                F.expr(
                    f"struct({end_type_sql[name](end)} AS v_type, _{end} AS number) AS _{end}"
                )
                for end in ENDPOINTS
            ),
            F.struct(
                *(
                    f"`{column}`"
                    for column in df.drop("batch_id", "_from", "_to").columns
                )
            ).alias(name),
        )
        for name, df in edges.items()
    )
    vertex_window = "(PARTITION BY batch_id, _type ORDER BY _number)"
    edge_window = "(PARTITION BY batch_id ORDER BY _edge, _side)"
    indexed_df = materialize(
        partition_by(combined_df, "batch_id")
        .withColumn("_edge", F.monotonically_increasing_id())
        .selectExpr(
            "* EXCEPT (_from, _to)", "posexplode(array(_from, _to)) AS (_side, _end)"
        )
        .selectExpr("* EXCEPT (_end)", "_end.v_type AS _type", "_end.number AS _number")
        .selectExpr(
            "* EXCEPT (_type, _number)",
            f"dense_rank() OVER {vertex_window} - 1L AS from_index",
            f"rank() OVER {vertex_window} = row_number() OVER {vertex_window} AS _from_is_new",
        )
        .selectExpr(
            "*",
            f"lead(from_index) OVER {edge_window} AS to_index",
            f"lead(_from_is_new) OVER {edge_window} AS _to_is_new",
        )
        .where("_side = 0")
        .drop("_edge", "_side")
    )
    vertex_dfs, edge_tables = [], {}
    for name in edges:
        df = indexed_df.where(F.col(name).isNotNull())
        columns = ["batch_id", f"{name}.*", "from_index", "to_index"]
        edge_tables[name] = df.select(*columns)
        for end in ENDPOINTS:
            vertex_exprs = (
                f"{end_type_sql[name](end)} AS v_type",
                f"CAST({end}_id AS {id_type}) AS v_id",
            )
            first_occurrences_df = df.where(f"_{end}_is_new").select(*columns)
            vertex_dfs.append(
                first_occurrences_df.selectExpr(
                    "batch_id", *vertex_exprs, f"{end}_index AS index"
                )
            )
    return union_all(vertex_dfs), edge_tables


def _index_with_joins(
    edges: Mapping[str, DataFrame], numbers: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Like `_index_within_partitions`, but uses joins to handle batches too large for a single task."""
    endpoints_df = union_all(
        df.selectExpr("batch_id", "explode(array(_from, _to)) AS number")
        for df in edges.values()
    )
    vertices_df = endpoints_df.distinct().join(numbers, "number")
    batch_vertices_df = materialize(
        with_group_ordinal(vertices_df, ["batch_id", "v_type"], ["number"], "index")
    )
    edge_tables = {}
    for name, df in edges.items():
        for end in ENDPOINTS:
            index_df = batch_vertices_df.selectExpr(
                "batch_id", f"number AS _{end}", f"index AS {end}_index"
            )
            df = df.join(index_df, ["batch_id", f"_{end}"])
        edge_tables[name] = df.drop("_from", "_to")
    return batch_vertices_df, edge_tables
