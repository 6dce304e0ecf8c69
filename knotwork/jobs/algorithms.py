"""Jobs that run any algorithm by name, or combine several algorithms' results into a feature table."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.catalog import AlgorithmCatalog, Shape
from knotwork.graph import PropertyGraph
from knotwork.jobs.tables import (
    commit_types,
    load_current_graph,
    open_graph_store,
    with_materialized_edges,
)
from knotwork.plans.workspace import materialize, tidy
from knotwork.topology import Topology, end_types, vertex_key_sql


@tidy
def run_algorithm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "pagerank",
    e_type: str = "Cite",
    parameters: Mapping[str, Any] | None = None,
    attributes: Mapping[str, str] | None = None,
    file_path: str | None = None,
    edge_name: str | None = None,
) -> DataFrame:
    """Run a catalog algorithm on an edge type, and store its results according to their shape.

    Per-vertex results are stored as attributes, optionally renamed by `attributes`; only the first vertex type's
    rows are returned. Pairwise results are stored as the edge type `edge_name`, which defaults to the algorithm name.
    Graph-level results are returned but not stored. If `file_path` is set, the returned rows are written there as CSV.
    """
    catalog, store, attributes = (
        AlgorithmCatalog(),
        open_graph_store(spark, output_dir),
        attributes or {},
    )
    algorithm = catalog[name]
    graph = load_current_graph(store, data_dir, e_type)
    edge_name = edge_name or name
    results = catalog.run(graph, name, {"e_type": e_type, **(parameters or {})})
    results = materialize(results) if algorithm.incidental else results
    v_types = algorithm.vertex_types(graph, e_type)
    graph = algorithm.stored_in(
        graph, e_type, results.withColumnsRenamed(attributes), edge_name
    )
    if algorithm.shape is Shape.VERTEX:
        vertices = commit_types(store, graph, *v_types).table(v_types[0])
        if algorithm.incidental:
            join_key = vertex_key_sql(graph, v_types, f"'{v_types[0]}'", "v_id")
            auxiliary_df = results.select(
                F.col("id").alias("_id"), *algorithm.incidental
            )
            vertices = vertices.drop(*algorithm.incidental).join(
                auxiliary_df, F.expr(f"{join_key} = _id"), "left"
            )
        results = vertices.select(
            F.col("v_id").alias(graph.schema.vertex_type(v_types[0]).id_name),
            *(
                F.col(attributes.get(column, column)).alias(column)
                for column in results.columns
                if column != "id"
            ),
        )
    elif algorithm.shape is not Shape.GLOBAL:
        results = commit_types(
            store, graph, edge_name, *end_types(graph, edge_name)
        ).table(edge_name)
    if file_path:
        json_columns = {
            column: F.to_json(column)
            for column, data_type in results.dtypes
            if "<" in data_type
        }
        results.withColumns(json_columns).write.csv(file_path, header=True)
    return results


def older_friends(graph: PropertyGraph, e_type: str) -> DataFrame:
    """Count each person's older neighbours. This is an example of a user-defined algorithm."""
    topology = Topology.of(graph, e_type)
    ages = graph.table("Person").select("v_id", "age")
    pairs = topology.edges.join(ages.toDF("src", "age"), "src").join(
        ages.toDF("dst", "friend_age"), "dst"
    )
    counts = (
        pairs.where("friend_age > age")
        .groupBy("src")
        .count()
        .toDF("id", "older_friends")
    )
    return topology.for_every_vertex(counts, older_friends="0L")


# Maps each attribute name to (algorithm name, result column).
FRIENDSHIP_FEATURES = {
    "degree": ("degree", "degree"),
    "triangles": ("triangles", "triangles"),
    "pagerank": ("pagerank", "score"),
    "older_friends": ("older_friends", "older_friends"),
}


@tidy
def vertex_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Mapping[str, tuple[str, str]] = FRIENDSHIP_FEATURES,
) -> DataFrame:
    """Run built-in algorithms and a custom one on the friendship graph, and store the results as Person attributes."""
    catalog = AlgorithmCatalog()
    store = open_graph_store(spark, output_dir)
    catalog.register("older_friends", older_friends)
    graph = with_materialized_edges(
        load_current_graph(store, data_dir, "Friendship"), "Friendship"
    )
    graph = catalog.with_features(graph, "Friendship", features)
    return (
        commit_types(store, graph, "Person")
        .table("Person")
        .selectExpr("v_id AS person_id", *features)
    )
