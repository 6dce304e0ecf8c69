"""Jobs for graph structure: components, communities, cores, motifs, colouring and independent sets."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.algorithms.greedy import independent_set
from knotwork.algorithms.motifs import cycle_counts
from knotwork.jobs.algorithms import run_algorithm
from knotwork.jobs.tables import WITH_EDGES_SQL, citations, friendships
from knotwork.plans.workspace import tidy


@tidy
def connected_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the connected components of the friendship graph. Their sizes determine the cost of exact centralities."""
    return run_algorithm(
        spark, data_dir, output_dir, "connected_components", "Friendship"
    )


@tidy
def strongly_connected_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the strongly connected components of the citation graph."""
    return run_algorithm(spark, data_dir, output_dir, "strongly_connected_components")


@tidy
def k_core_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each person's k-core number in the friendship graph."""
    return run_algorithm(spark, data_dir, output_dir, "core_numbers", "Friendship")


@tidy
def label_propagation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect communities in the friendship graph using label propagation."""
    return run_algorithm(spark, data_dir, output_dir, "label_propagation", "Friendship")


@tidy
def louvain_communities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect communities in the citation graph using Louvain modularity optimization."""
    return run_algorithm(spark, data_dir, output_dir, "louvain")


@tidy
def local_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each person's local clustering coefficient in the friendship graph."""
    return run_algorithm(spark, data_dir, output_dir, "local_clustering", "Friendship")


CLUSTERING_SQL = f"""{WITH_EDGES_SQL},
degrees AS (SELECT a AS person_id, count(*) AS n FROM friends GROUP BY a),
closed AS (
    SELECT x.a AS person_id, count(*) AS pairs
    FROM friends x JOIN friends y ON x.a = y.a JOIN friends z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT person_id, coalesce(n, 0) AS degree, coalesce(pairs / (n * (n - 1)), 0) AS coefficient
FROM persons LEFT JOIN degrees USING (person_id) LEFT JOIN closed USING (person_id)
"""


@tidy
def triangle_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count triangles in the citation graph, per paper and in total."""
    counts = run_algorithm(spark, data_dir, output_dir, "triangles")
    return counts.withColumn(
        "total_triangles", counts.selectExpr("sum(triangles) div 3").scalar()
    )


TRIANGLES_SQL = f"""{WITH_EDGES_SQL},
closed AS (
    SELECT x.a AS paper_id, count(*) // 2 AS n
    FROM linked x JOIN linked y ON x.a = y.a JOIN linked z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT paper_id, coalesce(n, 0) AS triangles, coalesce(sum(n) OVER () // 3, 0)::BIGINT AS total_triangles
FROM papers LEFT JOIN closed USING (paper_id)
"""


@tidy
def cycle_count(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 4,
    graph_dir: str | None = None,
) -> DataFrame:
    """Count citation cycles of each length up to `max_length`."""
    return cycle_counts(
        citations(spark, data_dir, graph_dir), max_length
    ).withColumnRenamed("vertices", "papers")


SHORT_CYCLES_SQL = f"""{WITH_EDGES_SQL},
trails(trail) AS (
    SELECT [from_id, to_id] FROM citations WHERE from_id < to_id
    UNION ALL SELECT list_append(trail, to_id) FROM trails JOIN citations ON from_id = trail[-1]
    WHERE len(trail) < 4 AND to_id > trail[1] AND NOT list_contains(trail, to_id)),
visits AS (
    SELECT len(trail) AS cycle_length, unnest(trail) AS paper_id
    FROM trails JOIN citations ON from_id = trail[-1] AND to_id = trail[1])
SELECT cycle_length, count(paper_id) // cycle_length AS cycles, count(DISTINCT paper_id) AS papers
FROM (VALUES (2), (3), (4)) lengths(cycle_length) LEFT JOIN visits USING (cycle_length) GROUP BY cycle_length
"""


@tidy
def graph_coloring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Greedily colour the friendship graph so that no adjacent vertices share a colour."""
    return run_algorithm(
        spark, data_dir, output_dir, "coloring", "Friendship", {"seed": seed}
    )


@tidy
def independent_set_ordered(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Find a maximal independent set of the friendship graph, selecting vertices in id order."""
    return independent_set(friendships(spark, data_dir, graph_dir)).toDF(
        "person_id", "in_set"
    )


@tidy
def independent_set_random(
    spark: SparkSession, data_dir: str, seed: int = 42, graph_dir: str | None = None
) -> DataFrame:
    """Find a maximal independent set of the citation graph, selecting vertices in random order."""
    return independent_set(citations(spark, data_dir, graph_dir), seed).toDF(
        "paper_id", "in_set"
    )
