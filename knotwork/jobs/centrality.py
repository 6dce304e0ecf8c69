"""Jobs that compute centrality scores for papers or persons, and store them as vertex attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.algorithms import run_algorithm
from knotwork.jobs.tables import WITH_EDGES_SQL
from knotwork.plans.ranking import comparable, top_ranked
from knotwork.plans.workspace import tidy


@tidy
def pagerank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 100,
    file_path: str | None = None,
) -> DataFrame:
    """Score papers by PageRank, and assign a rank to the `top_k` highest."""
    scores = run_algorithm(
        spark,
        data_dir,
        output_dir,
        "pagerank",
        attributes={"score": "pagerank"},
        file_path=file_path,
    )
    top_papers = top_ranked(
        scores, [F.expr(comparable("score")).desc(), "paper_id"], top_k, rank="top_rank"
    )
    return scores.join(top_papers.drop("score"), "paper_id", "left")


@tidy
def pagerank_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score papers by PageRank, weighting each citation by its mention count."""
    attributes = {"score": "weighted_pagerank"}
    return run_algorithm(
        spark,
        data_dir,
        output_dir,
        "pagerank",
        "Cite",
        {"weight": "weight"},
        attributes,
    )


@tidy
def article_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score papers by ArticleRank, which damps the influence of papers that cite few others."""
    return run_algorithm(
        spark,
        data_dir,
        output_dir,
        "article_rank",
        attributes={"score": "article_rank"},
    )


@tidy
def eigenvector_centrality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each paper's eigenvector centrality over its incoming citations."""
    return run_algorithm(
        spark, data_dir, output_dir, "eigenvector", attributes={"score": "eigenvector"}
    )


@tidy
def degree_centrality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each paper's in-degree and out-degree, both unweighted and weighted by mention count."""
    return run_algorithm(
        spark, data_dir, output_dir, "degree", parameters={"weight": "weight"}
    )


PAPER_DEGREES_SQL = f"""{WITH_EDGES_SQL}
SELECT paper_id,
    (SELECT count(*) FROM citations WHERE to_id = paper_id) AS in_degree,
    (SELECT count(*) FROM citations WHERE from_id = paper_id) AS out_degree,
    (SELECT count(*) FROM citations WHERE paper_id IN (from_id, to_id)) AS degree,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM citations WHERE to_id = paper_id) AS in_weight,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM citations WHERE from_id = paper_id) AS out_weight,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM citations WHERE paper_id IN (from_id, to_id)) AS weighted_degree
FROM papers
"""


@tidy
def betweenness_centrality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each person by how many shortest friendship paths run through them."""
    return run_algorithm(spark, data_dir, output_dir, "betweenness", "Friendship")


@tidy
def closeness_harmonic_centrality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each person's exact closeness and harmonic centrality within their connected component."""
    return run_algorithm(spark, data_dir, output_dir, "closeness", "Friendship")


@tidy
def closeness_approximate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Estimate closeness for papers, whose giant component is too large for all-pairs shortest paths."""
    parameters = {"direction": "both", "seed": seed}
    return run_algorithm(
        spark, data_dir, output_dir, "closeness_estimate", parameters=parameters
    )


@tidy
def betweenness_approximate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relative_error: float = 0.1,
    absolute_error: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Estimate betweenness for papers, to within `relative_error` * true value + `absolute_error` * pair count."""
    parameters = {
        "relative_error": relative_error,
        "absolute_error": absolute_error,
        "seed": seed,
    }
    return run_algorithm(
        spark, data_dir, output_dir, "betweenness_estimate", parameters=parameters
    )
