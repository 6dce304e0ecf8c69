"""Example jobs for user-defined accumulators and table functions."""

from collections import Counter
from datetime import datetime
from itertools import accumulate as running_sums

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.vectors import is_finite
from knotwork.jobs.tables import WITH_EDGES_SQL, load_citation_graph, open_graph
from knotwork.learning.batches import BatchConfig, build_edge_batches
from knotwork.operators.accumulators import UserAccumulator, top_k_accumulator
from knotwork.operators.reads import EdgeLookup
from knotwork.operators.traversal import Scalar, accumulate
from knotwork.operators.user_queries import TableFunction, run_query
from knotwork.plans.workspace import tidy

MIN_COMPONENT_VERTICES = 3


def _rating_sort_key(rating: tuple) -> tuple:
    weight, liked_at, person_id, _ = rating
    return -weight, liked_at is None, liked_at or datetime.min, person_id


def _increment_count(counts: Counter, weight: float) -> Counter:
    counts[weight] += 1
    return counts


def _lower_median(counts: Counter) -> float | None:
    weights, total = sorted(counts), counts.total()
    cumulative_counts = zip(
        weights, running_sums(map(counts.get, weights)), strict=True
    )
    return next(
        (weight for weight, cumulative in cumulative_counts if 2 * cumulative >= total),
        None,
    )


IS_RATED = is_finite("edge.weight")
RATING_ACCUMULATORS = {
    "ratings": Scalar(f"count_if({IS_RATED})", default="0"),
    "best": top_k_accumulator(
        {
            "edge.weight": "double",
            "edge.liked_at": "timestamp_ntz",
            "neighbor_id": "string",
            "home_state": "string",
        },
        size=5,
        rank=_rating_sort_key,
        one_per="home_state",
        where=f"{IS_RATED} AND home_state IS NOT NULL",
    ),
    # The state has one count per distinct weight, so it stays small however many ratings a movie has.
    "median_weight": UserAccumulator(
        "edge.weight",
        "double",
        Counter,
        _increment_count,
        Counter.__iadd__,
        _lower_median,
        where=IS_RATED,
    ),
}


@tidy
def user_accumulators(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Compute each movie's median rating and top five ratings (one per state) with user-defined accumulators."""
    graph = open_graph(spark, data_dir, graph_dir, "Likes")
    rater_lookup = EdgeLookup("Movie", e_type="reverse_Likes", target_type="Person")
    top_rating_columns = (
        "best.neighbor_id AS top_persons",
        "best.home_state AS top_states",
    )
    aggregated_df = accumulate(graph, rater_lookup, RATING_ACCUMULATORS)
    return aggregated_df.selectExpr(
        "v_id AS movie_id", "ratings", *top_rating_columns, "median_weight"
    )


BEST_AND_MEDIAN_RATINGS_SQL = f"""{WITH_EDGES_SQL},
rated AS (
    SELECT movie_id, person_id, home_state, weight,
        row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, liked_at NULLS LAST, person_id) AS place
    FROM like_edges JOIN persons USING (person_id) WHERE isfinite(weight)),
medians AS (SELECT movie_id, count(*) AS n, list(weight ORDER BY weight)[(n + 1) // 2] AS middle FROM rated GROUP BY 1),
leaders AS (
    SELECT movie_id, list(person_id ORDER BY place)[:5] AS persons, list(home_state ORDER BY place)[:5] AS states
    FROM (FROM rated WHERE home_state IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY movie_id, home_state))
    GROUP BY movie_id)
SELECT movie_id, coalesce(n, 0) AS ratings, coalesce(leaders.persons, []) AS top_persons,
    coalesce(states, []) AS top_states, middle AS median_weight
FROM movies LEFT JOIN medians USING (movie_id) LEFT JOIN leaders USING (movie_id)
"""


def connected_pieces(batch: pa.Table) -> pa.Table:
    """Example table function: return a batch's connected components with at least `MIN_COMPONENT_VERTICES` vertices."""
    ids, endpoints = np.unique(
        [batch["from_id"].to_numpy(), batch["to_id"].to_numpy()], return_inverse=True
    )
    components = np.arange(len(ids))
    while (components[endpoints[0]] != components[endpoints[1]]).any():
        np.minimum.at(
            components,
            components[endpoints].max(axis=0),
            components[endpoints].min(axis=0),
        )
        components = components[components]
    vertex_counts = np.bincount(components)
    edge_counts = np.bincount(components[endpoints[0]])
    large_roots = np.flatnonzero(vertex_counts >= MIN_COMPONENT_VERTICES)
    columns = {
        "piece": ids[large_roots],
        "vertices": vertex_counts[large_roots],
        "edges": edge_counts[large_roots],
    }
    return pa.table(
        {"batch_id": pa.repeat(batch["batch_id"][0], len(large_roots)), **columns}
    )


COMPONENTS_QUERY = "SELECT * FROM connected_pieces(TABLE({batches}) PARTITION BY batch_id ORDER BY position)"


@tidy
def user_table_function(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    batching: BatchConfig = BatchConfig(size=1024),
) -> DataFrame:
    """Find the connected components of each citation batch by calling a user-defined table function from SQL."""
    graph = load_citation_graph(spark, data_dir, graph_dir)
    batches = build_edge_batches(graph, "Cite", batching, order=())
    components_udtf = TableFunction(
        connected_pieces, "batch_id bigint, piece bigint, vertices bigint, edges bigint"
    )
    return run_query(
        graph,
        COMPONENTS_QUERY,
        {"batches": batches},
        {"connected_pieces": components_udtf},
    )
