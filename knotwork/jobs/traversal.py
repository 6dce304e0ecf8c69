"""Graph traversal jobs: path finding, k-hop neighbourhoods, neighbour aggregation and user-defined queries."""

from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import Vertex
from knotwork.jobs.algorithms import run_algorithm
from knotwork.jobs.tables import (
    WITH_EDGES_SQL,
    citations,
    load_current_graph,
    open_graph_store,
    open_graph,
    read_table,
    with_materialized_edges,
)
from knotwork.operators import paths, set_paths
from knotwork.operators.reads import EdgeLookup, filter_by_ids
from knotwork.operators.traversal import (
    Largest,
    Scalar,
    SetOf,
    SumByKey,
    accumulate,
    neighborhoods,
)
from knotwork.operators.user_queries import run_query
from knotwork.plans.ranking import most_frequent_value
from knotwork.plans.workspace import resolve_output_folder, tidy, write_tables
from knotwork.topology import Topology

PATH_COLUMN_NAMES = {
    "id": "paper_id",
    "src": "from_id",
    "dst": "to_id",
    "request": "request_no",
}
CALLS_PER_REQUEST = 100
RECENT_CITATION_FILTERS = {"Paper": "pub_year>=1996", "Cite": "weight>=1"}


def _read_path_calls(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    calls = read_table(spark, data_dir, "query_calls").where(
        F.col("endpoint") == endpoint
    )
    return calls.selectExpr("call_id", "source_id AS source", "target_id AS target")


def _write_subgraph(
    spark: SparkSession, output_dir: str | None, subgraph: paths.PathSubgraph
) -> DataFrame:
    """Write each call's vertices and edges, and return the edges."""
    tables = {
        name: df.withColumnsRenamed(PATH_COLUMN_NAMES)
        for name, df in subgraph._asdict().items()
    }
    return write_tables(tables, resolve_output_folder(spark, output_dir, "paths"))[
        "edges"
    ]


@tidy
def shortest_path(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 6,
    graph_dir: str | None = None,
) -> DataFrame:
    """Find one shortest citation path for each call in a batch of path queries."""
    calls = _read_path_calls(spark, data_dir, "shortestpath")
    subgraph = paths.shortest_paths(
        citations(spark, data_dir, graph_dir), calls, max_length
    )
    return subgraph.vertices.selectExpr(
        "call_id", "step", "id AS paper_id", "path_length"
    )


@tidy
def all_shortest_paths_filtered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions: Mapping[str, str] = RECENT_CITATION_FILTERS,
    max_length: int = 6,
    graph_dir: str | None = None,
) -> DataFrame:
    """Find the subgraph of each call's shortest paths, using only papers and citations that match `conditions`."""
    topology = citations(spark, data_dir, graph_dir, conditions=conditions)
    calls = _read_path_calls(spark, data_dir, "shortestpath")
    return _write_subgraph(
        spark,
        output_dir,
        paths.shortest_paths(topology, calls, max_length, all_shortest=True),
    )


SHORTEST_PATH_EDGES_SQL = f"""{WITH_EDGES_SQL},
recent AS (SELECT paper_id FROM papers WHERE pub_year >= 1996),
usable AS (FROM citations WHERE weight >= 1 AND from_id IN (FROM recent) AND to_id IN (FROM recent)),
calls AS (SELECT DISTINCT call_id, source_id, target_id FROM query_calls WHERE endpoint = 'shortestpath'),
walks(call_id, id, step) AS (
    SELECT call_id, source_id, 0 FROM calls
    UNION SELECT call_id, to_id, step + 1 FROM walks JOIN usable ON from_id = id WHERE step < 6),
levels AS (SELECT call_id, id, min(step) AS step FROM walks GROUP BY ALL),
back(call_id, from_id, to_id, step, path_length) AS (
    SELECT call_id, id, NULL::BIGINT, step + 1, step FROM levels JOIN calls USING (call_id) WHERE id = target_id
    UNION SELECT b.call_id, e.from_id, e.to_id, b.step - 1, path_length
    FROM back b JOIN usable e ON e.to_id = b.from_id
    JOIN levels l ON l.call_id = b.call_id AND l.id = e.from_id AND l.step = b.step - 2)
FROM back WHERE to_id IS NOT NULL
"""


@tidy
def shortest_paths_between_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions: Mapping[str, str] | None = None,
    max_length: int = 6,
    all_shortest: bool = True,
    graph_dir: str | None = None,
) -> DataFrame:
    """Find the subgraph of shortest paths from any source to any target within each bucket of 100 call ids."""
    bucket_expr = f"(CAST(call_id AS decimal(20)) - pmod(call_id, {CALLS_PER_REQUEST})) DIV {CALLS_PER_REQUEST}"
    calls = _read_path_calls(spark, data_dir, "shortestpath")
    topology = citations(spark, data_dir, graph_dir, conditions=conditions)
    sources, targets = (
        calls.selectExpr(bucket_expr, column) for column in ("source", "target")
    )
    subgraph = set_paths.shortest_paths_between(
        topology, sources, targets, max_length, all_shortest
    )
    return _write_subgraph(spark, output_dir, subgraph)


SET_PATH_EDGES_SQL = f"""{WITH_EDGES_SQL},
calls AS (
    SELECT floor(call_id / 100)::BIGINT AS request_no, source_id, target_id
    FROM query_calls WHERE endpoint = 'shortestpath'),
walks(source_id, id, step) AS (
    SELECT DISTINCT source_id, source_id, 0 FROM calls
    UNION SELECT source_id, to_id, step + 1 FROM walks JOIN citations ON from_id = id WHERE step < 6),
levels AS (SELECT source_id, id, min(step) AS step FROM walks GROUP BY ALL),
back(request_no, source_id, target_id, from_id, to_id, step, length) AS (
    SELECT DISTINCT request_no, l.source_id, id, id, NULL::BIGINT, step, step
    FROM calls s JOIN calls t USING (request_no) JOIN levels l ON l.source_id = s.source_id AND id = t.target_id
    UNION SELECT request_no, b.source_id, target_id, e.from_id, e.to_id, l.step, length
    FROM back b JOIN citations e ON e.to_id = b.from_id
    JOIN levels l ON l.source_id = b.source_id AND l.id = e.from_id AND l.step = b.step - 1)
SELECT request_no, from_id, to_id, count(*) AS pairs, min(length) AS min_length
FROM back WHERE to_id IS NOT NULL GROUP BY ALL
"""


@tidy
def all_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions: Mapping[str, str] | None = None,
    max_length: int = 5,
    graph_dir: str | None = None,
) -> DataFrame:
    """Find the subgraph of all citation paths up to `max_length` between each call's source and target."""
    topology = citations(spark, data_dir, graph_dir, conditions=conditions)
    calls = _read_path_calls(spark, data_dir, "allpaths")
    return _write_subgraph(
        spark, output_dir, paths.all_paths(topology, calls, max_length)
    )


BOUNDED_PATH_EDGES_SQL = f"""{WITH_EDGES_SQL},
trails(call_id, target_id, trail) AS (
    SELECT DISTINCT call_id, target_id, [source_id] FROM query_calls WHERE endpoint = 'allpaths'
    UNION ALL SELECT call_id, target_id, list_append(trail, to_id) FROM trails JOIN citations ON from_id = trail[-1]
    WHERE len(trail) <= 5 AND NOT list_contains(trail, to_id)),
steps AS (
    SELECT call_id, unnest(trail[:-2]) AS from_id, unnest(trail[2:]) AS to_id, len(trail) - 1 AS length
    FROM trails WHERE trail[-1] = target_id AND len(trail) > 1)
SELECT call_id, from_id, to_id, min(length)::INT AS min_length FROM steps GROUP BY ALL
"""


@tidy
def single_source_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: int | None = None,
) -> DataFrame:
    """Store each paper's shortest-path distance and parent. `source` defaults to the highest out-degree paper."""
    if source is None:
        graph = load_current_graph(
            open_graph_store(spark, output_dir), data_dir, "Cite"
        )
        source = most_frequent_value(Topology.of(graph, "Cite").edges, "src")
    return run_algorithm(
        spark, data_dir, output_dir, "shortest_distances", parameters={"source": source}
    )


@tidy
def k_hop_neighborhood(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence | None = None,
    e_types: Sequence[str] = ("Friendship",),
    direction: str = "both",
    hops: int = 2,
    graph_dir: str | None = None,
) -> DataFrame:
    """Return the k-hop neighbourhood of each person, or of the given seed vertices."""
    topology = Topology.of(
        open_graph(spark, data_dir, graph_dir, *e_types), e_types, direction=direction
    )
    seed_vertices = (
        None if seeds is None else filter_by_ids(topology.vertices, "id", seeds)
    )
    return neighborhoods(topology, hops, seed_vertices).toDF(
        "person_id", "reached_id", "hops"
    )


TWO_HOP_NEIGHBORS_SQL = f"""{WITH_EDGES_SQL},
walks AS (SELECT a, b, 1 AS hops FROM friends UNION ALL SELECT x.a, y.b, 2 FROM friends x JOIN friends y ON x.b = y.a)
SELECT a AS person_id, b AS reached_id, min(hops) AS hops FROM walks WHERE a <> b GROUP BY ALL
"""

FRIEND_ACCUMULATORS = {
    "friends": Scalar("count(*)", default="0"),
    "points_sum": Scalar("sum(points)", default="0"),
    "age_avg": Scalar("avg(age)"),
    "age_min": Scalar("min(age)"),
    "any_verified": Scalar("bool_or(verified)", default="false"),
    "states": SetOf("home_state"),
    "top_friends": Largest("points", 3),
    "visits": SumByKey("visits.keylist", "visits.valuelist"),
}


@tidy
def neighbor_accumulators(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Aggregate sums, means, minima, flags, sets, maps and top-k lists over each person's friends."""
    graph = open_graph(spark, data_dir, graph_dir, "Friendship")
    friend_lookup = EdgeLookup("Person", e_type="Friendship", target_type="Person")
    return (
        accumulate(graph, friend_lookup, FRIEND_ACCUMULATORS)
        .withColumnRenamed("v_id", "person_id")
        .withColumn(
            "visits",
            F.expr(
                "array_join(transform(map_entries(visits), v -> v.key || '=' || v.value), ',')"
            ),
        )
        .withColumn(
            "all_points",
            graph.table("Person").selectExpr("coalesce(sum(points), 0)").scalar(),
        )
    )


FRIEND_TOTALS_SQL = f"""{WITH_EDGES_SQL},
seen AS (SELECT a, p.* FROM friends JOIN persons p ON b = person_id),
totals AS (
    SELECT a AS person_id, count(*) AS n, sum(points)::BIGINT AS total, avg(age) AS age_avg, min(age) AS age_min,
        bool_or(verified) AS flagged,
        list(DISTINCT home_state ORDER BY home_state) FILTER (home_state IS NOT NULL) AS homes,
        (list(seen.person_id ORDER BY points DESC, seen.person_id) FILTER (points IS NOT NULL))[:3] AS best
    FROM seen GROUP BY a),
items AS (
    SELECT a, unnest(visits.keylist) AS k, unnest(visits.valuelist) AS v
    FROM seen WHERE len(visits.keylist) = len(visits.valuelist)),
maps AS (
    SELECT a AS person_id, string_agg(k || '=' || total, ',' ORDER BY k) AS written
    FROM (SELECT a, k, sum(v) AS total FROM items GROUP BY ALL) GROUP BY a)
SELECT person_id, coalesce(n, 0) AS friends, coalesce(total, 0) AS points_sum, age_avg, age_min,
    coalesce(flagged, false) AS any_verified, coalesce(homes, []) AS states, coalesce(best, []) AS top_friends,
    coalesce(written, '') AS visits, coalesce(sum(points) OVER (), 0)::BIGINT AS all_points
FROM persons LEFT JOIN totals USING (person_id) LEFT JOIN maps USING (person_id)
"""

AUDIENCE_QUERY = """
WITH fans AS (
    SELECT from_id AS v_id, true AS is_fan FROM {Likes}
    WHERE to_id = :movie.v_id AND weight >= :min_weight AND NOT isnan(weight) AND liked_at >= :since),
marked AS (
    SELECT *, coalesce(is_fan, false) AS in_fans, coalesce(arrays_overlap(tags, :tags), false) AS in_tagged
    FROM {Person} LEFT JOIN fans USING (v_id))
SELECT v_id AS person_id, in_fans AND in_tagged AS in_both, plus_three(age) AS age_plus
FROM marked WHERE (in_fans OR in_tagged) AND verified IS NOT FALSE
"""


def plus_three(numbers: pa.Array) -> pa.Array:
    return pc.add_checked(numbers, 3)


@tidy
def parameterized_query(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Run a parameterized query with a UDF to select fans of the most-liked movie and people with matching tags."""
    graph = with_materialized_edges(
        open_graph(spark, data_dir, graph_dir, "Likes"), "Likes"
    )
    parameters = {
        "movie": Vertex(
            "Movie", most_frequent_value(graph.table("Likes"), "to_id") or ""
        ),
        "min_weight": 7.5,
        "since": datetime(2024, 3, 1),
        "tags": {"critic", "a,b", "night owl"},
    }
    return run_query(
        graph,
        AUDIENCE_QUERY,
        parameters,
        {"plus_three": F.arrow_udf(plus_three, "bigint")},
    )


AUDIENCE_SQL = f"""{WITH_EDGES_SQL},
fans AS (
    SELECT person_id FROM like_edges
    WHERE movie_id = (SELECT movie_id FROM like_edges GROUP BY ALL ORDER BY count(*) DESC, movie_id LIMIT 1)
        AND weight >= 7.5 AND NOT isnan(weight) AND liked_at >= '2024-03-01'),
tagged AS (SELECT person_id FROM persons WHERE list_has_any(tags, ['critic', 'a,b', 'night owl']))
SELECT person_id, person_id IN (FROM fans INTERSECT FROM tagged) AS in_both, age + 3 AS age_plus FROM persons
WHERE person_id IN ((FROM fans UNION FROM tagged) EXCEPT SELECT person_id FROM persons WHERE NOT verified)
"""
