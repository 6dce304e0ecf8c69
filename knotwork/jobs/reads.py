"""Jobs that read vertices and edges, from the graph or from logged JSON responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.tables import (
    SCHEMA,
    WITH_EDGES_SQL,
    open_graph,
    read_table,
    with_materialized_edges,
)
from knotwork.operators import reads
from knotwork.operators.reads import EdgeLookup
from knotwork.plans.frames import union_all
from knotwork.plans.ranking import most_frequent_value
from knotwork.plans.workspace import resolve_output_folder, tidy, write_tables
from knotwork.sources.results import QueryOutput, parse_result_sets


@tidy
def select_vertices(
    spark: SparkSession,
    data_dir: str,
    v_type: str = "Person",
    select: str | None = "full_name,age,points",
    where: str | None = 'age>=30,age<60,gender="female",verified!=0',
    sort: str | None = "-points,full_name",
    limit: int | None = 100,
    graph_dir: str | None = None,
) -> DataFrame:
    """Read vertices of one type with an optional projection, filter, sort order and limit."""
    vertices = reads.select_vertices(
        open_graph(spark, data_dir, graph_dir, v_type),
        v_type,
        select,
        where,
        sort,
        limit,
    )
    return vertices.withColumnRenamed("v_id", SCHEMA.vertex_type(v_type).id_name)


SELECTED_PERSONS_SQL = """
SELECT row_number() OVER (ORDER BY points DESC NULLS LAST, full_name NULLS LAST, person_id) AS rank,
    person_id, full_name, age, points
FROM persons WHERE age >= 30 AND age < 60 AND gender = 'female' AND verified QUALIFY rank <= 100
"""


@tidy
def vertices_by_id(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Look up every paper referenced by a logged call, and return it as columns and as JSON."""
    ids = read_table(spark, data_dir, "query_calls").selectExpr(
        "explode(array(source_id, target_id))"
    )
    graph = open_graph(spark, data_dir, graph_dir, "Paper")
    papers = reads.get_vertices_by_id(graph, "Paper", ids, "y,pub_year,train_mask")
    return papers.withColumn("as_json", reads.as_json(papers, "Paper")).selectExpr(
        "v_id AS paper_id", "y", "pub_year", "as_json"
    )


REQUESTED_PAPERS_SQL = """
SELECT paper_id, y, pub_year, to_json({
    v_id: paper_id::VARCHAR, v_type: 'Paper', attributes: {y: y, pub_year: pub_year, train_mask: train_mask}
})::VARCHAR AS as_json
FROM papers WHERE paper_id IN (SELECT unnest([source_id, target_id]) FROM query_calls)
"""


@tidy
def edges_of_vertex(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Read all edges of the person with the most likes, and the top 100 ratings (7 or above) of the most liked movie."""
    graph = open_graph(spark, data_dir, graph_dir, "Likes", "Friendship")
    graph = with_materialized_edges(graph, "Likes")
    person_id, movie_id = (
        most_frequent_value(graph.table("Likes"), id_col)
        for id_col in ("from_id", "to_id")
    )
    high_ratings_lookup = EdgeLookup(
        "Movie", [movie_id], "reverse_Likes", "Person", where="weight>=7"
    )
    lookup_results = [
        reads.select_edges(graph, EdgeLookup("Person", [person_id])),
        reads.select_edges(
            graph, high_ratings_lookup, select="weight", sort="-weight", limit=100
        ),
    ]
    return union_all(
        edges.selectExpr(
            f"{lookup_no} AS lookup", "e_type", "from_id", "to_type", "to_id", "weight"
        )
        for lookup_no, edges in enumerate(lookup_results, start=1)
    )


MAX_DEGREE_VERTEX_EDGES_SQL = f"""{WITH_EDGES_SQL},
person AS (SELECT person_id FROM like_edges GROUP BY ALL ORDER BY count(*) DESC, person_id LIMIT 1),
movie AS (SELECT movie_id FROM like_edges GROUP BY ALL ORDER BY count(*) DESC, movie_id LIMIT 1)
SELECT 1 AS lookup, 'Likes' AS e_type, person_id AS from_id, 'Movie' AS to_type, movie_id AS to_id, weight
FROM like_edges JOIN person USING (person_id)
UNION ALL
SELECT 1, 'Friendship', person_id, 'Person', if(a = person_id, b, a), NULL
FROM friend_edges JOIN person ON person_id IN (a, b)
UNION ALL (
    SELECT 2, 'reverse_Likes', movie_id, 'Person', person_id, weight FROM like_edges JOIN movie USING (movie_id)
    WHERE weight >= 7 AND NOT isnan(weight) ORDER BY weight DESC, person_id LIMIT 100)
"""


@tidy
def edges_by_type(
    spark: SparkSession,
    data_dir: str,
    e_types: Sequence[str] = ("Likes", "reverse_Likes"),
    limit: int | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Read edges of the given types, which may be reverse types, with their source and target vertex names."""
    graph = open_graph(
        spark, data_dir, graph_dir, *(SCHEMA.edge_type(name).name for name in e_types)
    )
    edges = reads.get_edges_by_type(
        graph, e_types, {"name": {"Person": "full_name", "Movie": "title"}}, limit
    )
    weight_cols = ["weight"] if "weight" in edges.columns else []
    return edges.select(*reads.EDGE_COLUMNS, *weight_cols, "from_name", "to_name")


NAMED_LIKES_SQL = f"""{WITH_EDGES_SQL},
named AS (FROM like_edges JOIN persons USING (person_id) JOIN movies USING (movie_id))
SELECT 'Likes' AS e_type, 'Person' AS from_type, person_id AS from_id, 'Movie' AS to_type, movie_id AS to_id,
    weight, full_name AS from_name, title AS to_name FROM named
UNION ALL SELECT 'reverse_Likes', 'Movie', movie_id, 'Person', person_id, weight, title, full_name FROM named
"""


@tidy
def result_sets_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged JSON vertex sets and edge sets into typed rows."""
    calls = read_table(spark, data_dir, "query_calls").where(
        "endpoint IN ('vertices', 'edges')"
    )
    attributes = {"age": "bigint", "home_state": "string", "weight": "double"}
    return parse_result_sets(calls, attributes).selectExpr(
        "call_id",
        "item_no",
        "coalesce(v_type, e_type) AS element_type",
        "coalesce(v_id, from_id) AS from_id",
        "to_id",
        *attributes,
    )


RESULT_SET_ROWS_SQL = """
WITH sets AS (
    SELECT DISTINCT call_id, endpoint, try_cast(response AS JSON) -> '$[*]' AS items
    FROM query_calls WHERE endpoint IN ('vertices', 'edges')),
items AS (SELECT call_id, endpoint, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS j FROM sets)
SELECT call_id, item_no, if(endpoint = 'edges', j ->> 'e_type', j ->> 'v_type') AS element_type,
    if(endpoint = 'edges', j ->> 'from_id', j ->> 'v_id') AS from_id, j ->> 'to_id' AS to_id,
    (j ->> '$.attributes.age')::BIGINT AS age, j ->> '$.attributes.home_state' AS home_state,
    (j ->> '$.attributes.weight')::DOUBLE AS weight
FROM items
"""


@tidy
def parse_query_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract distinct vertices and edges from mixed query responses, writing everything else to side outputs."""
    output = QueryOutput(
        read_table(spark, data_dir, "query_calls").where(
            "startswith(endpoint, 'query/')"
        )
    )
    side_outputs = {
        "other_values": output.other_values(),
        "unparsable": output.unparsable(),
    }
    write_tables(side_outputs, resolve_output_folder(spark, output_dir, "responses"))
    return output.elements({"age": "bigint", "weight": "double"})
