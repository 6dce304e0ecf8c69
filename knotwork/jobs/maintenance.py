"""Jobs that delete from a stored graph or change its schema. Each commits one new version."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.jobs.loading import with_edge_counts
from knotwork.jobs.tables import (
    SCHEMA,
    WITH_EDGES_SQL,
    load_current_graph,
    open_graph_store,
    open_graph,
    with_materialized_edges,
)
from knotwork.jobs.upkeep import apply_delete_requests
from knotwork.operators.deletes import (
    select_vertices_to_delete,
    delete_edges,
    delete_vertices,
    drop_types,
)
from knotwork.operators.reads import EdgeLookup
from knotwork.operators.schema_changes import (
    AddAttribute,
    DropAttribute,
    SchemaChange,
    apply_schema_changes,
)
from knotwork.operators.statistics import attribute_completeness
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import tidy
from knotwork.schema import Attribute

PERSON_EDGE_TYPES = ("Likes", "Friendship")
PERSON_DELETIONS = (
    {"where": "points<10,verified=false"},
    {"where": "age>=60", "sort": "-points", "limit": 20},
)


def _get_person_edge_types(graph: PropertyGraph) -> list[str]:
    return [name for name in PERSON_EDGE_TYPES if name in graph.schema.type_names]


@tidy
def delete_vertices_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calls: Sequence[Mapping] = PERSON_DELETIONS,
) -> DataFrame:
    """Apply `where`/`sort`/`limit` delete calls in order, and return the deleted persons with their edge counts."""
    store = open_graph_store(spark, output_dir)
    graph = load_current_graph(store, data_dir, "Person", *PERSON_EDGE_TYPES)
    graph = with_materialized_edges(graph, *_get_person_edge_types(graph))
    remaining_graph = graph
    ids_per_call = []
    counts_per_call = []
    for call_no, call in enumerate(calls, start=1):
        ids = select_vertices_to_delete(remaining_graph, "Person", **call)
        remaining_graph = delete_vertices(remaining_graph, {"Person": ids}).graph
        ids_per_call.append(ids.withColumn("call_no", F.lit(call_no)))
        counts_per_call.append(
            ids.selectExpr(f"{call_no} AS call_no", "count(*) AS deleted")
        )
    deleted_ids = union_all(ids_per_call)
    store.commit(
        delete_vertices(graph, {"Person": deleted_ids}).graph,
        {"deleted": union_all(counts_per_call)},
    )
    return with_edge_counts(
        deleted_ids, graph, likes_removed="Likes", friendships_removed="Friendship"
    )


DELETED_PERSONS_SQL = f"""{WITH_EDGES_SQL},
first_call AS (SELECT person_id, 1 AS call_no FROM persons WHERE points < 10 AND NOT verified),
second_call AS (
    SELECT person_id, 2 FROM persons ANTI JOIN first_call USING (person_id)
    WHERE age >= 60 ORDER BY points DESC NULLS LAST, person_id LIMIT 20)
SELECT person_id, call_no,
    (SELECT count(*) FROM like_edges e WHERE e.person_id = p.person_id) AS likes_removed,
    (SELECT count(*) FROM friend_edges WHERE p.person_id IN (a, b)) AS friendships_removed
FROM (FROM first_call UNION ALL FROM second_call) p
"""


@tidy
def delete_vertices_by_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending delete requests, block reuse of permanently deleted ids, and return the remaining edges."""
    store = open_graph_store(spark, output_dir)
    graph = load_current_graph(store, data_dir, *PERSON_EDGE_TYPES)
    committed_graph = store.commit(*apply_delete_requests(graph, data_dir))
    return union_all(
        committed_graph.edges(name).select("e_type", "from_id", "to_id")
        for name in _get_person_edge_types(graph)
    )


EDGES_AFTER_DELETE_REQUESTS_SQL = f"""{WITH_EDGES_SQL},
deleted AS (
    SELECT j ->> 'v_type' AS v_type, unnest(j ->> '$.ids[*]') AS v_id
    FROM (SELECT try_cast(payload AS JSON) AS j FROM write_requests WHERE verb = 'delete')),
edges(e_type, from_id, to_type, to_id) AS (
    SELECT 'Likes', person_id, 'Movie', movie_id FROM like_edges
    UNION ALL SELECT 'Friendship', a, 'Person', b FROM friend_edges)
SELECT e_type, from_id, to_id FROM edges
WHERE NOT EXISTS (FROM deleted WHERE v_type = 'Person' AND v_id = from_id)
    AND NOT EXISTS (FROM deleted WHERE v_type = to_type AND v_id = to_id)
"""

LOW_RATINGS_LOOKUP = EdgeLookup("Person", e_type="Likes", where="weight<5")


@tidy
def delete_edges_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup: EdgeLookup = LOW_RATINGS_LOOKUP,
    sort: str | None = "weight",
    limit: int | None = 2,
) -> DataFrame:
    """Delete matching edges per source vertex and return the remaining Likes edges.

    By default, delete each person's two lowest ratings below 5.
    """
    store = open_graph_store(spark, output_dir)
    edge_types = (
        [SCHEMA.edge_type(lookup.e_type)] if lookup.e_type else SCHEMA.edge_types
    )
    graph = load_current_graph(
        store, data_dir, "Likes", *(edge_type.name for edge_type in edge_types)
    )
    likes = store.commit(*delete_edges(graph, lookup, sort, limit)).table("Likes")
    return likes.selectExpr(
        "from_id AS person_id", "to_id AS movie_id", "weight", "liked_at"
    )


LIKES_WITHOUT_LOWEST_RATED_SQL = f"""{WITH_EDGES_SQL},
poorest AS (
    SELECT like_id FROM like_edges WHERE weight < 5
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY weight, movie_id) <= 2)
SELECT person_id, movie_id, weight, liked_at FROM like_edges ANTI JOIN poorest USING (like_id)
"""


@tidy
def drop_vertex_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop: Collection[str] = ("Movie",),
    keep: Collection[str] | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Write a copy of the graph without the dropped types, and return its vertices and edges.

    Fails if the output directory already contains a graph.
    """
    graph = open_graph_store(spark, output_dir).commit(
        *drop_types(open_graph(spark, data_dir, graph_dir), drop, keep)
    )
    return union_all(
        graph.table(element_type.name).selectExpr(
            f"'{element_type.name}' AS type_name",
            f"string({element_type.key[0]}) AS from_id",
            f"string({'to_id' if 'to_id' in element_type.key else 'NULL'}) AS to_id",
        )
        for element_type in graph.schema.types
    )


GRAPH_WITHOUT_MOVIES_SQL = f"""{WITH_EDGES_SQL}
SELECT 'Person' AS type_name, person_id AS from_id, NULL::VARCHAR AS to_id FROM persons
UNION ALL SELECT 'Paper', paper_id::VARCHAR, NULL FROM papers
UNION ALL SELECT 'Friendship', a, b FROM friend_edges
UNION ALL SELECT 'Cite', from_id::VARCHAR, to_id::VARCHAR FROM cite_edges
"""

VERTEX_EDITS = (
    AddAttribute(("Person", "Movie"), Attribute("age", "bigint"), default=18),
    AddAttribute(
        ("Person", "Movie", "Paper"), Attribute("is_anchor", "boolean"), default=False
    ),
    DropAttribute("Person", "gender"),
    DropAttribute("Paper", "impact"),
    AddAttribute(("Paper",), Attribute("impact", "double"), default=0.0),
)


@tidy
def schema_change_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    edits: Sequence[SchemaChange] = VERTEX_EDITS,
    types: Sequence[str] = ("Person", "Movie", "Paper"),
) -> DataFrame:
    """Apply ordered schema changes to vertex or edge `types` in one commit, and report attribute completeness."""
    store = open_graph_store(spark, output_dir)
    updated_graph, added_attributes = apply_schema_changes(
        load_current_graph(store, data_dir, *types), edits
    )
    graph = store.commit(updated_graph)
    is_new = F.concat_ws(".", "type_name", "attribute").isin(
        [".".join(pair) for pair in added_attributes]
    )
    report = attribute_completeness(graph, graph.schema.type_names)
    return report.withColumnRenamed("total", "vertices").withColumn("is_new", is_new)


EDITED_ATTRIBUTES_SQL = """
WITH fills AS (
    SELECT 'Person' AS type_name, * FROM (
        UNPIVOT (SELECT count(*) AS vertices, count(COLUMNS(* EXCLUDE (person_id, gender))) FROM persons)
        ON COLUMNS(* EXCLUDE vertices) INTO NAME attribute VALUE filled)
    UNION ALL SELECT 'Movie', * FROM (
        UNPIVOT (SELECT count(*) AS vertices, count(COLUMNS(* EXCLUDE movie_id)) FROM movies)
        ON COLUMNS(* EXCLUDE vertices))
    UNION ALL SELECT 'Paper', * FROM (
        UNPIVOT (SELECT count(*) AS vertices, count(COLUMNS(* EXCLUDE (paper_id, impact))) FROM papers)
        ON COLUMNS(* EXCLUDE vertices))),
added(type_name, attribute) AS (
    VALUES ('Movie', 'age'), ('Person', 'is_anchor'), ('Movie', 'is_anchor'), ('Paper', 'is_anchor'),
        ('Paper', 'impact'))
SELECT type_name, attribute, vertices, filled, false AS is_new FROM fills
UNION ALL
SELECT DISTINCT type_name, added.attribute, vertices, vertices, true FROM added JOIN fills USING (type_name)
"""
