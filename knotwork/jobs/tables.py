"""Schemas and readers for the source tables and the graph built from them.

People rate movies (Likes) and befriend each other (Friendship); papers cite each other (Cite). Edges
arrive as feeds of writes, deduplicated by last-write-wins. Edges with a missing endpoint are dropped.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from knotwork.graph import PropertyGraph
from knotwork.operators.schema_changes import AddType
from knotwork.plans.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from knotwork.schema import Attribute, EdgeType, GraphSchema, VertexType
from knotwork.search.nodes import NODE
from knotwork.sources.feeds import with_feed
from knotwork.sources.lines import LINE_COLUMNS
from knotwork.sources.requests import REQUEST_COLUMNS
from knotwork.sources.store import GraphStore
from knotwork.topology import Topology

EMBEDDING_LENGTH = 24
WORD_COUNT_LENGTH = 32
PAPER_CLASSES = 7

PERSON = VertexType(
    "Person",
    (
        Attribute("full_name", "string"),
        Attribute("age", "bigint", unsigned=True),
        Attribute("gender", "string"),
        Attribute("home_state", "string"),
        Attribute("points", "bigint"),
        Attribute("verified", "boolean"),
        Attribute("joined_at", "timestamp_ntz"),
        Attribute("left_at", "timestamp_ntz"),
        Attribute("tags", "array<string>", is_set=True),
        Attribute(
            "visits",
            "struct<keylist:array<string>,valuelist:array<bigint>>",
            is_listed_map=True,
        ),
        Attribute(
            "address", "struct<house_no:bigint,street:string,moved_in:timestamp_ntz>"
        ),
    ),
    id_name="person_id",
)
MOVIE = VertexType(
    "Movie",
    (
        Attribute("title", "string"),
        Attribute("genre", "string"),
        Attribute("embedding", "array<float>", length=EMBEDDING_LENGTH),
        Attribute(
            "editions",
            "array<struct<edition_no:bigint,valid_from:timestamp_ntz,valid_to:timestamp_ntz,price:double>>",
        ),
    ),
    id_name="movie_id",
)
PAPER = VertexType(
    "Paper",
    (
        Attribute("x", "array<int>", length=WORD_COUNT_LENGTH),
        Attribute("y", "bigint"),
        Attribute("impact", "double"),
        Attribute("pub_year", "bigint"),
        Attribute("train_mask", "boolean"),
        Attribute("val_mask", "boolean"),
        Attribute("test_mask", "boolean"),
    ),
    id_name="paper_id",
    id_type="bigint",
)
LIKES = EdgeType(
    "Likes",
    (Attribute("weight", "double"), Attribute("liked_at", "timestamp_ntz")),
    ends=(("Person", "Movie"),),
    reverse_name="reverse_Likes",
)
FRIENDSHIP = EdgeType(
    "Friendship",
    (Attribute("connect_day", "timestamp_ntz"), Attribute("end_day", "timestamp_ntz")),
    ends=(("Person", "Person"),),
    directed=False,
)
CITE = EdgeType(
    "Cite",
    (
        Attribute("weight", "bigint"),
        Attribute("cite_year", "bigint"),
        Attribute("is_train", "boolean"),
        Attribute("is_val", "boolean"),
    ),
    ends=(("Paper", "Paper"),),
    reverse_name="reverse_Cite",
)
REFERS = EdgeType(
    "Refers",
    (
        Attribute("channel", "string"),
        Attribute("clicks", "bigint"),
        Attribute("stay", "bigint"),
    ),
    ends=(("Person", "Person"), ("Person", "Movie"), ("Movie", "Movie")),
    discriminators=("channel",),
)
SCHEMA = GraphSchema((PERSON, MOVIE, PAPER), (LIKES, FRIENDSHIP, CITE))

SOURCE_TABLES = {
    "Person": "persons",
    "Movie": "movies",
    "Paper": "papers",
    "Likes": "likes",
    "Friendship": "friendships",
    "Cite": "cites",
}


def _columns(key_columns_ddl: str, element: VertexType | EdgeType) -> str:
    return ", ".join(
        [
            key_columns_ddl,
            *(f"{attr.name} {attr.data_type}" for attr in element.attributes),
        ]
    )


TABLE_SCHEMAS = {
    "persons": _columns("person_id string", PERSON),
    "movies": _columns("movie_id string", MOVIE),
    "papers": _columns("paper_id bigint", PAPER),
    "likes": _columns("like_id bigint, person_id string, movie_id string", LIKES),
    "friendships": _columns(
        "friendship_id bigint, from_id string, to_id string", FRIENDSHIP
    ),
    "cites": _columns("cite_id bigint, from_id bigint, to_id bigint", CITE),
    "referrals": """referral_id bigint, from_type string, from_id string, to_type string, to_id string,
        channel string, clicks bigint, clicks_op string, stay bigint, stay_op string""",
    "load_lines": LINE_COLUMNS,
    "write_requests": REQUEST_COLUMNS,
    "batch_messages": """message_id bigint, topic string, layout string, msg_key string, payload string,
        sent_at timestamp_ntz""",
    "query_calls": """call_id bigint, called_at timestamp_ntz, endpoint string, latency_ms double,
        source_id bigint, target_id bigint, question_vector array<float>, response string""",
    "predictions": """prediction_id bigint, run_id bigint, task string, batch_no bigint, is_target boolean,
        scores array<double>, y double, logged_at timestamp_ntz""",
    "doc_nodes": """node_id string, node_kind string, parent_id string, content string, linked_ids array<string>,
        embedding array<float>, updated_at timestamp_ntz, embedded_at timestamp_ntz""",
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "customer": "c_custkey bigint, c_name string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderpriority string",
    "part": "p_partkey bigint, p_name string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "questions": "question_id bigint, question_text string, question_vector array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_document_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_nodes").toDF(*NODE.columns)


def read_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct `(call_id, question_vector)` rows for the search endpoint."""
    calls = read_table(spark, data_dir, "query_calls").where("endpoint = 'search'")
    return calls.select("call_id", "question_vector").distinct()


def as_feed(df: DataFrame, e_type: str) -> DataFrame:
    """Rename an edge type's source columns to `(write_id, from_id, to_id, attributes...)`."""
    return df.toDF("write_id", *SCHEMA.edge_type(e_type).columns)


def read_feed(spark: SparkSession, data_dir: str, e_type: str) -> DataFrame:
    return as_feed(read_table(spark, data_dir, SOURCE_TABLES[e_type]), e_type)


def _with_source_types(
    graph: PropertyGraph, data_dir: str, type_names: Sequence[str]
) -> PropertyGraph:
    """Load the named types and their endpoint types from the source tables if they are missing from the graph.

    Dropped types, and edge types that depend on them, are not reloaded.
    """
    known = {
        *graph.schema.type_names,
        *graph.schema.reverse_names,
        *graph.dropped_types,
    }
    missing = (name for name in type_names if name not in known)
    to_load = {
        (
            SCHEMA.edge_type(name)
            if name in SCHEMA.reverse_names
            else SCHEMA.type(name)
        ).name
        for name in missing
    }
    for edge in [edge for edge in SCHEMA.edge_types if edge.name in to_load]:
        endpoint_types = {v_type for pair in edge.ends for v_type in pair}
        to_load = (
            to_load | endpoint_types
            if endpoint_types.isdisjoint(graph.dropped_types)
            else to_load - {edge.name}
        )
    to_load -= known
    for element in (element for element in SCHEMA.types if element.name in to_load):
        source_df = read_table(graph.spark, data_dir, SOURCE_TABLES[element.name])
        if isinstance(element, VertexType):
            graph = graph.with_type(element, source_df.toDF(*element.columns))
        else:
            graph = with_feed(
                AddType(element).apply(graph),
                element.name,
                as_feed(source_df, element.name),
                "write_id",
            )
    return graph


def load_source_graph(
    spark: SparkSession, data_dir: str, *type_names: str
) -> PropertyGraph:
    """Load the named types (all by default) and their endpoint vertex types from the source tables."""
    return _with_source_types(
        PropertyGraph(spark, GraphSchema()), data_dir, type_names or SCHEMA.type_names
    )


def open_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None, *type_names: str
) -> PropertyGraph:
    """Open the latest graph version in `graph_dir` for reading, or use `load_source_graph` if it is not set.

    Named types that were never stored are loaded from the source tables.
    """
    if not graph_dir:
        return load_source_graph(spark, data_dir, *type_names)
    return _with_source_types(GraphStore(spark, graph_dir).load(), data_dir, type_names)


def with_materialized_edges(graph: PropertyGraph, *e_types: str) -> PropertyGraph:
    """Materialize feed-backed edge tables to avoid recomputing them on each read. Stored tables are unchanged."""
    unsaved_types = [name for name in e_types if name not in graph.stored]
    materialized = run_concurrently(
        graph.spark, [partial(materialize, graph.table(name)) for name in unsaved_types]
    )
    return graph.with_tables(dict(zip(unsaved_types, materialized, strict=True)))


def open_graph_store(spark: SparkSession, output_dir: str | None) -> GraphStore:
    return GraphStore(spark, resolve_output_folder(spark, output_dir, "graph"))


def load_current_graph(
    store: GraphStore, data_dir: str, *type_names: str
) -> PropertyGraph:
    """Load the latest stored graph, falling back to the source tables for named types that were never stored."""
    graph = (
        store.load() if store.exists() else PropertyGraph(store.spark, GraphSchema())
    )
    return _with_source_types(graph, data_dir, type_names)


def commit_types(
    store: GraphStore, graph: PropertyGraph, *type_names: str
) -> PropertyGraph:
    """Commit the named types along with those already stored. Others stay in their source tables."""
    stored_types = store.load().schema.type_names if store.exists() else []
    return store.commit(graph.subgraph([*type_names, *stored_types]))


def without_self_citations(graph: PropertyGraph) -> PropertyGraph:
    """Filter out self-citations, which provide no training signal, and materialize the remaining citations."""
    return graph.with_tables(
        {"Cite": materialize(graph.table("Cite").where("from_id <> to_id"))}
    )


def load_citation_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None
) -> PropertyGraph:
    return without_self_citations(open_graph(spark, data_dir, graph_dir, "Cite"))


def citations(
    spark: SparkSession, data_dir: str, graph_dir: str | None, **options
) -> Topology:
    return Topology.of(
        open_graph(spark, data_dir, graph_dir, "Cite"), "Cite", **options
    )


def friendships(spark: SparkSession, data_dir: str, graph_dir: str | None) -> Topology:
    return Topology.of(
        open_graph(spark, data_dir, graph_dir, "Friendship"), "Friendship"
    )


# CTEs for the edge sets above, used as a shared prefix by the jobs' SQL queries.
WITH_EDGES_SQL = """
WITH RECURSIVE
like_edges AS (
    SELECT * FROM likes
    WHERE person_id IN (SELECT person_id FROM persons) AND movie_id IN (SELECT movie_id FROM movies)
    QUALIFY row_number() OVER (PARTITION BY person_id, movie_id ORDER BY like_id DESC) = 1),
ratings AS (SELECT person_id, movie_id, if(isfinite(weight), weight, 0) AS weight FROM like_edges),
friend_edges AS (
    SELECT least(f.from_id, f.to_id) AS a, greatest(f.from_id, f.to_id) AS b, connect_day, end_day
    FROM friendships f
    WHERE from_id IN (SELECT person_id FROM persons) AND to_id IN (SELECT person_id FROM persons)
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY friendship_id DESC) = 1),
friends AS (SELECT a, b FROM friend_edges WHERE a <> b UNION SELECT b, a FROM friend_edges WHERE a <> b),
cite_edges AS (
    SELECT * FROM cites
    WHERE from_id IN (SELECT paper_id FROM papers) AND to_id IN (SELECT paper_id FROM papers)
    QUALIFY row_number() OVER (PARTITION BY from_id, to_id ORDER BY cite_id DESC) = 1),
citations AS (SELECT * FROM cite_edges WHERE from_id <> to_id),
linked AS (SELECT from_id AS a, to_id AS b FROM citations UNION SELECT to_id, from_id FROM citations)
"""
