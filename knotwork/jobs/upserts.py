"""Jobs that apply upsert requests and feeds to a stored graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.graph import PropertyGraph
from knotwork.jobs.tables import (
    LIKES,
    REFERS,
    SCHEMA,
    SOURCE_TABLES,
    load_current_graph,
    open_graph_store,
    read_feed,
    read_table,
    table_path,
)
from knotwork.operators.effects import IGNORE_IF_EXISTS, NAMED_OPERATORS, OVERWRITE
from knotwork.operators.requests import VERTEX_MUST_EXIST, UpsertPolicy, apply_upserts
from knotwork.operators.schema_changes import AddType, apply_schema_changes
from knotwork.operators.upserts import upsert_frame, upsert_with_operators
from knotwork.plans.patches import WRITES
from knotwork.plans.skew import join_aggregates
from knotwork.plans.workspace import (
    materialize,
    resolve_output_folder,
    tidy,
    write_tables,
)
from knotwork.schema import EdgeType, GraphSchema, VertexType
from knotwork.sources.requests import WriteRequests
from knotwork.sources.store import GraphStore

POINTS_OPERATORS = (OVERWRITE, "+", "-", "max", "min", IGNORE_IF_EXISTS)
WEIGHT_OPERATORS = (OVERWRITE, "+", "max")
ALL_OPERATORS = (OVERWRITE, *NAMED_OPERATORS)
# The attributes that clients may write.
CLIENT_ATTRIBUTES = {
    "Person": dict.fromkeys(
        ("points", "verified", "home_state", "visits"), ALL_OPERATORS
    ),
    "Movie": {"title": ALL_OPERATORS},
    "Likes": {"weight": ALL_OPERATORS},
    "Friendship": {"connect_day": ALL_OPERATORS},
}


def _apply_upsert_requests(
    store: GraphStore, data_dir: str, policy: UpsertPolicy, *seeded_types: str
) -> PropertyGraph:
    """Apply the upsert requests and commit the result, skipping dropped types.

    A type that was never stored is seeded from its source table if it is in `seeded_types`, and otherwise starts empty.
    """
    graph = load_current_graph(store, data_dir, *seeded_types)
    active_schema = (
        PropertyGraph(store.spark, SCHEMA)
        .subgraph(set(SCHEMA.type_names) - graph.dropped_types)
        .schema
    )
    writable = {
        name: allowed
        for name, allowed in policy.writable.items()
        if name in active_schema.type_names
    }
    if not writable:
        raise ValueError(
            f"{list(policy.writable)} cannot be written since {sorted(graph.dropped_types)} were dropped."
        )
    policy = replace(policy, writable=writable)
    schema_changes = [
        AddType(SCHEMA.type(name))
        for name in policy.writable
        if name not in graph.schema.type_names
    ]
    graph, _ = apply_schema_changes(graph, schema_changes)
    return store.commit(
        *apply_upserts(
            graph, read_table(store.spark, data_dir, "write_requests"), policy
        )
    )


def _get_seeded_types(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[str]:
    """Return the types to seed from existing source tables when `output_dir` is set, as later jobs may need them."""
    paths = {
        name: table_path(data_dir, SOURCE_TABLES[name]) for name in CLIENT_ATTRIBUTES
    }
    return [
        name for name, path in paths.items() if output_dir and files.exists(spark, path)
    ]


@tidy
def upsert_documents_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten nested upsert payloads to one row per attribute write, and quarantine unparsable requests."""
    requests = WriteRequests(
        read_table(spark, data_dir, "write_requests").where("verb = 'upsert'")
    )
    write_tables(
        {"unparsable": requests.unparsable()},
        resolve_output_folder(spark, output_dir, "requests"),
    )
    return requests.attribute_writes()


@tidy
def upsert_vertex_operators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ordered upserts into Person, with operators such as add, max and logical OR."""
    writable = {
        "points": POINTS_OPERATORS,
        "verified": (OVERWRITE, "and", "or"),
        "home_state": (OVERWRITE,),
    }
    policy = UpsertPolicy(
        {"Person": writable},
        "e_type IS NULL AND v_type = 'Person'",
        modes=(),
        validate=False,
    )
    persons = _apply_upsert_requests(
        open_graph_store(spark, output_dir), data_dir, policy, "Person"
    ).audited_table("Person")
    return persons.selectExpr("v_id AS person_id", *writable, f"{WRITES} AS writes")


@tidy
def upsert_edges_guarded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ordered upserts into Likes, creating missing endpoints unless the request requires them to exist."""
    policy = UpsertPolicy(
        {"Likes": {"weight": WEIGHT_OPERATORS}},
        scope="v_type = 'Person' AND e_type = 'Likes' AND to_type = 'Movie'",
        modes=(VERTEX_MUST_EXIST,),
        validate=False,
    )
    likes = _apply_upsert_requests(
        open_graph_store(spark, output_dir), data_dir, policy, "Likes"
    ).audited_table("Likes")
    return likes.selectExpr(
        "from_id AS person_id", "to_id AS movie_id", "weight", f"{WRITES} AS writes"
    )


@tidy
def upsert_modes_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts with their insert-only, update-only and vertex-must-exist modes, and report on each request."""
    scope = "v_type IN ('Person', 'Movie') AND (e_type IS NULL OR to_type IN ('Person', 'Movie'))"
    store = open_graph_store(spark, output_dir)
    policy = UpsertPolicy(CLIENT_ATTRIBUTES, scope, validate=False)
    _apply_upsert_requests(
        store,
        data_dir,
        policy,
        "Person",
        "Movie",
        *_get_seeded_types(spark, data_dir, output_dir),
    )
    parsed_requests = store.report("requests").where("outcome <> 'unparsable'")
    return parsed_requests.select(
        "request_id",
        "accepted_vertices",
        "skipped_vertices",
        "accepted_edges",
        "skipped_edges",
        "offenders",
    )


@tidy
def upsert_atomic_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate upserts against the schema and commit the valid ones. Atomic requests are all-or-nothing."""
    store = open_graph_store(spark, output_dir)
    _apply_upsert_requests(
        store,
        data_dir,
        UpsertPolicy(CLIENT_ATTRIBUTES, modes=()),
        *_get_seeded_types(spark, data_dir, output_dir),
    )
    return store.report("requests").select(
        "request_id", "entries", "invalid", "applied", "outcome"
    )


VIEWINGS_SCHEMA = GraphSchema(
    (VertexType("Person"), VertexType("Movie")),
    (
        EdgeType(
            "Likes", LIKES.attributes, ends=LIKES.ends, discriminators=("liked_at",)
        ),
    ),
)


@tidy
def upsert_multi_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the likes feed into a new graph that allows parallel edges, keyed by endpoints and `liked_at`."""
    writes = read_feed(spark, data_dir, "Likes").distinct()
    result = upsert_frame(
        PropertyGraph(spark, VIEWINGS_SCHEMA),
        "Likes",
        materialize(writes),
        order="write_id",
    )
    edges = (
        open_graph_store(spark, output_dir)
        .commit(*result)
        .audited_table("Likes")
        .selectExpr(
            "from_id AS person_id",
            "to_id AS movie_id",
            "liked_at",
            "weight",
            f"{WRITES} AS writes",
        )
    )
    join_keys = ["person_id", "movie_id"]
    return join_aggregates(
        edges, edges.groupBy(*join_keys).agg(F.count("*").alias("instances")), join_keys
    )


LIKE_INSTANCES_SQL = """
SELECT person_id, movie_id, liked_at, first(weight ORDER BY like_id DESC) AS weight,
    count(DISTINCT like_id) AS writes, count(*) OVER (PARTITION BY person_id, movie_id) AS instances
FROM likes WHERE person_id IS NOT NULL AND movie_id IS NOT NULL AND liked_at IS NOT NULL
GROUP BY person_id, movie_id, liked_at
"""


@tidy
def upsert_typed_parallel_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert referrals with per-row operators into Refers, keyed by endpoint types, endpoint ids and channel."""
    store = open_graph_store(spark, output_dir)
    graph = load_current_graph(store, data_dir, "Person", "Movie")
    if REFERS.name not in {*graph.schema.type_names, *graph.dropped_types}:
        graph = AddType(REFERS).apply(graph)
    writes = read_table(spark, data_dir, "referrals")
    operators = {"clicks": "clicks_op", "stay": "stay_op"}
    result = upsert_with_operators(
        graph, REFERS.name, writes, "referral_id", operators, vertex_must_exist=True
    )
    edges = store.commit(*result).audited_table(REFERS.name)
    return edges.selectExpr(
        "from_type",
        "from_id",
        "to_type",
        "to_id",
        *REFERS.attribute_names,
        f"{WRITES} AS writes",
    )
