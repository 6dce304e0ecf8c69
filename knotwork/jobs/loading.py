"""Jobs that load files and tables into a graph, and export and import graphs as delimited files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.jobs.tables import (
    LIKES,
    MOVIE,
    PERSON,
    WITH_EDGES_SQL,
    load_current_graph,
    open_graph_store,
    open_graph,
    read_table,
)
from knotwork.operators.statistics import edge_counts_by_vertex, type_counts
from knotwork.operators.upserts import ColumnMapping, upsert_frames
from knotwork.plans.frames import union_all, repartition_small_input
from knotwork.plans.patches import EXISTED, WRITES
from knotwork.plans.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    tidy,
    write_table,
    write_tables,
)
from knotwork.schema import Attribute, EdgeType, GraphSchema, VertexType
from knotwork.sources.datasets import ingest, write_dataset
from knotwork.sources.export import export_graph, import_graph
from knotwork.sources.inference import infer_file_formats, infer_columns, profile_lines
from knotwork.sources.lines import preview_lines, read_lines, write_line_files
from knotwork.sources.loading import ErrorLimits, Field, LineFormat, LoadingJob

PERSON_LINE_FORMAT = LineFormat(
    (
        Field("id", required=True),
        Field("full_name"),
        Field("age", "bigint", pattern="[0-9]{1,3}"),
        Field("home_state"),
    ),
    (
        ColumnMapping(
            "Person",
            {
                "v_id": "id",
                "full_name": "full_name",
                "age": "age",
                "home_state": "home_state",
            },
        ),
    ),
    separator=",",
)
MOVIE_LINE_FORMAT = LineFormat(
    (Field("id", required=True), Field("title"), Field("genre")),
    (
        ColumnMapping(
            "Movie", {"v_id": "id", "title": "title", "genre": "genre"}, skip_nulls=True
        ),
    ),
)
LIKES_LINE_FORMAT = LineFormat(
    (
        Field("person_id", required=True),
        Field("movie_id", required=True),
        Field("weight", "double", required=True, pattern=r"[0-9]+(\.[0-9]+)?"),
        Field(
            "liked_at",
            "timestamp_ntz",
            required=True,
            pattern=r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        ),
    ),
    (
        ColumnMapping(
            "Likes",
            {
                "from_id": "person_id",
                "to_id": "movie_id",
                "weight": "weight",
                "liked_at": "liked_at",
            },
        ),
    ),
    separator="|",
)
RATINGS_JOB = LoadingJob(
    {
        "person": PERSON_LINE_FORMAT,
        "movie": MOVIE_LINE_FORMAT,
        "likes": LIKES_LINE_FORMAT,
    }
)
OUTCOME_EXPR = f"CASE WHEN NOT {EXISTED} THEN 'inserted' WHEN {WRITES} > 0 THEN 'updated' ELSE 'kept' END AS outcome"

WITH_VALID_LINES_SQL = rf"""{WITH_EDGES_SQL},
person_lines AS (
    SELECT line_id, f[1] AS person_id, nullif(f[2], '') AS full_name, try_cast(f[3] AS BIGINT) AS age,
        nullif(f[4], '') AS home_state
    FROM (SELECT line_id, string_split(line_text, ',') AS f FROM load_lines WHERE file_tag = 'person')
    WHERE len(f) = 4 AND f[1] <> '' AND regexp_full_match(f[3], '[0-9]{{0,3}}')),
like_lines AS (
    SELECT line_id, f[1] AS person_id, f[2] AS movie_id, try_cast(f[3] AS DOUBLE) AS weight,
        try_cast(f[4] AS TIMESTAMP) AS liked_at
    FROM (SELECT line_id, string_split(line_text, '|') AS f FROM load_lines WHERE file_tag = 'likes')
    WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
        AND strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4]),
movie_lines AS (
    SELECT line_id, j ->> 'id' AS movie_id,
        if(json_type(j, 'title') = 'VARCHAR', j ->> 'title', NULL) AS title,
        if(json_type(j, 'genre') = 'VARCHAR', j ->> 'genre', NULL) AS genre
    FROM (SELECT line_id, try_cast(line_text AS JSON) AS j FROM load_lines WHERE file_tag = 'movie')
    WHERE json_type(j, 'id') = 'VARCHAR' AND (j ->> 'id') <> '')
"""


@tidy
def ingest_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new graph from person, movie and likes files, and report valid, rejected and stored counts per type."""
    folder = resolve_output_folder(spark, output_dir, "ingest")
    schema = GraphSchema((PERSON, MOVIE), (LIKES,))
    write_dataset(
        read_table(spark, data_dir, "load_lines"),
        f"{folder}/dataset",
        schema,
        RATINGS_JOB,
    )
    store = ingest(spark, f"{folder}/dataset", f"{folder}/graph")
    load_counts = (
        store.report("files", version=1)
        .replace(
            {
                tag: line_format.targets[0].type_name
                for tag, line_format in RATINGS_JOB.formats.items()
            },
            subset="file_tag",
        )
        .groupBy(F.col("file_tag").alias("type_name"))
        .agg(
            F.expr("sum(lines - bad_lines) AS valid_objects"),
            F.expr("sum(bad_lines) AS rejected"),
        )
    )
    return (
        type_counts(store.load(version=1))
        .join(load_counts, "type_name", "left")
        .selectExpr("type_name", "valid_objects", "rejected", "total AS stored")
        .fillna(0)
    )


INGESTED_COUNTS_SQL = f"""{WITH_VALID_LINES_SQL},
types(type_name, valid_objects, stored) AS (
    SELECT 'Person', (SELECT count(*) FROM person_lines),
        (SELECT count(*) FROM (SELECT person_id FROM person_lines UNION SELECT person_id FROM like_lines))
    UNION ALL SELECT 'Movie', (SELECT count(*) FROM movie_lines),
        (SELECT count(*) FROM (SELECT movie_id FROM movie_lines UNION SELECT movie_id FROM like_lines))
    UNION ALL SELECT 'Likes', count(*), count(DISTINCT (person_id, movie_id)) FROM like_lines)
SELECT type_name, valid_objects,
    (SELECT count(*) FROM load_lines WHERE file_tag = lower(type_name)) - valid_objects AS rejected, stored
FROM types
"""


def _load_tag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tag: str,
    separator: str | None,
    line_end: str,
) -> PropertyGraph:
    """Stage one tag's lines as files, run the loading job on them, and commit the graph with its rejected records."""
    store = open_graph_store(spark, output_dir)
    job = RATINGS_JOB.only(tag)
    staging_folder = create_scratch_folder(spark)
    sources = write_line_files(
        read_table(spark, data_dir, "load_lines"),
        staging_folder.path,
        {tag: separator},
        line_end,
    )
    graph = load_current_graph(
        store, data_dir, *(target.type_name for target in job.formats[tag].targets)
    )
    committed_graph = store.commit(*job.run(graph, read_lines(spark, sources)))
    staging_folder.discard()
    return committed_graph


@tidy
def load_vertex_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    line_end: str = "\n",
) -> DataFrame:
    """Upsert delimited person files into Person, and report whether each person was inserted, updated or kept."""
    persons = _load_tag(
        spark, data_dir, output_dir, "person", separator, line_end
    ).audited_table("Person")
    return persons.selectExpr(
        "v_id AS person_id", "full_name", "age", "home_state", "points", OUTCOME_EXPR
    )


LOADED_PERSONS_SQL = f"""{WITH_VALID_LINES_SQL},
loaded AS (FROM person_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id))
SELECT person_id, l.full_name, l.age, l.home_state, points,
    if(p.person_id IS NULL, 'inserted', 'updated') AS outcome
FROM loaded l LEFT JOIN persons p USING (person_id)
UNION ALL
SELECT person_id, full_name, age, home_state, points, 'kept' FROM persons ANTI JOIN loaded USING (person_id)
"""


@tidy
def load_edge_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = "|",
    line_end: str = "\n",
) -> DataFrame:
    """Upsert delimited files into Likes, creating any missing Person and Movie endpoints."""
    graph = _load_tag(spark, data_dir, output_dir, "likes", separator, line_end)
    likes = graph.audited_table("Likes").selectExpr(
        "from_id AS person_id", "to_id AS movie_id", "weight", "liked_at", OUTCOME_EXPR
    )
    for vertex in (PERSON, MOVIE):
        new_vertices = graph.audited_table(vertex.name).where(f"NOT {EXISTED}")
        new_vertex_flags = new_vertices.selectExpr(
            f"v_id AS {vertex.id_name}", f"1 AS new_{vertex.id_name}"
        )
        likes = likes.join(new_vertex_flags, vertex.id_name, "left")
    new_endpoints_expr = (
        "coalesce(new_person_id, 0) + coalesce(new_movie_id, 0) AS new_ends"
    )
    return likes.selectExpr(
        "person_id", "movie_id", "weight", "liked_at", "outcome", new_endpoints_expr
    )


LOADED_LIKES_SQL = f"""{WITH_VALID_LINES_SQL},
loaded AS (FROM like_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id, movie_id))
SELECT person_id, movie_id, l.weight, l.liked_at, if(e.like_id IS NULL, 'inserted', 'updated') AS outcome,
    (person_id NOT IN (SELECT person_id FROM persons))::INT
        + (movie_id NOT IN (SELECT movie_id FROM movies))::INT AS new_ends
FROM loaded l LEFT JOIN like_edges e USING (person_id, movie_id)
UNION ALL
SELECT person_id, movie_id, weight, liked_at, 'kept', 0 FROM like_edges ANTI JOIN loaded USING (person_id, movie_id)
"""


@tidy
def load_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert JSON lines into Movie. Attributes missing from a line keep their existing values."""
    movies = _load_tag(spark, data_dir, output_dir, "movie", None, "\n").audited_table(
        "Movie"
    )
    return movies.selectExpr(
        "v_id AS movie_id",
        "title",
        "genre",
        f"{WRITES} AS lines",
        f"NOT {EXISTED} AS is_new",
    )


LOADED_MOVIES_SQL = f"""{WITH_VALID_LINES_SQL},
loaded AS (
    SELECT movie_id, arg_max(title, line_id) AS title, arg_max(genre, line_id) AS genre, count(*) AS lines
    FROM movie_lines GROUP BY ALL)
SELECT movie_id, coalesce(l.title, m.title) AS title, coalesce(l.genre, m.genre) AS genre,
    coalesce(lines, 0) AS lines, m.movie_id IS NULL AS is_new
FROM movies m FULL JOIN loaded l USING (movie_id)
"""


@tidy
def load_error_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_errors: int | None = 20,
    max_percent: float | None = 10,
    dry_run: bool = True,
) -> DataFrame:
    """Validate each source file against the error limits. Unless `dry_run` is set, load the files that pass."""
    store = open_graph_store(spark, output_dir)
    lines = repartition_small_input(read_table(spark, data_dir, "load_lines"))
    graph = (
        PropertyGraph(spark, GraphSchema())
        if dry_run
        else load_current_graph(store, data_dir, "Likes")
    )
    load_result = RATINGS_JOB.run(
        graph, lines, ErrorLimits(max_errors, max_percent), dry_run
    )
    if dry_run:
        return write_tables(load_result.reports, store.new_dry_run_folder())["files"]
    store.commit(*load_result)
    return store.report("files")


FILE_ERRORS_SQL = f"""{WITH_VALID_LINES_SQL},
judged AS (
    SELECT *, line_id NOT IN (
        SELECT line_id FROM person_lines UNION SELECT line_id FROM like_lines UNION SELECT line_id FROM movie_lines
    ) AS bad FROM load_lines)
SELECT file_name, file_tag, count(*) AS lines, count(*) FILTER (bad) AS bad_lines,
    100 * bad_lines / lines AS bad_percent, min(line_id) FILTER (bad) AS first_bad_line,
    bad_lines > 20 OR bad_lines * 10 > lines AS aborted
FROM judged GROUP BY file_name, file_tag
"""


@tidy
def preview_source_files(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the first `size` lines of each source file, split into fields."""
    return preview_lines(
        read_table(spark, data_dir, "load_lines"), RATINGS_JOB.separators, size
    )


FILE_PREVIEWS_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
    CASE WHEN line_text IS NULL THEN NULL WHEN file_tag = 'person' THEN string_split(line_text, ',')
        WHEN file_tag = 'likes' THEN string_split(line_text, '|') ELSE [line_text] END AS fields,
    count(*) OVER (PARTITION BY file_name) AS file_lines
FROM load_lines QUALIFY line_no <= 10
"""

SALES_SCHEMA = GraphSchema(
    tuple(
        VertexType(name, (Attribute("caption", "string"),), id_type="bigint")
        for name in ("Customer", "Order", "Part")
    ),
    (
        EdgeType("Placed", ends=(("Customer", "Order"),)),
        EdgeType("Contains", ends=(("Order", "Part"),)),
    ),
)
SALES_MAPPINGS = {
    "customer": [ColumnMapping("Customer", {"v_id": "c_custkey", "caption": "c_name"})],
    "orders": [
        ColumnMapping("Order", {"v_id": "o_orderkey", "caption": "o_orderpriority"}),
        ColumnMapping("Placed", {"from_id": "o_custkey", "to_id": "o_orderkey"}),
    ],
    "part": [ColumnMapping("Part", {"v_id": "p_partkey", "caption": "p_name"})],
    "lineitem": [
        ColumnMapping("Contains", {"from_id": "l_orderkey", "to_id": "l_partkey"})
    ],
}


@tidy
def load_frames_as_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mappings: Mapping[str, Sequence[ColumnMapping]] = SALES_MAPPINGS,
) -> DataFrame:
    """Load the sales tables into a new graph of customers, orders and parts, and return its vertices."""
    tables = {name: read_table(spark, data_dir, name) for name in mappings}
    sources = [
        (tables[name], mapping)
        for name, targets in mappings.items()
        for mapping in targets
    ]
    graph = open_graph_store(spark, output_dir).commit(
        *upsert_frames(PropertyGraph(spark, SALES_SCHEMA), sources)
    )
    vertices = union_all(
        graph.audited_table(vertex.name).selectExpr(
            f"'{vertex.name}' AS v_type", "v_id", "caption", f"{WRITES} = 0 AS created"
        )
        for vertex in SALES_SCHEMA.vertex_types
    )
    degrees = edge_counts_by_vertex(graph, ["Placed", "Contains"]).drop("edges")
    return vertices.join(degrees, ["v_type", "v_id"], "left").fillna(
        0, ["out_edges", "in_edges"]
    )


SALES_VERTICES_SQL = """
WITH given(v_type, v_id, caption) AS (
    SELECT 'Customer', c_custkey, c_name FROM customer
    UNION ALL SELECT 'Order', o_orderkey, o_orderpriority FROM orders
    UNION ALL SELECT 'Part', p_partkey, p_name FROM part),
pairs(from_type, from_id, to_type, to_id) AS (
    SELECT 'Customer', o_custkey, 'Order', o_orderkey FROM orders
    UNION SELECT 'Order', l_orderkey, 'Part', l_partkey FROM lineitem),
edges AS (FROM pairs WHERE from_id IS NOT NULL AND to_id IS NOT NULL),
ends(v_type, v_id, leaves) AS (
    SELECT from_type, from_id, true FROM edges UNION ALL SELECT to_type, to_id, false FROM edges)
SELECT v_type, v_id, caption, given.v_id IS NULL AS created,
    count(*) FILTER (leaves) AS out_edges, count(*) FILTER (NOT leaves) AS in_edges
FROM given FULL JOIN ends USING (v_type, v_id) GROUP BY ALL
"""


@tidy
def export_import_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    line_end: str = "\n",
    graph_dir: str | None = None,
) -> DataFrame:
    """Export the whole graph as delimited text, re-import it, and return the imported persons."""
    folder = resolve_output_folder(spark, output_dir, "export")
    graph = open_graph(spark, data_dir, graph_dir)
    export_graph(graph, folder, separator, line_end)
    imported = import_graph(spark, folder)
    if imported.schema != graph.schema:
        raise ValueError("The imported schema differs from the exported one.")
    persons = imported.table("Person").selectExpr(
        "v_id", "full_name", "age", "joined_at", "tags", "address.street"
    )
    return with_edge_counts(persons, imported, likes="Likes", friendships="Friendship")


def with_edge_counts(
    persons: DataFrame, graph: PropertyGraph, **e_types: str
) -> DataFrame:
    """Rename `v_id` to `person_id`, and add one column per edge type with the person's incident edge count."""
    for column, e_type in e_types.items():
        if e_type not in graph.schema.type_names:
            persons = persons.selectExpr("*", f"0L AS {column}")
            continue
        counts = edge_counts_by_vertex(graph, [e_type]).where("v_type = 'Person'")
        persons = persons.join(
            counts.selectExpr("v_id", f"edges AS {column}"), "v_id", "left"
        )
    return persons.withColumnRenamed("v_id", "person_id").fillna(0, list(e_types))


PERSONS_WITH_EDGE_COUNTS_SQL = f"""{WITH_EDGES_SQL}
SELECT person_id, full_name, age, joined_at, tags, address.street AS street,
    (SELECT count(*) FROM like_edges e WHERE e.person_id = p.person_id) AS likes,
    (SELECT count(*) FROM friend_edges WHERE p.person_id IN (a, b)) AS friendships
FROM persons p
"""


@tidy
def infer_source_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each source file's format and column types from its content, and detect malformed lines.

    Writes a `formats` table to `output_dir`, which `sources.inference.get_line_format` reads to set up a loading job.
    """
    folder = resolve_output_folder(spark, output_dir, "formats")
    profile = write_table(
        profile_lines(
            repartition_small_input(read_table(spark, data_dir, "load_lines"))
        ),
        f"{folder}/profile",
    )
    columns = infer_columns(profile)
    write_table(infer_file_formats(columns), f"{folder}/formats")
    return columns
