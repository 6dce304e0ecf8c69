"""Jobs that publish training batches as text messages, and parse those messages back into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.tables import open_graph, read_table
from knotwork.learning.batches import BatchConfig, build_vertex_batches
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import (
    materialize,
    resolve_output_folder,
    tidy,
    write_table,
)
from knotwork.sources.messages import (
    BATCH_KEY,
    MessageLayout,
    ParsedMessages,
    as_messages,
    self_loops,
)
from knotwork.streaming.tables import IncrementalTable, keep_latest_by

PLAIN_LAYOUT = MessageLayout(
    {
        "x": "array<bigint>",
        "y": "bigint",
        "counts": "map<string,bigint>",
        "is_target": "boolean",
    },
    {"weight": "double"},
)
TYPED_LAYOUT = MessageLayout(
    {"x": "array<bigint>", "is_target": "boolean"},
    {},
    {
        "Colleague": ("Person", "Person"),
        "Work": ("Person", "Company"),
    },
)
MESSAGE_BATCHING = BatchConfig(size=1024)


@tidy
def publish_batch_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attributes: Sequence[str] = ("age", "joined_at", "verified"),
    delimiter: str = "|",
    partitions: int = 4,
    batching: BatchConfig = MESSAGE_BATCHING,
    graph_dir: str | None = None,
) -> DataFrame:
    """Publish Person batches to a folder that acts as a compacted topic, retaining the latest message per key."""
    graph = open_graph(spark, data_dir, graph_dir, "Person")
    batches = build_vertex_batches(graph, "Person", batching, attributes=attributes)
    topic_schema = "msg_key string, payload string, partition_no int"
    topic = IncrementalTable(
        spark,
        resolve_output_folder(spark, output_dir, "topic"),
        topic_schema,
        keep_latest_by("msg_key"),
        ["partition_no"],
    )
    topic.add(
        len(topic.increments()),
        as_messages(batches, "vertex", ["v_id", *attributes], delimiter, partitions),
    )
    return topic.read().select("msg_key", "partition_no", "payload")


PERSON_MESSAGES_SQL = """
WITH lines AS (
    SELECT person_id, (row_number() OVER (ORDER BY person_id) - 1) // 1024 AS n,
        concat(person_id, '|', age, '|', floor(epoch(joined_at))::BIGINT, '|', verified::INT, chr(10)) AS line
    FROM persons)
SELECT 'vertex_batch_' || n AS msg_key, (n % 4)::INT AS partition_no, string_agg(line, '' ORDER BY person_id) AS payload
FROM lines GROUP BY n
"""


@tidy
def parse_vertex_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: MessageLayout = PLAIN_LAYOUT,
) -> DataFrame:
    """Parse vertex messages into typed rows with list and map attributes, and write the rejected lines."""
    parsed = ParsedMessages(
        read_table(spark, data_dir, "batch_messages"),
        layout,
        "layout = 'plain' AND half = 'vertex'",
    )
    write_table(
        parsed.rejected_vertex_lines(),
        f"{resolve_output_folder(spark, output_dir, 'messages')}/rejected_lines",
    )
    return parsed.vertices().selectExpr(
        *BATCH_KEY,
        "vid",
        "local_index",
        "x",
        "y",
        "counts.key AS count_keys",
        "counts.value AS count_values",
        "is_target",
    )


WITH_MESSAGES_SQL = """
WITH messages AS (
    SELECT *, split_part(msg_key, '_', 1) AS half, split_part(msg_key, '_', 3)::BIGINT AS batch_no,
        [line FOR line IN string_split(coalesce(payload, ''), chr(10)) IF line <> ''] AS lines
    FROM batch_messages WHERE regexp_full_match(msg_key, '(vertex|edge)_batch_(0|[1-9][0-9]*)')
    QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY message_id) = 1),
fields AS (
    SELECT topic, batch_no, layout, half, paired, generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), '|') AS f
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, batch_no, layout) = 2 AS paired FROM messages)),
numbered AS (
    SELECT *, [if(regexp_full_match(v, '[0-9]{1,18}'), try_cast(v AS BIGINT), NULL) FOR v IN f] AS vids FROM fields),
first_lines AS (
    SELECT *, if(layout = 'typed', f[1], 'plain') AS v_type, vids[if(layout = 'typed', 2, 1)] AS vid FROM numbered
    WHERE half = 'vertex' AND vid IS NOT NULL
        AND (layout = 'plain' AND len(f) = 5 OR v_type IN ('Person', 'Company') AND len(f) = 4)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY topic, batch_no, v_type, vid)),
indexed AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, batch_no, v_type ORDER BY line_no) - 1)::INT AS local_index
    FROM first_lines),
edge_lines AS (FROM numbered WHERE half = 'edge' AND paired AND len(f) = 3)
"""

MESSAGE_VERTICES_SQL = rf"""{WITH_MESSAGES_SQL},
plain AS (
    SELECT *, if(regexp_full_match(f[4], '\[(\([^,()]*,-?\d+\) )*\]'), f[4], NULL) AS counts
    FROM indexed WHERE layout = 'plain')
SELECT topic, batch_no, vid, local_index,
    if(regexp_full_match(f[2], '-?\d+( -?\d+)* ?'), string_split(rtrim(f[2]), ' '), NULL)::BIGINT[] AS x,
    if(regexp_full_match(f[3], '-?\d+'), f[3], NULL)::BIGINT AS y,
    regexp_extract_all(counts, '\(([^,]*),', 1) AS count_keys,
    regexp_extract_all(counts, ',(-?\d+)\)', 1)::BIGINT[] AS count_values,
    CASE f[5] WHEN '1' THEN true WHEN '0' THEN false END AS is_target
FROM plain
"""


def _reindex_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layout_name: str,
    layout: MessageLayout,
) -> tuple[DataFrame, DataFrame]:
    """Write the vertices of paired batches and the dropped-line counts, and return the vertices and valid edges."""
    folder = resolve_output_folder(spark, output_dir, "messages")
    parsed = ParsedMessages(
        read_table(spark, data_dir, "batch_messages"),
        layout,
        f"layout = '{layout_name}'",
    )
    vertices = write_table(parsed.vertices().where("is_paired"), f"{folder}/vertices")
    edge_lines = materialize(parsed.edge_lines(vertices))
    write_table(parsed.dropped_counts(edge_lines), f"{folder}/dropped_lines")
    return vertices, edge_lines.where("source_index IS NOT NULL")


@tidy
def reindex_batch_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert paired messages to edge lists with dense per-batch indexes, adding a self-loop to every vertex."""
    vertices, edges = _reindex_batches(
        spark, data_dir, output_dir, "plain", PLAIN_LAYOUT
    )
    input_edges = edges.drop("e_type")
    self_loop_edges = self_loops(vertices)
    return union_all(
        [
            input_edges.withColumn("added", F.lit(False)),
            self_loop_edges.withColumn("added", F.lit(True)),
        ]
    )


REINDEXED_EDGES_SQL = f"""{WITH_MESSAGES_SQL}
SELECT topic, batch_no, s.local_index AS source_index, t.local_index AS target_index,
    try_cast(e.f[3] AS DOUBLE) AS weight, false AS added
FROM edge_lines e JOIN indexed s USING (topic, batch_no) JOIN indexed t USING (topic, batch_no)
WHERE e.layout = 'plain' AND s.vid = e.vids[1] AND t.vid = e.vids[2]
UNION ALL SELECT topic, batch_no, local_index, local_index, NULL, true FROM indexed WHERE layout = 'plain' AND paired
"""


@tidy
def reindex_typed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reindex Person and Company batches per vertex type, swapping the endpoints of reversed edges."""
    return _reindex_batches(spark, data_dir, output_dir, "typed", TYPED_LAYOUT)[1]


REINDEXED_TYPED_EDGES_SQL = f"""{WITH_MESSAGES_SQL},
readings AS (
    SELECT topic, batch_no, line_no, f[1] AS e_type, vids[2] AS source, vids[3] AS target, 0 AS swapped
    FROM edge_lines WHERE layout = 'typed' AND f[1] IN ('Colleague', 'Work')
    UNION ALL SELECT topic, batch_no, line_no, f[1], vids[3], vids[2], 1
    FROM edge_lines WHERE layout = 'typed' AND f[1] = 'Work')
SELECT topic, batch_no, e_type, s.local_index AS source_index, t.local_index AS target_index
FROM readings e JOIN indexed s USING (topic, batch_no) JOIN indexed t USING (topic, batch_no)
WHERE s.vid = source AND s.v_type = 'Person' AND t.vid = target AND t.v_type = if(e_type = 'Work', 'Company', 'Person')
QUALIFY swapped = min(swapped) OVER (PARTITION BY topic, batch_no, e.line_no)
"""
