"""Serialize and parse training batches as delimited text messages on topics.

A batch has up to two messages, keyed vertex_batch_N and edge_batch_N, with one line per vertex or edge. Messages
are deduplicated by topic and key, keeping the first. No aggregation group is larger than one pair of messages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    matches,
    split_fields,
    split_lines,
    string_literal,
)
from knotwork.functions.times import EPOCH, epoch_seconds, add_seconds
from knotwork.plans.frames import partition_by
from knotwork.plans.ranking import top_per_group
from knotwork.plans.workspace import materialize

KEY_PATTERN = r"\A(vertex|edge)_batch_(0|[1-9][0-9]*)\z"
VID_PATTERN = "[0-9]{1,18}"
BATCH_KEY = ["topic", "batch_no"]
MAX_TOPIC_PARTITIONS = 2**16
# Regex for the serialized form of each data type.
VALUE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": "[01]",
    "timestamp_ntz": "-?[0-9]{1,11}",
}


def _parse_inner_types(data_type: str) -> list[str]:
    return data_type.partition("<")[2].removesuffix(">").split(",")


def write_value(value: str, data_type: str) -> str:
    """Build a SQL expression that serializes a value as a text field.

    Timestamps become epoch seconds, booleans 1 or 0, arrays `1 2 `, maps `[(a,1) ]` and nulls empty strings.
    """
    if data_type.startswith("array"):
        text = f"array_join(transform({value}, v -> {write_value('v', *_parse_inner_types(data_type))} || ' '), '')"
    elif data_type.startswith("map"):
        key_expr, item_expr = map(
            write_value, ("e.key", "e.value"), _parse_inner_types(data_type)
        )
        entries = f"transform(map_entries({value}), e -> '(' || {key_expr} || ',' || {item_expr} || ') ')"
        text = f"'[' || array_join({entries}, '') || ']'"
    else:
        scalar_expr = {
            "timestamp_ntz": epoch_seconds(value),
            "boolean": f"int({value})",
        }.get(data_type, value)
        text = f"string({scalar_expr})"
    return f"coalesce({text}, '')"


def read_value(text: str, data_type: str) -> str:
    """Build a SQL expression that parses a field, yielding null if malformed. Maps become arrays of entries."""
    if data_type.startswith("array"):
        item_expr = read_value("v", *_parse_inner_types(data_type))
        items = (
            f"transform(split(regexp_replace({text}, ' $', ''), ' '), v -> {item_expr})"
        )
        return f"get(filter(array({items}), items -> forall(items, item -> item IS NOT NULL)), 0)"
    if data_type.startswith("map"):
        entry_pattern = r"\(([^,()]*),([^,()]*)\)"
        key_expr, item_expr = map(read_value, "kv", _parse_inner_types(data_type))
        keys, items = (
            f"regexp_extract_all({text}, r'{entry_pattern}', {group})"
            for group in (1, 2)
        )
        entries = f"zip_with({keys}, {items}, (k, v) -> struct({key_expr} AS key, {item_expr} AS value))"
        valid_entries = f"get(filter(array({entries}), es -> forall(es, e -> e.key IS NOT NULL AND e.value IS NOT NULL)), 0)"
        return f"if({matches(text, rf'\[(?:{entry_pattern}(?: |(?=\])))*+\]')}, {valid_entries}, NULL)"
    if data_type == "string":
        return text
    value = f"try_cast({text} AS {data_type})"
    value = (
        add_seconds(EPOCH, f"try_cast({text} AS bigint)")
        if data_type == "timestamp_ntz"
        else value
    )
    return f"if({matches(text, VALUE_PATTERNS[data_type])}, {value}, NULL)"


def as_messages(
    batches: DataFrame,
    kind: str,
    columns: Sequence[str],
    delimiter: str = "|",
    num_partitions: int = 1,
) -> DataFrame:
    """Serialize each batch to `(msg_key, partition_no, payload)` without quoting. `kind` is "vertex" or "edge"."""
    fields_expr = ", ".join(
        write_value(f"`{name}`", dict(batches.dtypes)[name]) for name in columns
    )
    line_expr = rf"concat_ws({string_literal(delimiter)}, {fields_expr}) || '\n'"
    return (
        batches.groupBy("batch_id")
        .agg(
            F.expr(
                f"array_join(sort_array(collect_list(struct(position, {line_expr} AS line))).line, '') AS payload"
            )
        )
        .selectExpr(
            f"'{kind}_batch_' || batch_id AS msg_key",
            f"int(batch_id % {num_partitions}) AS partition_no",
            "payload",
        )
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema of Spark's Kafka sink."""
    return messages.selectExpr(
        "msg_key AS key", "payload AS value", "partition_no AS partition"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. Each key maps to one partition, so offsets order its messages."""
    return records.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS message_id",
        "topic",
        "string(key) AS msg_key",
        "string(value) AS payload",
        f"{add_seconds(EPOCH, 'unix_millis(timestamp) / 1000BD')} AS sent_at",
    )


def with_batch_keys(messages: DataFrame) -> DataFrame:
    """Add `half` (vertex or edge) and `batch_no` from the message key. Both are null if the key is invalid."""
    batch_no_expr = f"try_cast(regexp_extract(msg_key, r'{KEY_PATTERN}', 2) AS bigint)"
    with_batch_no = messages.selectExpr("*", f"{batch_no_expr} AS batch_no")
    return with_batch_no.selectExpr(
        "*", "if(batch_no IS NULL, NULL, substring_index(msg_key, '_', 1)) AS half"
    )


@dataclass(frozen=True)
class MessageLayout:
    """Schema of the attributes that follow the vertex ID in a vertex line and the endpoint IDs in an edge line.

    `edge_ends` maps each edge type to its source and target types. If it is set, each line starts with its type.
    """

    vertex_attributes: Mapping[str, str]
    edge_attributes: Mapping[str, str]
    edge_ends: Mapping[str, tuple[str, str]] | None = None
    delimiter: str = "|"


class ParsedMessages:
    """Parsed lines of `(message_id, topic, msg_key, payload)` messages that share a layout."""

    def __init__(self, messages: DataFrame, layout: MessageLayout, where: str = "true"):
        """Apply `where` after deduplication, so a later duplicate never replaces a filtered-out message."""
        self._layout = layout
        self._typed = int(layout.edge_ends is not None)
        valid_messages = with_batch_keys(messages).where("half IS NOT NULL")
        deduplicated = top_per_group(
            valid_messages, [*BATCH_KEY, "half"], ["message_id"], 1
        ).where(where)
        self._lines = materialize(
            partition_by(deduplicated, *BATCH_KEY)
            .withColumn(
                "is_paired", F.count("*").over(Window.partitionBy(*BATCH_KEY)) == 2
            )
            .selectExpr(
                *BATCH_KEY,
                "half",
                "is_paired",
                f"posexplode({split_lines('payload')}) AS (line_no, line)",
            )
            .selectExpr(
                "* EXCEPT (line)",
                f"{split_fields('line', string_literal(layout.delimiter))} AS fields",
            )
        )

    def _vid(self, position: int) -> str:
        field_expr = f"get(fields, {self._typed + position})"
        return f"if({matches(field_expr, VID_PATTERN)}, try_cast({field_expr} AS bigint), NULL)"

    def _type_name(self) -> str:
        return "get(fields, 0)" if self._typed else "''"

    def _edge_ends(self) -> Mapping[str, tuple[str, str]]:
        return self._layout.edge_ends or {"": ("", "")}

    def _attributes(self, attribute_types: Mapping[str, str], vids: int) -> list[str]:
        fields = enumerate(attribute_types.items(), start=self._typed + vids)
        return [
            f"{read_value(f'get(fields, {position})', dtype)} AS `{name}`"
            for position, (name, dtype) in fields
        ]

    def _is_sound_vertex(self) -> str:
        v_types = ", ".join(
            sorted(
                {
                    string_literal(v_type)
                    for pair in self._edge_ends().values()
                    for v_type in pair
                }
            )
        )
        num_fields = self._typed + 1 + len(self._layout.vertex_attributes)
        return f"(size(fields) = {num_fields} AND {self._type_name()} IN ({v_types}) AND {self._vid(0)} IS NOT NULL)"

    def rejected_vertex_lines(self) -> DataFrame:
        rejected = self._lines.where(
            f"half = 'vertex' AND NOT {self._is_sound_vertex()}"
        )
        return rejected.selectExpr(
            *BATCH_KEY,
            "line_no",
            f"array_join(fields, {string_literal(self._layout.delimiter)}) AS line",
        )

    def vertices(self) -> DataFrame:
        """Deduplicate each batch's vertices, keeping the first valid line, and add a 0-based `local_index` per type."""
        first_lines = (
            self._lines.where(f"half = 'vertex' AND {self._is_sound_vertex()}")
            .selectExpr("*", f"{self._type_name()} AS v_type", f"{self._vid(0)} AS vid")
            .transform(partition_by, *BATCH_KEY)
            .transform(top_per_group, [*BATCH_KEY, "v_type", "vid"], ["line_no"], 1)
        )
        index_expr = "row_number() OVER (PARTITION BY topic, batch_no, v_type ORDER BY line_no) - 1 AS local_index"
        attribute_exprs = self._attributes(self._layout.vertex_attributes, vids=1)
        return first_lines.selectExpr(
            *BATCH_KEY, "is_paired", "v_type", "vid", index_expr, *attribute_exprs
        )

    def edge_lines(self, vertices: DataFrame) -> DataFrame:
        """Return the edge lines of paired messages with their `source_index` and `target_index`.

        The indexes are null unless both endpoints resolve. Endpoints whose types match only in reverse are swapped.
        """
        num_fields = self._typed + 2 + len(self._layout.edge_attributes)
        endpoint_types = ", ".join(
            f"'{name}', array('{source}', '{target}')"
            for name, (source, target) in self._edge_ends().items()
        )
        index_lookup = vertices.groupBy(*BATCH_KEY, "vid").agg(
            F.expr("map_from_entries(collect_list(struct(v_type, local_index)))")
        )
        lines = self._lines.where("half = 'edge' AND is_paired").selectExpr(
            *BATCH_KEY,
            f"{self._type_name()} AS e_type",
            f"if(size(fields) = {num_fields}, map({endpoint_types})[{self._type_name()}], NULL) AS ends",
            f"{self._vid(0)} AS first_vid",
            f"{self._vid(1)} AS second_vid",
            *self._attributes(self._layout.edge_attributes, vids=2),
        )
        for side in ("first", "second"):
            lines = lines.join(
                index_lookup.toDF(*BATCH_KEY, f"{side}_vid", side),
                [*BATCH_KEY, f"{side}_vid"],
                "left",
            )
        orientations = "array(array(first[ends[0]], second[ends[1]]), array(second[ends[0]], first[ends[1]]))"
        resolved_pair = f"get(filter({orientations}, pair -> pair[0] IS NOT NULL AND pair[1] IS NOT NULL), 0) AS pair"
        return lines.selectExpr("*", resolved_pair).selectExpr(
            *BATCH_KEY,
            "e_type",
            "pair[0] AS source_index",
            "pair[1] AS target_index",
            *self._layout.edge_attributes,
        )

    def dropped_counts(self, edge_lines: DataFrame) -> DataFrame:
        """Count the dropped vertex and edge lines, returning `(topic, batch_no, half, count)`."""
        dropped_vertices = self.rejected_vertex_lines().selectExpr(
            *BATCH_KEY, "'vertex' AS half"
        )
        dropped_edges = edge_lines.where("source_index IS NULL").selectExpr(
            *BATCH_KEY, "'edge' AS half"
        )
        return dropped_vertices.union(dropped_edges).groupBy(*BATCH_KEY, "half").count()


def self_loops(vertices: DataFrame) -> DataFrame:
    """Return a self-loop edge for each vertex in a paired batch."""
    return vertices.where("is_paired").selectExpr(
        *BATCH_KEY, "local_index AS source_index", "local_index AS target_index"
    )
