"""Apply a batch of upsert requests in parallel, with the same result as applying them sequentially."""

import hashlib
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions import json_values as js
from knotwork.graph import PropertyGraph, conform_to_schema
from knotwork.operators.effects import (
    NAMED_OPERATORS,
    OVERWRITE,
    write_effect_sql,
    get_supported_operators,
    reduce_effects,
)
from knotwork.operators.integrity import (
    tombstone_ledger_name,
    get_tombstones,
    split_ids_by_type,
)
from knotwork.operators.merging import MutationResult, merge_changes
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize
from knotwork.schema import Attribute, EdgeType, ElementType, GraphSchema
from knotwork.sources.requests import ENTRY_KEY, WriteRequests

# Ledger names: attributes written by each entry (across all policies) and requests processed (per policy).
APPLIED_WRITES = "applied_writes"
SEEN_REQUESTS = "seen_requests"
ENTRY_STRUCT_SQL = f"struct({', '.join(ENTRY_KEY)}) AS entry"
NEW_VERTEX_ONLY = "new_vertex_only"
UPDATE_VERTEX_ONLY = "update_vertex_only"
VERTEX_MUST_EXIST = "vertex_must_exist"
UPSERT_MODES = (NEW_VERTEX_ONLY, UPDATE_VERTEX_ONLY, VERTEX_MUST_EXIST)

# Expected JSON type for each attribute kind. Integers are validated separately.
JSON_KINDS = {
    "DOUBLE": "number",
    "STRING": "string",
    "BOOL": "boolean",
    "DATETIME": "string",
    "BINARY": "string",
    "LIST": "array",
    "MAP": "object",
    "TUPLE": "object",
}


@dataclass(frozen=True)
class UpsertPolicy:
    """Controls which parts of upsert requests are applied and how strictly they are validated.

    `writable` lists the allowed operators per type and attribute. `scope` is a SQL predicate that selects
    the entries to process. A request's `upsert_mode` is enforced only if it is in `modes`. If `validate` is
    set, an entry with any invalid write is rejected and, if its request is atomic, the whole request is
    rolled back. Otherwise only the invalid write is skipped.
    """

    writable: Mapping[str, Mapping[str, Collection[str]]]
    scope: str = "true"
    modes: Collection[str] = UPSERT_MODES
    validate: bool = True

    @classmethod
    def for_schema(cls, schema: GraphSchema, **options) -> "UpsertPolicy":
        """Create a policy that allows all supported operators on every attribute of every type."""
        writable = {
            e.name: {a.name: get_supported_operators(a) for a in e.attributes}
            for e in schema.types
        }
        return cls(writable, **options)

    @property
    def ledger(self) -> str:
        """The name of the ledger that tracks processed requests. Equivalent policies share the same ledger."""
        writable = {
            name: {a: sorted(ops) for a, ops in allowed.items()}
            for name, allowed in self.writable.items()
        }
        policy_json = json.dumps(
            [writable, self.scope, sorted(self.modes), self.validate], sort_keys=True
        )
        return (
            f"{SEEN_REQUESTS}-{hashlib.sha256(policy_json.encode()).hexdigest()[:16]}"
        )


def apply_upserts(
    graph: PropertyGraph,
    requests: DataFrame | WriteRequests,
    policy: UpsertPolicy | None = None,
) -> MutationResult:
    """Apply the upsert requests not yet processed under this policy, in `request_id` order.

    Writes already applied under another policy are not repeated; writes that it skipped are still applied.
    The reports are `requests` (the outcome of each), `unparsable`, `skipped_entries` and `skipped_attributes`.
    """

    def filter_unprocessed(df: DataFrame) -> DataFrame:
        df = df.where("verb = 'upsert'")
        if policy.ledger not in graph.ledgers:
            return df
        return df.join(graph.lookup(policy.ledger, df), "request_id", "left_anti")

    policy = policy or UpsertPolicy.for_schema(graph.schema)
    batch = (
        requests.narrowed(filter_unprocessed)
        if isinstance(requests, WriteRequests)
        else WriteRequests(filter_unprocessed(requests))
    )
    entries = _with_validation_errors(
        graph.schema, batch.entries().where(policy.scope), policy
    )
    entries = _with_mode_violations(
        graph,
        materialize(_exclude_applied_writes(graph, batch, entries, policy)),
        policy.modes,
    )
    accepted = entries.where("fault IS NULL AND size(offenders) = 0")
    pending = accepted.where("is_pending")

    changes, skipped_attributes = {}, []
    for name, operators in policy.writable.items():
        element = graph.schema.type(name)
        writes = to_typed_writes(graph.schema, name, pending, operators)
        attributes = [
            element.attribute(attribute)
            for attribute in operators
            if attribute not in element.key
        ]
        changes[name] = reduce_effects(
            writes, element.key, attributes, "request_id", batch.id_span
        )
        skipped_attributes.append(_get_skipped_attributes(element, accepted, operators))
    reports = {
        "requests": _build_request_report(batch, entries),
        "unparsable": batch.unparsable(),
        "skipped_entries": entries.where(
            "fault IS NOT NULL OR size(offenders) > 0"
        ).selectExpr(
            "request_id",
            *ENTRY_KEY,
            "coalesce(fault, upsert_mode, 'deleted for good') AS reason",
            "offenders",
        ),
        "skipped_attributes": union_all(skipped_attributes),
    }
    merged = (
        merge_changes(graph, changes)
        .with_ledger_entries(policy.ledger, batch.parsed.select("request_id"))
        .with_ledger_entries(
            APPLIED_WRITES,
            pending.selectExpr("request_id", ENTRY_STRUCT_SQL, "written").dropna(),
        )
    )
    return MutationResult(merged, reports)


def _exclude_applied_writes(
    graph: PropertyGraph, batch: WriteRequests, entries: DataFrame, policy: UpsertPolicy
) -> DataFrame:
    """Remove previously applied writes from the entries.

    Adds `written`, the attributes the policy would write (null if the entry's type is not writable), and
    `is_pending`, which is false for a previously applied entry with no remaining writes. Previously applied
    entries have already passed their upsert mode check, so their `upsert_mode` is cleared.
    """
    type_cases = []
    for element, operators in zip(
        map(graph.schema.type, policy.writable), policy.writable.values(), strict=True
    ):
        attributes = {
            name: allowed
            for name, allowed in operators.items()
            if name not in element.key
        }
        writable_sql = f"filter(writes, write -> {_skip_reason_sql(element, attributes)} IS NULL).attribute"
        type_cases.append(f"WHEN {_matches_type_sql(element)} THEN {writable_sql}")
    written = F.expr(f"CASE {' '.join(type_cases)} END")
    if APPLIED_WRITES not in graph.ledgers:
        return entries.withColumns({"written": written, "is_pending": F.lit(True)})
    applied = graph.lookup(APPLIED_WRITES, batch.parsed).groupBy("request_id", "entry")
    pending_columns = {
        "writes": F.expr(
            "filter(writes, write -> array_contains(done, write.attribute) IS NOT TRUE)"
        ),
        "upsert_mode": F.expr("if(done IS NULL, upsert_mode, NULL)"),
    }
    return (
        entries.selectExpr("*", ENTRY_STRUCT_SQL)
        .join(
            applied.agg(F.expr("flatten(collect_list(written)) AS done")),
            ["request_id", "entry"],
            "left",
        )
        .withColumns(pending_columns)
        .withColumn("written", written)
        .withColumn(
            "is_pending", F.expr("done IS NULL OR coalesce(size(written), 0) > 0")
        )
        .drop("entry", "done")
    )


def to_typed_writes(
    schema: GraphSchema,
    type_name: str,
    entries: DataFrame,
    operators: Mapping[str, Collection[str]],
) -> DataFrame:
    """Convert the entries of one type to rows of `request_id`, key columns and one `_effect_<name>` per attribute."""
    element = schema.type(type_name)
    column_types = schema.column_types(type_name)

    def write_sql(name: str) -> str:
        return f"get(filter(writes, write -> write.attribute = '{name}'), 0)"

    def value_sql(name: str) -> str:
        cast_sql = js.as_type(f"{write_sql(name)}.value", column_types[name])
        return (
            f"array_distinct({cast_sql})"
            if element.attribute(name).is_set
            else cast_sql
        )

    id_exprs = _key_columns_sql(schema, type_name)
    key_exprs = [
        f"{id_exprs.get(name) or value_sql(name)} AS `{name}`" for name in element.key
    ]
    attribute_names = [name for name in operators if name not in element.key]
    df = entries.where(_matches_type_sql(element)).selectExpr(
        "request_id",
        *key_exprs,
        *(
            f"{_parse_operator_sql(f'{write_sql(name)}.op')} AS _op_{name}"
            for name in attribute_names
        ),
        *(f"{value_sql(name)} AS _value_{name}" for name in attribute_names),
    )
    effects = [
        f"{write_effect_sql(element.attribute(name), f'_op_{name}', f'_value_{name}', operators[name])} AS _effect_{name}"
        for name in attribute_names
    ]
    return conform_to_schema(
        df.dropna(subset=element.key), schema, type_name
    ).selectExpr("request_id", *element.key, *effects)


def _key_columns_sql(schema: GraphSchema, type_name: str) -> dict[str, str]:
    """Build SQL for the key columns of a type that are derived from an entry's path in the payload."""
    source_columns = {
        "v_id": "v_id",
        "from_type": "v_type",
        "from_id": "v_id",
        "to_type": "to_type",
        "to_id": "to_id",
    }
    columns = schema.column_types(type_name).items()
    return {
        name: f"try_cast({source_columns[name]} AS {data_type})"
        for name, data_type in columns
        if name in source_columns
    }


def _matches_type_sql(element: ElementType) -> str:
    if not isinstance(element, EdgeType):
        return f"(e_type IS NULL AND v_type = '{element.name}')"
    endpoints_sql = " OR ".join(
        f"(v_type = '{source}' AND to_type = '{target}')"
        for source, target in element.ends
    )
    return f"(e_type = '{element.name}' AND ({endpoints_sql}))"


def _parse_operator_sql(op: str) -> str:
    """Build SQL that parses an operator name from a JSON value: overwrite if absent, NULL if unknown."""
    known_ops = ", ".join(f"'{name}'" for name in NAMED_OPERATORS)
    return f"CASE WHEN {op} IS NULL THEN '{OVERWRITE}' WHEN {js.as_string(op)} IN ({known_ops}) THEN {js.as_string(op)} END"


def _matches_json_kind_sql(attribute: Attribute, value: str) -> str:
    if attribute.kind == "INT":
        return f"{js.as_type(value, attribute.data_type)} IS NOT NULL"
    return f"{js.kind(value)} = '{JSON_KINDS[attribute.kind]}'"


def _with_validation_errors(
    schema: GraphSchema, entries: DataFrame, policy: UpsertPolicy
) -> DataFrame:
    """Add a `fault` column with the entry's validation error, or null if there is none."""
    if not policy.validate:
        return entries.selectExpr("*", "string(NULL) AS fault")
    type_cases = []
    for name, operators in policy.writable.items():
        element = schema.type(name)
        attribute_cases = " ".join(
            f"WHEN write.attribute = '{attribute}' THEN if("
            f"{_matches_json_kind_sql(element.attribute(attribute), 'write.value')}, NULL, 'bad value for {attribute}')"
            for attribute in operators
        )
        write_error_sql = f"""CASE WHEN {_parse_operator_sql("write.op")} IS NULL THEN 'unknown operator' {attribute_cases}
            ELSE concat('unknown attribute ', write.attribute) END"""
        invalid_id_sql = " OR ".join(
            f"{sql} IS NULL" for sql in _key_columns_sql(schema, name).values()
        )
        entry_error_sql = f"if({invalid_id_sql}, 'bad id', array_min(transform(writes, write -> {write_error_sql})))"
        type_cases.append(f"WHEN {_matches_type_sql(element)} THEN {entry_error_sql}")
    validated = entries.selectExpr(
        "*", f"CASE {' '.join(type_cases)} ELSE 'unknown type' END AS fault"
    )
    is_rolled_back = F.col("is_atomic") & (
        F.count("fault").over(Window.partitionBy("request_id")) > 0
    )
    return validated.withColumn(
        "fault", F.coalesce("fault", F.when(is_rolled_back, "rolled back"))
    )


def _with_mode_violations(
    graph: PropertyGraph, entries: DataFrame, modes: Collection[str]
) -> DataFrame:
    """Add an `offenders` column with the vertices (Type:id) that violate the entry's upsert mode or are tombstoned.

    Upserts never delete a vertex, and entries that can create one do so regardless of what else exists. A vertex
    therefore exists for a request if and only if it is already stored or an earlier request created it. Only
    vertices referenced by the entries are looked up; if `modes` is empty, only tombstones are checked.
    """
    tombstones = get_tombstones(graph)
    entries = entries.withColumn(
        "upsert_mode", F.when(F.col("upsert_mode").isin(*modes), F.col("upsert_mode"))
    )
    if not modes and not tombstones:
        return entries.selectExpr("*", "CAST(array() AS array<string>) AS offenders")
    must_exist_sql = f"""coalesce(upsert_mode = '{UPDATE_VERTEX_ONLY}'
        OR (upsert_mode = '{VERTEX_MUST_EXIST}' AND e_type IS NOT NULL), false)"""
    endpoints_sql = (
        "inline(array(struct(v_type, v_id), struct(to_type AS v_type, to_id AS v_id)))"
    )
    insertable_entries = entries.where(
        f"fault IS NULL AND is_pending AND NOT {must_exist_sql}"
    )
    vertex_refs = insertable_entries.selectExpr(endpoints_sql, "request_id")
    vertex_refs = (
        vertex_refs.where("v_id IS NOT NULL") if modes else vertex_refs.limit(0)
    )
    vertex_states = [vertex_refs.selectExpr("*", "false AS stored", "false AS barred")]
    for name, referenced_ids in split_ids_by_type(
        graph, entries.selectExpr(endpoints_sql).distinct()
    ).items():
        key_exprs = (f"'{name}' AS v_type", "string(v_id) AS v_id")
        if modes:
            vertex_states.append(
                graph.lookup(name, referenced_ids).selectExpr(
                    *key_exprs, "true AS stored"
                )
            )
        if name in tombstones:
            vertex_states.append(
                graph.lookup(tombstone_ledger_name(name), referenced_ids).selectExpr(
                    *key_exprs, "true AS barred"
                )
            )
    history_sql = "struct(min(request_id) AS created_by, bool_or(stored) AS stored, bool_or(barred) AS barred)"
    histories = materialize(
        union_all(vertex_states)
        .groupBy("v_type", "v_id")
        .agg(F.expr(history_sql).alias("history"))
    )

    def violating_vertex_sql(prefix: str) -> str:
        exists_sql = f"coalesce({prefix}_history.stored OR {prefix}_history.created_by < request_id, false)"
        must_not_exist_sql = f"upsert_mode = '{NEW_VERTEX_ONLY}' AND e_type IS NULL"
        violation_sql = f"{prefix}_history.barred OR if({exists_sql}, {must_not_exist_sql}, {must_exist_sql})"
        return f"if({violation_sql}, concat({prefix}_type, ':', {prefix}_id), NULL)"

    enriched = entries.join(
        histories.toDF("v_type", "v_id", "v_history"), ["v_type", "v_id"], "left"
    )
    edges = enriched.where("e_type IS NOT NULL")
    edges = edges.join(
        histories.toDF("to_type", "to_id", "to_history"), ["to_type", "to_id"], "left"
    )
    return materialize(
        union_all([enriched.where("e_type IS NULL"), edges]).selectExpr(
            *entries.columns,
            f"array_compact(array({violating_vertex_sql('v')}, {violating_vertex_sql('to')})) AS offenders",
        )
    )


def _skip_reason_sql(
    element: ElementType, operators: Mapping[str, Collection[str]]
) -> str:
    """Build SQL for the reason the attribute write aliased as `write` is skipped, or NULL if it is applied."""
    cases = [f"WHEN {_parse_operator_sql('write.op')} IS NULL THEN 'unknown operator'"]
    for name, allowed in operators.items():
        attribute = element.attribute(name)
        valid_ops = (
            ", ".join(
                f"'{op}'" for op in get_supported_operators(attribute) if op in allowed
            )
            or "''"
        )
        cases.append(
            f"""WHEN write.attribute = '{name}' THEN CASE
                WHEN {js.as_type("write.value", attribute.data_type)} IS NULL THEN 'bad value'
                WHEN {_parse_operator_sql("write.op")} NOT IN ({valid_ops}) THEN 'operator not allowed' END"""
        )
    return f"CASE {' '.join(cases)} ELSE 'not writable' END"


def _get_skipped_attributes(
    element: ElementType, entries: DataFrame, operators: Mapping[str, Collection[str]]
) -> DataFrame:
    return (
        entries.where(_matches_type_sql(element))
        .selectExpr("request_id", *ENTRY_KEY, "explode(writes) AS write")
        .selectExpr(
            "request_id",
            *ENTRY_KEY,
            "write.attribute",
            f"{_skip_reason_sql(element, operators)} AS reason",
        )
        .where("reason IS NOT NULL")
    )


def _build_request_report(batch: WriteRequests, entries: DataFrame) -> DataFrame:
    count_conditions = {
        "entries": "true",
        "invalid": "fault <> 'rolled back'",
        "applied": "fault IS NULL AND size(offenders) = 0",
        "accepted_vertices": "e_type IS NULL AND fault IS NULL AND size(offenders) = 0",
        "skipped_vertices": "e_type IS NULL AND fault IS NULL AND size(offenders) > 0",
        "accepted_edges": "e_type IS NOT NULL AND fault IS NULL AND size(offenders) = 0",
        "skipped_edges": "e_type IS NOT NULL AND fault IS NULL AND size(offenders) > 0",
    }
    totals = entries.groupBy("request_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(offenders)))) AS offenders"
        ),
    )
    return batch.parsed.join(totals, "request_id", "left").selectExpr(
        "request_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_conditions),
        "coalesce(offenders, array()) AS offenders",
        """CASE WHEN NOT parsable THEN 'unparsable' WHEN coalesce(invalid, 0) = 0 THEN 'applied'
            WHEN is_atomic THEN 'rolled_back' ELSE 'partial' END AS outcome""",
    )
