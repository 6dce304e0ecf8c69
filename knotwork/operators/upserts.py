"""Upsert DataFrames into vertex and edge types using column mappings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph, conform_to_schema
from knotwork.operators.effects import (
    NAMED_OPERATORS,
    OVERWRITE,
    write_effect_sql,
    reduce_effects,
)
from knotwork.operators.integrity import ENDPOINTS
from knotwork.operators.merging import ChangeSet, MutationResult, merge_changes
from knotwork.plans.frames import union_all
from knotwork.plans.patches import WRITES
from knotwork.plans.workspace import materialize_with_metrics
from knotwork.schema import EdgeType, ElementType


@dataclass(frozen=True)
class ColumnMapping:
    """Maps the source rows that match `where` to a vertex or edge type.

    `columns` holds SQL expressions over the source for the type's key (`v_id`, or `from_id` and `to_id`) and for the
    attributes to write. With `skip_nulls`, a null leaves the attribute unchanged instead of clearing it.
    """

    type_name: str
    columns: Mapping[str, str]
    where: str = "true"
    skip_nulls: bool = False


def upsert_frames(
    graph: PropertyGraph,
    sources: Sequence[tuple[DataFrame, ColumnMapping]],
    order: str | None = None,
    vertex_must_exist: bool = False,
) -> MutationResult:
    """Upsert vertices and edges, leaving unmapped attributes unchanged.

    Duplicate keys resolve to the row with the highest `order` value or, without `order`, to a deterministically
    chosen row from the last source. Missing edge endpoints are created unless `vertex_must_exist` is set, in which
    case both must exist before the upsert. Reports `accepted` counts and `rejected_rows`.
    """
    dfs_by_type: dict[str, list[DataFrame]] = {}
    for source_index, (df, mapping) in enumerate(sources):
        dfs_by_type.setdefault(mapping.type_name, []).append(
            _apply_column_mapping(graph, df, mapping, order, source_index)
        )
    changes = {}
    accepted_counts = []
    rejected_dfs = []
    for name, dfs in dfs_by_type.items():
        element = graph.schema.type(name)
        writes = _with_rejection_reason(
            graph, element, union_all(dfs), vertex_must_exist
        )
        changes[name] = _reduce_to_latest_writes(
            element, writes.where("_reason IS NULL")
        )
        accepted_counts.append(
            writes.selectExpr(
                f"'{name}' AS type_name", "count_if(_reason IS NULL) AS accepted"
            )
        )
        columns_sql = ", ".join(
            f"`{column}`" for column in writes.columns if column in element.columns
        )
        rejected_dfs.append(
            writes.where("_reason IS NOT NULL").selectExpr(
                f"'{name}' AS type_name",
                "_reason AS reason",
                f"to_json(struct({columns_sql})) AS content",
            )
        )
    reports = {
        "accepted": union_all(accepted_counts),
        "rejected_rows": union_all(rejected_dfs),
    }
    return MutationResult(merge_changes(graph, changes), reports)


def upsert_frame(
    graph: PropertyGraph, type_name: str, df: DataFrame, **options
) -> MutationResult:
    """Upsert a DataFrame whose column names already match the type's schema. See `upsert_frames` for the options."""
    columns = {name: f"`{name}`" for name in df.columns if name != options.get("order")}
    return upsert_frames(graph, [(df, ColumnMapping(type_name, columns))], **options)


def upsert_with_operators(
    graph: PropertyGraph,
    type_name: str,
    writes: DataFrame,
    order: str,
    operator_columns: Mapping[str, str],
    vertex_must_exist: bool = False,
) -> MutationResult:
    """Apply writes to one type exactly once, even across runs, ordered by the integer column `order`.

    Each row holds the type's key, plus a value column and an operator column per attribute in `operator_columns`.
    A null operator overwrites. A null value or an unknown operator leaves the attribute unchanged. Reports
    `accepted`, the write count per endpoint type pair, and `rejected_rows` with a `reason`.
    """
    element = graph.schema.type(type_name)
    ledger_name = f"applied-{type_name}-{order}"
    writes = writes.select(
        order, *element.key, *operator_columns, *operator_columns.values()
    )
    if ledger_name in graph.ledgers:
        writes = writes.join(graph.lookup(ledger_name, writes), order, "left_anti")
    writes, metrics = materialize_with_metrics(
        _with_rejection_reason(
            graph,
            element,
            conform_to_schema(writes.distinct(), graph.schema, type_name),
            vertex_must_exist,
        ),
        first=f"coalesce(min(`{order}`), 0)",
        last=f"coalesce(max(`{order}`), 0)",
    )
    accepted_df = writes.where("_reason IS NULL")
    attributes = list(map(element.attribute, operator_columns))
    effects = {}
    for attribute, column in zip(attributes, operator_columns.values(), strict=True):
        operator_sql = (
            f"if(`{column}` IS NULL, '{OVERWRITE}', nullif(`{column}`, '{OVERWRITE}'))"
        )
        effect_sql = write_effect_sql(
            attribute,
            operator_sql,
            f"`{attribute.name}`",
            (OVERWRITE, *NAMED_OPERATORS),
        )
        effects[f"_effect_{attribute.name}"] = F.expr(effect_sql)
    order_span = metrics["last"] - metrics["first"]
    changes = reduce_effects(
        accepted_df.withColumns(effects), element.key, attributes, order, order_span
    )
    endpoint_type_columns = [
        name for name in ("from_type", "to_type") if name in element.key
    ]
    reports = {
        "accepted": accepted_df.groupBy(*endpoint_type_columns).agg(
            F.count("*").alias("accepted")
        ),
        "rejected_rows": writes.where("_reason IS NOT NULL").withColumnRenamed(
            "_reason", "reason"
        ),
    }
    merged_graph = merge_changes(graph, {type_name: changes})
    return MutationResult(
        merged_graph.with_ledger_entries(ledger_name, writes.select(order)), reports
    )


def _apply_column_mapping(
    graph: PropertyGraph,
    df: DataFrame,
    mapping: ColumnMapping,
    order: str | None,
    source_index: int,
) -> DataFrame:
    """Select the mapped columns and add `_at_<name>` per attribute: the write order, or null for a skipped write."""
    element = graph.schema.type(mapping.type_name)
    if missing_keys := [name for name in element.key if name not in mapping.columns]:
        raise ValueError(f"The mapping for {element.name} lacks {missing_keys}.")
    attributes = [
        element.attribute(name).name
        for name in mapping.columns
        if name not in element.key
    ]
    row_json = f"to_json(struct({', '.join(mapping.columns.values())}))"
    order_sql = (
        f"`{order}`"
        if order
        else f"struct({source_index} AS source, xxhash64({row_json}) AS content)"
    )
    select_exprs = [f"{sql} AS `{name}`" for name, sql in mapping.columns.items()]
    for name in attributes:
        skip_condition = (
            f"({mapping.columns[name]}) IS NULL" if mapping.skip_nulls else "false"
        )
        select_exprs.append(f"if({skip_condition}, NULL, {order_sql}) AS _at_{name}")
    mapped_df = conform_to_schema(
        df.where(mapping.where).selectExpr(*select_exprs), graph.schema, element.name
    )
    return mapped_df.withColumns(
        {
            name: F.array_distinct(name)
            for name in attributes
            if element.attribute(name).is_set
        }
    )


def _with_rejection_reason(
    graph: PropertyGraph,
    element: ElementType,
    writes: DataFrame,
    vertex_must_exist: bool,
) -> DataFrame:
    rejection_rules = {f"null {name}": f"`{name}` IS NULL" for name in element.key}
    if isinstance(element, EdgeType) and element.has_mixed_ends:
        rejection_rules["undeclared end types"] = f"NOT {element.has_declared_ends_sql}"
    if isinstance(element, EdgeType) and vertex_must_exist:
        for endpoint in ENDPOINTS:
            existing_ids = graph.vertex_ids(element.end_types(endpoint)).toDF(
                f"{endpoint}_type", f"{endpoint}_id"
            )
            join_keys = [name for name in existing_ids.columns if name in element.key]
            writes = writes.join(
                existing_ids.selectExpr(*join_keys, f"true AS _has_{endpoint}"),
                join_keys,
                "left",
            )
        rejection_rules["missing end"] = "_has_from IS NULL OR _has_to IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return writes.withColumn("_reason", F.expr(f"CASE {when_clauses} END")).drop(
        "_has_from", "_has_to"
    )


def _reduce_to_latest_writes(element: ElementType, writes: DataFrame) -> ChangeSet:
    attributes = [
        name for name in element.attribute_names if f"_at_{name}" in writes.columns
    ]
    latest_df = writes.groupBy(*element.key).agg(
        F.count("*").alias(WRITES),
        *(
            F.expr(f"max_by(`{name}`, _at_{name}) AS _new_{name}")
            for name in attributes
        ),
        *(F.expr(f"count(_at_{name}) > 0 AS _sets_{name}") for name in attributes),
    )
    update_exprs = {
        name: f"if(_sets_{name}, _new_{name}, `{name}`)" for name in attributes
    }
    return ChangeSet(latest_df, update_exprs, writes.select(*element.key))
