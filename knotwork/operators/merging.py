"""Merge changes into a graph's tables, the final step of every upsert."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.operators.integrity import ENDPOINTS, get_tombstones, exclude_vertices
from knotwork.plans.frames import union_all
from knotwork.plans.patches import EXISTED, WRITES
from knotwork.plans.workspace import materialize


class MutationResult(NamedTuple):
    """An updated graph and its mutation reports, ready for `GraphStore.commit(*result)`."""

    graph: PropertyGraph
    reports: Mapping[str, DataFrame]


@dataclass(frozen=True)
class ChangeSet:
    """Writes to one type, aggregated to one row per key with the write count in `_writes`.

    `values` maps each written attribute to a SQL expression for its new value, evaluated over the change row and
    the stored row. `keys` optionally holds the same keys before aggregation, including duplicates, which is enough
    to find edge endpoints.
    """

    rows: DataFrame
    values: Mapping[str, str] = field(default_factory=dict)
    keys: DataFrame | None = None


def merge_changes(
    graph: PropertyGraph, changes: Mapping[str, ChangeSet]
) -> PropertyGraph:
    """Apply change sets, keyed by type name, with one join per type.

    Missing endpoint vertices are created. Writes to tombstoned vertices and their incident edges are dropped.
    For stored types, only the changed rows are looked up and committed.
    """

    def exclude_tombstoned(name: str, change: ChangeSet) -> ChangeSet:
        rows = exclude_vertices(graph, name, change.rows, tombstones)
        if name in graph.stored:
            return ChangeSet(materialize(rows), change.values)
        return ChangeSet(
            rows,
            change.values,
            change.keys and exclude_vertices(graph, name, change.keys, tombstones),
        )

    tombstones = get_tombstones(graph)
    changes = {
        name: exclude_tombstoned(name, change) for name, change in changes.items()
    }
    for v_type, endpoint_ids in _edge_ends(graph, changes).items():
        if v_type in changes:
            changes[v_type] = replace(
                changes[v_type],
                rows=changes[v_type].rows.join(endpoint_ids, "v_id", "full"),
            )
        else:
            changes[v_type] = ChangeSet(
                endpoint_ids.selectExpr("v_id", f"0L AS {WRITES}")
            )
    return graph.with_tables(
        {
            name: _merged(graph, name, graph.table(name), change)
            for name, change in changes.items()
        },
        {
            name: _merged(graph, name, graph.lookup(name, change.rows), change)
            for name, change in changes.items()
        },
    )


def _edge_ends(
    graph: PropertyGraph, changes: Mapping[str, ChangeSet]
) -> dict[str, DataFrame]:
    """Return the distinct endpoint ids of the changed edges, by vertex type.

    Uses the pre-aggregation keys when available, since re-aggregating unmaterialized edges would hash every edge.
    """
    endpoint_dfs: dict[str, list[DataFrame]] = {}
    for edge in graph.schema.edge_types:
        for endpoint in ENDPOINTS if edge.name in changes else ():
            for v_type in edge.end_types(endpoint):
                keys = changes[edge.name].keys or changes[edge.name].rows
                matching_keys = keys.where(
                    f"{edge.end_type_sql(endpoint)} = '{v_type}'"
                )
                id_expr = (
                    f"CAST({endpoint}_id AS {graph.schema.id_type([v_type])}) AS v_id"
                )
                endpoint_dfs.setdefault(v_type, []).append(
                    matching_keys.selectExpr(id_expr)
                )
    return {v_type: union_all(dfs).distinct() for v_type, dfs in endpoint_dfs.items()}


def _merged(
    graph: PropertyGraph, type_name: str, existing: DataFrame, changes: ChangeSet
) -> DataFrame:
    element = graph.schema.type(type_name)
    joined = existing.withColumn(EXISTED, F.lit(True)).join(
        changes.rows, element.key, "full"
    )
    return joined.selectExpr(
        *(
            f"{changes.values.get(name, f'`{name}`')} AS `{name}`"
            for name in element.columns
        ),
        f"coalesce({EXISTED}, false) AS {EXISTED}",
        f"coalesce({WRITES}, 0) AS {WRITES}",
    )
