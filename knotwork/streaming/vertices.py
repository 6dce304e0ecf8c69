"""Incrementally maintain a vertex table from out-of-order upsert and delete requests."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.operators.effects import reduce_effects
from knotwork.operators.integrity import (
    get_tombstones,
    split_ids_by_type,
    exclude_vertices,
)
from knotwork.operators.requests import to_typed_writes
from knotwork.plans.frames import create_local_dataframe, partition_by, union_all
from knotwork.plans.patches import WRITES
from knotwork.plans.skew import Lanes
from knotwork.plans.workspace import materialize, materialize_with_metrics
from knotwork.sources.requests import ENTRY_COLUMNS, UNPARSABLE_COLUMNS, WriteRequests
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import keep_latest_by


class VertexStream(StreamJob):
    """Applies requests to one vertex type exactly once, as if they arrived in `request_id` order.

    Operators are not commutative, so a late request cannot be applied directly to the current state. Writes and
    deletions are logged per vertex, and each micro-batch recomputes only the vertices it affects. `operators` maps
    each writable attribute to its allowed operators.
    """

    def __init__(
        self,
        folder: str,
        graph: PropertyGraph,
        v_type: str,
        operators: Mapping[str, Collection[str]],
    ):
        super().__init__(graph.spark, folder)
        self._graph = graph
        self._vertex = graph.schema.vertex_type(v_type)
        self._operators = operators
        self._attributes = [self._vertex.attribute(name) for name in operators]
        empty_writes = to_typed_writes(
            graph.schema,
            v_type,
            create_local_dataframe(self.spark, [], ENTRY_COLUMNS),
            operators,
        )
        attributes_ddl = ", ".join(
            f"`{attribute.name}` {attribute.data_type}"
            for attribute in self._attributes
        )
        flags_ddl = "is_present boolean, is_original boolean, is_barred boolean"
        self._log = self.table(
            "log",
            f"{empty_writes.schema.toNullable().toDDL()}, is_permanent boolean",
            lookup=["v_id"],
        )
        self._changed = self.table(
            v_type,
            f"v_id {self._vertex.id_type}, {attributes_ddl}, {flags_ddl}",
            keep_latest_by("v_id"),
        )
        self.unparsable = self.table(
            "unparsable", UNPARSABLE_COLUMNS, keep_latest_by("request_id")
        )

    def update(self, batch_df: DataFrame, increment: int) -> None:
        requests = WriteRequests(partition_by(batch_df, "request_id"))
        v_type = self._vertex.name
        writes = to_typed_writes(
            self._graph.schema, v_type, requests.entries(), self._operators
        )
        deletions = split_ids_by_type(self._graph, requests.deletions())[v_type].drop(
            "v_type"
        )
        events = materialize(
            exclude_vertices(
                self._graph,
                v_type,
                union_all([writes, deletions]),
                get_tombstones(self._graph),
            )
        )
        history, metrics = materialize_with_metrics(
            self._log.read(before=increment, among=events.select("v_id").distinct())
            .unionByName(events)
            .dropDuplicates(["v_id", "request_id"]),
            span="coalesce(max(request_id) - min(request_id), 0)",
        )
        changed = self._replayed(history, metrics["span"])
        self.add_all(
            increment,
            {
                self._log: events,
                self._changed: changed,
                self.unparsable: requests.unparsable(),
            },
        )

    def _replayed(self, history: DataFrame, request_id_span: int) -> DataFrame:
        """Replay each vertex's history to compute its current state. Only writes after the last deletion apply."""
        deletion_status = materialize(
            history.groupBy("v_id").agg(
                F.expr("max(if(is_permanent IS NULL, NULL, request_id)) AS deleted_by"),
                F.expr("coalesce(bool_or(is_permanent), false) AS is_barred"),
            )
        )
        history_with_status = Lanes.for_lookups(history, "v_id").join(
            history, deletion_status, "request_id"
        )
        effective_writes = history_with_status.where(
            "NOT is_barred AND (deleted_by IS NULL OR request_id > deleted_by)"
        )
        changes = reduce_effects(
            effective_writes, ["v_id"], self._attributes, "request_id", request_id_span
        )
        original_vertices = self._originals(
            self._graph.lookup(self._vertex.name, deletion_status)
        ).withColumn("never_deleted", F.lit(True))
        return (
            deletion_status.withColumn("never_deleted", F.isnull("deleted_by"))
            .join(original_vertices, ["v_id", "never_deleted"], "left")
            .join(changes.rows, "v_id", "left")
            .selectExpr(
                "v_id",
                *(
                    f"{value_sql} AS `{name}`"
                    for name, value_sql in changes.values.items()
                ),
                f"{WRITES} IS NOT NULL AS is_present",
                "is_original IS TRUE AS is_original",
                "is_barred",
            )
        )

    def _originals(self, vertices: DataFrame) -> DataFrame:
        return vertices.select(
            "v_id", *self._operators, F.lit(True).alias("is_original")
        )

    def barred_ids(self) -> DataFrame:
        return self._changed.read().where("is_barred").select("v_id")

    def result(self) -> DataFrame:
        """Return `v_id`, the writable attributes and `is_original` (in the initial graph and never deleted)."""
        changed = self._changed.read()
        unchanged = self._originals(self._graph.table(self._vertex.name)).join(
            changed, "v_id", "left_anti"
        )
        return unchanged.unionByName(
            changed.where("is_present").select(*unchanged.columns)
        )
