"""Incrementally maintain one edge type of a stored graph from out-of-order edge upserts and vertex deletes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.operators.effects import reduce_effects
from knotwork.operators.integrity import (
    ENDPOINTS,
    get_tombstones,
    split_ids_by_type,
    add_tombstones,
    exclude_vertices,
)
from knotwork.operators.requests import to_typed_writes
from knotwork.operators.schema_changes import AddAttribute
from knotwork.plans.frames import create_local_dataframe, partition_by, union_all
from knotwork.plans.patches import REMOVED, WRITES, make_delete_patch
from knotwork.plans.skew import Lanes
from knotwork.plans.workspace import materialize, materialize_with_metrics
from knotwork.schema import Attribute
from knotwork.sources.requests import ENTRY_COLUMNS, UNPARSABLE_COLUMNS, WriteRequests
from knotwork.sources.store import GraphStore, VersionConflict
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import aggregate_by, keep_latest_by

PROGRESS_KEY = "edge_stream"
WRITE_COUNT = Attribute("writes", "bigint")
DELETION_STATE_COLUMNS = (
    "v_type string, v_id string, deleted_by bigint, barred_by bigint"
)


class EdgeStream(StreamJob):
    """Applies requests to one edge type as if in `request_id` order, and commits a version to `store` per micro-batch.

    The store is initialized with the edge type and its endpoint types from `graph`; this job must be its only writer.
    Upserts create missing endpoints, and vertex deletes cascade to edges. Each edge gets a `writes` attribute that
    counts the upserts since it was last deleted. `operators` maps writable attributes to their allowed operators.

    Writes are logged per edge and indexed by both endpoints. Each vertex's latest deletion and earliest permanent
    deletion are also stored. A micro-batch recomputes only the edges that it writes or whose endpoints it deletes,
    looking up their history by key and committing the resulting rows as a patch.
    """

    def __init__(
        self,
        folder: str,
        graph: PropertyGraph,
        e_type: str,
        operators: Mapping[str, Collection[str]],
    ):
        super().__init__(graph.spark, folder)
        self._edge = graph.schema.edge_type(e_type)
        self._operators = operators
        if self._edge.has_mixed_ends:
            raise ValueError(
                f"{e_type} joins several pairs of types; stream a subgraph with just one."
            )
        self._end_types = dict(zip(ENDPOINTS, self._edge.ends[0], strict=True))
        self.store = GraphStore(self.spark, f"{folder}/graph")
        if not self.store.exists():
            initial_graph = AddAttribute([e_type], WRITE_COUNT, 0).apply(
                graph.subgraph([e_type, *self._edge.ends[0]])
            )
            self.store.commit(initial_graph.with_note(PROGRESS_KEY, {"increments": 0}))
        self._start = self.store.load(version=1)
        empty_df = to_typed_writes(
            graph.schema,
            e_type,
            create_local_dataframe(self.spark, [], ENTRY_COLUMNS),
            operators,
        )
        self._log = self.table(
            "log", empty_df.schema.toNullable().toDDL(), lookup=self._edge.key
        )
        index_schema = (
            empty_df.select("request_id", *self._edge.key).schema.toNullable().toDDL()
        )
        self._by_end = {
            end: self.table(f"by_{end}", index_schema, lookup=[f"{end}_id"])
            for end in ENDPOINTS
        }
        merge_deletions = aggregate_by(
            ["v_type", "v_id"], deleted_by="max(deleted_by)", barred_by="min(barred_by)"
        )
        self._fates = self.table(
            "fates", DELETION_STATE_COLUMNS, merge_deletions, lookup=["v_id"]
        )
        self.unparsable = self.table(
            "unparsable", UNPARSABLE_COLUMNS, keep_latest_by("request_id")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        graph = self.store.load()
        e_type = self._edge.name
        key = self._edge.key
        if graph.notes[PROGRESS_KEY]["increments"] > batch_id:
            return
        if graph.origin != (self.store.path, batch_id + 1):
            raise VersionConflict(
                f"Another job has committed to {self.store.path}, which belongs to this stream."
            )
        requests = WriteRequests(partition_by(batch_df, "request_id"))
        writes = to_typed_writes(
            graph.schema, e_type, requests.entries(), self._operators
        )
        writes = materialize(
            exclude_vertices(graph, e_type, writes, get_tombstones(self._start))
        )
        deletions = materialize(
            requests.deletions().selectExpr(
                "v_type",
                "v_id",
                "request_id AS deleted_by",
                "if(is_permanent, request_id, NULL) AS barred_by",
            )
        )
        # The first micro-batch also indexes the graph's initial edges, since no request wrote them.
        initial_edges = [] if batch_id else [self._start.table(e_type).select(*key)]
        indexes = dict.fromkeys(
            self._by_end.values(),
            union_all([writes.select("request_id", *key), *initial_edges]),
        )
        logs = {
            self._log: writes,
            self._fates: deletions,
            self.unparsable: requests.unparsable(),
        }
        self.add_all(batch_id, logs | indexes)

        graph = graph.with_patches(
            self._patches(writes, deletions, before=batch_id + 1)
        )
        for v_type, deleted in split_ids_by_type(graph, deletions).items():
            graph = add_tombstones(
                graph, v_type, deleted.where("barred_by IS NOT NULL")
            )
        self.store.commit(graph.with_note(PROGRESS_KEY, {"increments": batch_id + 1}))

    def _patches(
        self, writes: DataFrame, deletions: DataFrame, before: int
    ) -> dict[str, DataFrame]:
        """Build the edge and vertex patches for a micro-batch, keyed by type name.

        New writes can create vertices but never remove them. A vertex is a candidate for removal if it is deleted,
        or if a permanent deletion invalidates a write that references it.
        """
        key = self._edge.key
        orphaned = materialize(self._listed_at(deletions, before))
        affected = union_all(
            edges.select(*key) for edges in (writes, orphaned)
        ).distinct()
        invalidated = union_all(
            orphaned.join(self._as_end(deletions, end, "barred_by"), f"{end}_id").where(
                "request_id > barred_by"
            )
            for end in ENDPOINTS
        )
        candidates = materialize(
            union_all(
                [deletions.select("v_type", "v_id"), self._ends(invalidated)]
            ).distinct()
        )
        history = (
            self._log.read(before, affected)
            .distinct()
            .withColumn("_is_touched", F.lit(True))
        )
        events = materialize(
            union_all(
                [
                    history,
                    self._listed_at(candidates, before).dropna(subset=["request_id"]),
                ]
            )
        )
        deletion_state = materialize(
            self._fates.read(
                before,
                union_all([candidates, self._ends(affected), self._ends(events)]),
            )
        )
        enriched_events, metrics = materialize_with_metrics(
            self._with_fates(events, deletion_state),
            first="coalesce(min(request_id), 0)",
            last="coalesce(max(request_id), 0)",
        )
        ever_deleted = split_ids_by_type(self._start, deletion_state)
        edges = self._edge_patch(
            affected, enriched_events, metrics["last"] - metrics["first"], ever_deleted
        )
        return {
            self._edge.name: edges,
            **self._vertex_patches(
                self._ends(writes), candidates, enriched_events, ever_deleted
            ),
        }

    def _ends(self, edges: DataFrame, *ends: str) -> DataFrame:
        """Return `(v_type, v_id)` for the given endpoints of each edge, or for both endpoints by default."""
        return union_all(
            edges.selectExpr(
                f"'{self._end_types[end]}' AS v_type", f"string({end}_id) AS v_id"
            )
            for end in ends or ENDPOINTS
        )

    def _as_end(self, vertices: DataFrame, end: str, *columns: str) -> DataFrame:
        return split_ids_by_type(self._start, vertices)[
            self._end_types[end]
        ].selectExpr(f"v_id AS {end}_id", *columns)

    def _listed_at(self, vertices: DataFrame, before: int) -> DataFrame:
        """Look up the `request_id` and edge key of all writes and initial edges incident to `vertices`."""
        return union_all(
            table.read(before, self._as_end(vertices, end))
            for end, table in self._by_end.items()
        )

    def _with_fates(self, events: DataFrame, deletion_state: DataFrame) -> DataFrame:
        """Add each endpoint's deletion state as `from_fate` and `to_fate`, or null if it was never deleted."""
        enriched_events = events
        for end in ENDPOINTS:
            end_state = self._as_end(
                deletion_state, end, f"struct(deleted_by, barred_by) AS {end}_fate"
            )
            enriched_events = Lanes.for_lookups(events, f"{end}_id").join(
                enriched_events, end_state, "request_id", "left"
            )
        return enriched_events

    def _lasting_originals(
        self, type_name: str, keys: DataFrame, ever_deleted: Mapping[str, DataFrame]
    ) -> DataFrame:
        return exclude_vertices(
            self._start, type_name, self._start.lookup(type_name, keys), ever_deleted
        )

    def _edge_patch(
        self,
        affected: DataFrame,
        events: DataFrame,
        request_id_span: int,
        ever_deleted: Mapping[str, DataFrame],
    ) -> DataFrame:
        key = self._edge.key
        columns = self._start.schema.type(self._edge.name).columns
        valid_writes = events.where(
            " AND ".join(["_is_touched", *map(_written_after_deletes_sql, ENDPOINTS)])
        )
        attributes = [
            self._edge.attribute(name) for name in self._operators if name not in key
        ]
        changes = reduce_effects(
            valid_writes, key, attributes, "request_id", request_id_span
        )
        initial_edges = self._lasting_originals(self._edge.name, affected, ever_deleted)
        values = {
            **changes.values,
            WRITE_COUNT.name: f"zeroifnull({WRITE_COUNT.name}) + zeroifnull({WRITES})",
        }
        return (
            affected.join(
                initial_edges.withColumn("_is_original", F.lit(True)), key, "left"
            )
            .join(changes.rows, key, "left")
            .selectExpr(
                *(f"{values.get(name, f'`{name}`')} AS `{name}`" for name in columns),
                f"_is_original IS NULL AND {WRITES} IS NULL AS {REMOVED}",
            )
        )

    def _vertex_patches(
        self,
        upserted: DataFrame,
        candidates: DataFrame,
        events: DataFrame,
        ever_deleted: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame]:
        """Build a patch per vertex type for the upserted vertices and removal candidates.

        Initial vertices that were never deleted are unchanged. Any other vertex exists only if an applied upsert
        created it after its latest deletion, if any.
        """
        was_applied = (
            "coalesce(request_id < least(from_fate.barred_by, to_fate.barred_by), true)"
        )
        created = union_all(
            self._ends(
                events.where(f"{was_applied} AND {_written_after_deletes_sql(end)}"),
                end,
            )
            for end in ENDPOINTS
        )
        created = created.distinct().join(
            upserted.union(candidates), created.columns, "left_semi"
        )
        changes = union_all(
            [created.withColumn(REMOVED, F.lit(False)), make_delete_patch(candidates)]
        )
        changes = materialize(
            changes.groupBy("v_type", "v_id").agg(F.min(REMOVED).alias(REMOVED))
        )
        patches = {}
        for v_type, rows in split_ids_by_type(self._start, changes).items():
            rows = rows.select("v_id", REMOVED).dropna()
            patches[v_type] = rows.join(
                self._lasting_originals(v_type, rows, ever_deleted), "v_id", "left_anti"
            )
        return patches

    def result(self) -> DataFrame:
        return self.store.load().table(self._edge.name)


def _written_after_deletes_sql(end: str) -> str:
    """Return a SQL predicate checking that a write follows all deletions of an endpoint and none was permanent."""
    return f"({end}_fate IS NULL OR {end}_fate.barred_by IS NULL AND request_id > {end}_fate.deleted_by)"
