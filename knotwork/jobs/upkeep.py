"""Daily maintenance job for a stored graph: load, delete and upsert in separate commits, then read the result."""

from collections.abc import Callable
from contextvars import copy_context
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.jobs.loading import RATINGS_JOB, with_edge_counts
from knotwork.jobs.tables import load_current_graph, open_graph_store, read_table
from knotwork.operators.deletes import delete_vertices
from knotwork.operators.effects import OVERWRITE
from knotwork.operators.integrity import split_ids_by_type
from knotwork.operators.merging import MutationResult
from knotwork.operators.requests import UpsertPolicy, apply_upserts
from knotwork.operators.statistics import type_counts
from knotwork.plans.frames import union_all
from knotwork.plans.patches import EXISTED, REMOVED
from knotwork.plans.workspace import materialize, scratch_scope, tidy
from knotwork.sources.requests import WriteRequests
from knotwork.sources.store import GraphStore
from knotwork.streaming.tables import IncrementalTable

# Key of the `graph.notes` entry that maps each completed step to the version it committed.
COMPLETED_STEPS_KEY = "upkeep"
COUNT_COLUMNS = "step string, version bigint, type_name string, total bigint"
HOME_STATE_POLICY = UpsertPolicy(
    {"Person": {"home_state": (OVERWRITE,)}},
    "e_type IS NULL AND v_type = 'Person'",
    modes=(),
    validate=False,
)
NEW_LIKES_POLICY = UpsertPolicy(
    {"Likes": {}},
    "v_type = 'Person' AND e_type = 'Likes' AND to_type = 'Movie'",
    modes=(),
    validate=False,
)


class _StepInputs:
    """Inputs shared by all steps of a run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.data_dir = data_dir
        self._whole_run = copy_context()

    @cached_property
    def upserts(self) -> WriteRequests:
        """Parse the upsert requests on first access, in the run's scratch scope so they outlive the current step."""
        requests = read_table(self._spark, self.data_dir, "write_requests").where(
            "verb = 'upsert'"
        )
        return self._whole_run.run(WriteRequests, requests)


def _store_unchanged(graph: PropertyGraph, _inputs: _StepInputs) -> MutationResult:
    return MutationResult(graph, {})


def _load_persons(graph: PropertyGraph, inputs: _StepInputs) -> MutationResult:
    lines = read_table(graph.spark, inputs.data_dir, "load_lines").where(
        "file_tag = 'person'"
    )
    return RATINGS_JOB.only("person").run(graph, lines)


def apply_delete_requests(graph: PropertyGraph, data_dir: str) -> MutationResult:
    """Delete the vertices listed in the delete requests. The result includes `deleted` and `unparsable` reports."""
    requests = WriteRequests(
        read_table(graph.spark, data_dir, "write_requests").where("verb = 'delete'")
    )
    updated_graph, reports = delete_vertices(
        graph, split_ids_by_type(graph, materialize(requests.deletions()))
    )
    return MutationResult(
        updated_graph, {**reports, "unparsable": requests.unparsable()}
    )


def _delete(graph: PropertyGraph, inputs: _StepInputs) -> MutationResult:
    return apply_delete_requests(graph, inputs.data_dir)


def _upsert(
    policy: UpsertPolicy, graph: PropertyGraph, inputs: _StepInputs
) -> MutationResult:
    return apply_upserts(graph, inputs.upserts, policy)


STEPS: dict[str, Callable[[PropertyGraph, _StepInputs], MutationResult]] = {
    "store": _store_unchanged,
    "load": _load_persons,
    "delete": _delete,
    "upsert_vertices": partial(_upsert, HOME_STATE_POLICY),
    "upsert_edges": partial(_upsert, NEW_LIKES_POLICY),
}


def _totals(store: GraphStore, version: int, counts: IncrementalTable) -> DataFrame:
    """Return `(type_name, total)` row counts for a version committed by a step.

    Counting a patched table joins all its rows to the patches. A step only deletes existing edges and flags those it
    inserts, so edge counts can instead be derived incrementally from its stored patch and the previous step's count.
    """
    graph, derived_totals = store.load(version), {}
    if version - 1 in counts.increments():
        prev_paths = store.load(version - 1).locations
        prev_counts = counts.read().where(f"version = {version - 1}")
        for name in (
            edge.name
            for edge in graph.schema.edge_types
            if len(edge.ends) == 1 and edge.name in prev_paths
        ):
            table, total = graph.stored[name], prev_counts.where(
                F.col("type_name") == name
            ).select("total")
            if table.location == prev_paths[name]:
                derived_totals[name] = total
            elif len(table.parts) > 1:
                patch = table.last_write()
                delta_expr = (
                    "-count(*)"
                    if REMOVED in patch.columns
                    else f"count_if(NOT {EXISTED})"
                )
                derived_totals[name] = total.union(
                    patch.selectExpr(delta_expr)
                ).selectExpr("sum(total) AS total")
    scanned_totals = type_counts(
        graph, [name for name in graph.schema.type_names if name not in derived_totals]
    )
    totals = [
        scanned_totals,
        *(
            total.withColumn("type_name", F.lit(name))
            for name, total in derived_totals.items()
        ),
    ]
    return union_all(totals).select("type_name", "total")


@tidy
def maintain_stored_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load, delete and upsert steps on the graph in `output_dir` and return the resulting persons.

    Each step commits one version along with its reports, and appends per-type row counts to the `counts` table.
    An interrupted run resumes from the first incomplete step.
    """
    store = open_graph_store(spark, output_dir)
    inputs = _StepInputs(spark, data_dir)
    counts = IncrementalTable(spark, f"{store.path}/counts", COUNT_COLUMNS)
    for name, step in STEPS.items():
        graph = load_current_graph(store, data_dir, "Likes")
        completed_steps = graph.notes.get(COMPLETED_STEPS_KEY, {})
        version = completed_steps.get(name, len(store.versions()) + 1)
        if name not in completed_steps:
            with scratch_scope():
                updated_graph, reports = step(graph, inputs)
                store.commit(
                    updated_graph.with_note(
                        COMPLETED_STEPS_KEY, completed_steps | {name: version}
                    ),
                    reports,
                )
        if version not in counts.increments():
            totals = _totals(store, version, counts)
            counts.add(
                version,
                totals.selectExpr(
                    f"'{name}' AS step", f"{version}L AS version", "type_name", "total"
                ),
            )
    graph = store.load()
    return with_edge_counts(
        graph.table("Person").select("v_id", "age", "home_state"),
        graph,
        edge_count="Likes",
    )
