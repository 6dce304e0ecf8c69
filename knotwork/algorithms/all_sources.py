"""Batching for the all-sources searches required by exact closeness and betweenness.

A search never leaves its connected component, so all components are searched in parallel. Each source is identified
by its *slot*, its index within its component. Each batch covers as many slots as the state row budget allows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels
from knotwork.plans.frames import get_shuffle_partitions, union_all
from knotwork.plans.ordinals import with_group_ordinal
from knotwork.plans.workspace import CheckpointedState, materialize, scratch_scope
from knotwork.topology import Topology

STATE_ROWS_PER_PARTITION = 4_000_000


def assign_global_slots(topology: Topology) -> DataFrame:
    """Return materialized `(id, label, slot)` rows for all vertices of a topology with integer ids."""
    return assign_component_slots(component_labels(topology))


def assign_component_slots(labels: DataFrame) -> DataFrame:
    """Return materialized `(id, label, slot)` rows, given the `(id, label)` rows of complete components."""
    return materialize(with_group_ordinal(labels, ["label"], ["id"], "slot"))


def sum_over_source_batches(
    members: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    searches_per_row: int = 1,
    state_rows: int | None = None,
) -> DataFrame:
    """Run `search` on each batch of `(id, slot)` sources and sum the resulting `(id, ...)` rows per vertex.

    A vertex holds one state row for every `searches_per_row` sources in its component. A batch produces at most
    `state_rows` such rows, or one per vertex if that is more. The default budget scales with the shuffle partitions.
    """
    state_rows = state_rows or STATE_ROWS_PER_PARTITION * get_shuffle_partitions(
        members.sparkSession
    )
    component_sizes = materialize(members.groupBy("label").count())
    totals = []
    checkpoint = CheckpointedState()
    offset = 0
    while True:
        num_active = (
            component_sizes.where(f"count > {offset}")
            .selectExpr("coalesce(sum(count), 0)")
            .first()[0]
        )
        if totals and not num_active:
            return totals[0]
        batch_size = searches_per_row * max(state_rows // max(num_active, 1), 1)
        with scratch_scope():
            sources = members.where(
                f"slot >= {offset} AND slot < {offset + batch_size}"
            ).select("id", "slot")
            combined = union_all([*totals, search(sources)])
            sum_exprs = (
                F.sum(name).alias(name) for name in combined.drop("id").columns
            )
            totals = [checkpoint.save(combined.groupBy("id").agg(*sum_exprs))[0]]
        offset += batch_size
