"""Exact betweenness centrality using Brandes' algorithm, ignoring edge directions.

Small components are searched locally within tasks, as a `ComponentBatch`. Large ones use message passing.

Each level of the distributed BFS has one row per vertex, listing the sources at that distance: their `keys`, and
`values` such as shortest-path counts. An edge therefore carries one message per level, however many sources use it.
A source's key is `2 * slot`. A vertex's own values use key `2 * slot + 1`, so they sort right after its messages.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.algorithms.all_sources import (
    sum_over_source_batches,
    assign_component_slots,
)
from knotwork.algorithms.islands import ComponentSplit, ComponentBatch
from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.iteration import Adjacency
from knotwork.plans.workspace import materialize, materialize_counted
from knotwork.topology import IntegerIdMapping, Topology

LEVEL_COLUMNS = "id bigint, keys array<int>, values array<double>, dependency double"


class Cells(NamedTuple):
    """Row entries flattened into parallel arrays, sorted by id and key."""

    ids: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def at(self, indices: np.ndarray | slice) -> "Cells":
        return Cells(*(column[indices] for column in self))

    def meets_own(self) -> np.ndarray:
        """Return a mask of the received entries that are followed by the vertex's own value for the same source."""
        return np.append(
            (self.ids[1:] == self.ids[:-1]) & (self.keys[1:] == self.keys[:-1] | 1),
            False,
        )

    def rows(self, dependencies: np.ndarray | None = None) -> pa.RecordBatch:
        ids, starts = np.unique(self.ids, return_index=True)
        list_arrays = (
            pa.ListArray.from_arrays(np.append(starts, len(column)), column)
            for column in self[1:]
        )
        totals = (
            np.zeros(len(ids))
            if dependencies is None
            else np.add.reduceat(dependencies, starts)
        )
        return pa.record_batch(
            [ids, *list_arrays, totals], names=["id", "keys", "values", "dependency"]
        )


def betweenness(topology: Topology, state_rows: int | None = None) -> DataFrame:
    """For each vertex, sum the fraction of shortest paths through it over all unordered pairs of other vertices.

    `state_rows` limits how many (source, vertex) pairs are processed at once in the large components.
    """
    id_mapping = IntegerIdMapping(topology.unweighted().undirected())
    split = ComponentSplit(id_mapping.topology)
    sums = [
        split.on_islands(_small_component_dependencies, "id bigint, dependency double")
    ]
    if split.mainland:
        members = assign_component_slots(split.mainland_labels)
        with Adjacency(split.mainland.edges) as adjacency:
            sums.append(
                sum_over_source_batches(
                    members,
                    partial(_compute_dependencies, adjacency),
                    state_rows=state_rows,
                )
            )
    scores = materialize(union_all(sums)).selectExpr(
        "id", "dependency / 2 AS betweenness"
    )
    return topology.for_every_vertex(id_mapping.restore(scores), betweenness="0D")


def _small_component_dependencies(islands: ComponentBatch) -> dict[str, np.ndarray]:
    totals = np.zeros(len(islands.ids))
    for bfs in islands.waves():
        levels = list(bfs.levels())
        path_counts = 1.0 * (bfs.source == bfs.vertex)
        dependencies = 0.0 * bfs.vertex
        for _, src, dst in levels:
            np.add.at(path_counts, dst, path_counts[src])
        for _, src, dst in reversed(levels[1:]):
            np.add.at(
                dependencies,
                src,
                path_counts[src] / path_counts[dst] * (1 + dependencies[dst]),
            )
        np.add.at(totals, bfs.vertex, dependencies)
    return {"id": islands.ids, "dependency": totals}


def _compute_dependencies(adjacency: Adjacency, sources: DataFrame) -> DataFrame:
    """Count shortest paths in a forward BFS, then accumulate dependencies backwards level by level."""
    levels = [
        sources.selectExpr("id", "array(int(2 * slot)) AS keys", "array(1D) AS values")
    ]
    frontier_size = 1
    while frontier_size:
        level, frontier_size = materialize_counted(
            _exchange_messages(
                adjacency, levels[-1], levels[-2:], _filter_newly_reached
            )
        )
        levels += [level] if frontier_size else []
    results = [
        levels[-1].selectExpr(
            "id",
            "keys",
            "transform(values, paths -> 1 / paths) AS values",
            "0D AS dependency",
        )
    ]
    for level in reversed(levels[1:-1]):
        results.append(
            materialize(
                _exchange_messages(
                    adjacency, results[-1], [level], _accumulate_dependencies
                )
            )
        )
    return union_all(results).select("id", "dependency")


def _filter_newly_reached(cells: Cells) -> pa.RecordBatch:
    return cells.at((cells.keys % 2 == 0) & ~cells.meets_own()).rows()


def _accumulate_dependencies(cells: Cells) -> pa.RecordBatch:
    """Compute each dependency as `path_counts * received`, and the next message as `(1 + dependency) / path_counts`."""
    is_own = cells.keys % 2 == 1
    received, (ids, keys, path_counts) = np.roll(cells.values * cells.meets_own(), 1)[
        is_own
    ], cells.at(is_own)
    return Cells(ids, keys - 1, 1 / path_counts + received).rows(path_counts * received)


def _exchange_messages(
    adjacency: Adjacency,
    senders: DataFrame,
    own_levels: list[DataFrame],
    finalize: Callable[[Cells], pa.RecordBatch],
) -> DataFrame:
    """Sum the messages from `senders` by receiver and key, with map-side aggregation if the graph has hubs."""

    def sum_by_key(
        df: DataFrame, to_batch: Callable[[Cells], pa.RecordBatch]
    ) -> DataFrame:
        return df.sortWithinPartitions("id").mapInArrow(
            lambda batches: map(to_batch, _sum_sorted_batches(batches)), LEVEL_COLUMNS
        )

    messages = adjacency.send(senders.select("id", "keys", "values")).selectExpr(
        "dst AS id", "keys", "values"
    )
    messages = (
        sum_by_key(messages, Cells.rows).drop("dependency")
        if adjacency.has_hubs
        else messages
    )
    own_values = (
        level.selectExpr("id", "transform(keys, key -> key + 1) AS keys", "values")
        for level in own_levels
    )
    return sum_by_key(partition_by(union_all([messages, *own_values]), "id"), finalize)


def _sum_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Cells]:
    """Sum values by id and key. Each batch's last vertex is buffered, since it may continue in the next batch."""
    buffered = Cells(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))
    for batch in batches:
        ids = batch["id"].to_numpy()
        sizes = batch["keys"].value_lengths().to_numpy()
        incoming = (
            np.repeat(ids, sizes),
            *(batch[name].flatten().to_numpy() for name in ("keys", "values")),
        )
        cells = Cells(*map(np.concatenate, zip(buffered, incoming, strict=True)))
        sort_keys = (
            np.cumsum(np.append(False, cells.ids[1:] != cells.ids[:-1])) << 32
            | cells.keys
        )
        order = np.argsort(sort_keys, stable=True)
        group_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
        cells = cells.at(order[group_starts])._replace(
            values=np.add.reduceat(cells.values[order], group_starts)
        )
        last_vertex_start = np.searchsorted(cells.ids, cells.ids[-1])
        if last_vertex_start:
            yield cells.at(slice(last_vertex_start))
        buffered = cells.at(slice(last_vertex_start, None))
    if len(buffered.ids):
        yield buffered
