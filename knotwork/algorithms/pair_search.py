"""Compute the fraction of shortest paths through each vertex for many pairs in a symmetric topology with integer ids.

Each pair uses a bidirectional BFS. Every step joins the frontier of the cheaper side to the adjacency lists and
shuffles those lists, unexploded, to the partition holding the pair's BFS levels. Traversing an edge therefore costs one
array element, once, rather than a row in several shuffles. A search too large for one task is returned unsolved.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.plans.arrays import flatten_lists, rebatch_by_key
from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.iteration import MIN_LANE_EDGES, Pinned
from knotwork.plans.skew import Lanes
from knotwork.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from knotwork.topology import Topology

# Maximum number of edges that a single search may hold in its task.
MAX_SEARCH_EDGES = 2**23
# Number of highest-degree vertices whose degrees are broadcast to tasks.
KNOWN_DEGREES = 2**16
IDS_PER_BATCH = 2**20

# The meaning of a row depends on its `kind`:
# - MOVING, WAITING: a BFS level of the side expanded next, or of the other side. Its `ids` are reached from `tails`
#   and are at distance `at` from that side's endpoint.
# - FRONTIER, NEIGHBORS: the `ids` to expand, and the neighbour `ids` of the frontier vertex `at`.
# - SOLVED: the pair's shortest paths have `at` edges, and `shares` holds the fraction passing through each of `ids`.
ROW_COLUMNS = "call_id bigint, kind int, at bigint, ids array<bigint>, tails array<bigint>, shares array<double>"
MOVING, WAITING, NEIGHBORS, FRONTIER, SOLVED, TOO_LARGE = range(6)


class Level(NamedTuple):
    """The shortest-path edges of one BFS level."""

    heads: np.ndarray
    tails: np.ndarray


class Hubs(NamedTuple):
    """The highest-degree vertices, sorted by id."""

    ids: np.ndarray
    degrees: np.ndarray
    lowest: int

    def most_edges_from(self, ids: np.ndarray) -> int:
        hub_ids = ids[_isin_sorted(ids, self.ids)]
        return (
            self.degrees[np.searchsorted(self.ids, hub_ids)].sum()
            + (len(ids) - len(hub_ids)) * self.lowest
        )


class PairSearch:
    """Bidirectional BFS over adjacency lists built once and reused. A hub's lists are salted across partitions."""

    def __init__(self, topology: Topology):
        degrees = materialize(topology.out_degrees())
        top_degrees = (
            degrees.orderBy(F.desc("degree"), "id")
            .limit(KNOWN_DEGREES)
            .toArrow()
            .sort_by("id")
        )
        hub_ids, hub_degrees = (column.to_numpy() for column in top_degrees.columns)
        self._hubs = degrees.sparkSession.sparkContext.broadcast(
            Hubs(hub_ids, hub_degrees, min(hub_degrees, default=0))
        )
        self._lanes = Lanes(degrees, ["id"], MIN_LANE_EDGES, weight="degree")
        join_keys = self._lanes.join_keys
        salted_edges = self._lanes.deal(
            topology.edges.selectExpr("src AS id", "dst"), "dst"
        )
        sorted_edges = partition_by(salted_edges, *join_keys).sortWithinPartitions(
            *join_keys
        )
        schema = (
            f"{salted_edges.drop('dst').schema.toNullable().toDDL()}, ids array<bigint>"
        )
        self._lists, self._size = materialize_counted(
            sorted_edges.mapInArrow(_to_adjacency_lists, schema)
        )

    def shares(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Find the shortest paths for materialized `(call_id, source, target)` pairs of distinct vertices.

        Returns `(path_length, ids, shares)` for the inner vertices of each connected pair, and the pairs whose search
        exceeded the size limit, or None if none did.
        """
        # The first step only visits the source, so that the endpoints also get a cost estimate before being expanded.
        endpoints_sql = f"stack(2, {NEIGHBORS}, array(source), {WAITING}, array(target)) AS (kind, ids)"
        rows = pairs.selectExpr("call_id", "0L AS at", endpoints_sql).withColumn(
            "tails", F.col("ids")
        )
        metric_exprs = {
            "running": f"count_if(kind = {FRONTIER})",
            "too_large": f"count_if(kind = {TOO_LARGE})",
        }
        step_results, running, num_too_large = [], True, 0
        with Pinned(self._lists, self._lanes.join_keys, self._size) as adjacency:
            while running:
                rows, metrics = materialize_with_metrics(
                    self._step(rows, adjacency), **metric_exprs
                )
                step_results.append(rows)
                running, num_too_large = (
                    metrics["running"],
                    num_too_large + metrics["too_large"],
                )
        all_rows = union_all(step_results)
        solved = all_rows.where(f"kind = {SOLVED}").selectExpr(
            "at AS path_length", "ids", "shares"
        )
        return solved, (
            pairs.join(all_rows.where(f"kind = {TOO_LARGE}"), "call_id", "left_semi")
            if num_too_large
            else None
        )

    def _step(self, rows: DataFrame, adjacency: Pinned) -> DataFrame:
        hubs = self._hubs
        limit = MAX_SEARCH_EDGES
        schema = to_arrow_schema(StructType.fromDDL(ROW_COLUMNS))

        def advance_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searches = (
                search
                for batch in rebatch_by_key(batches, "call_id")
                for search in _searches(batch)
            )
            output_rows = (
                (call_id, *row)
                for call_id, *state in searches
                for row in _advance_search(hubs.value, limit, *state)
            )
            return _to_record_batches(output_rows, schema)

        frontier = rows.where(f"kind = {FRONTIER}").selectExpr(
            "call_id", "explode(ids) AS id"
        )
        neighbors = adjacency.join(self._lanes.copy(frontier)).selectExpr(
            "call_id", f"{NEIGHBORS} AS kind", "id AS at", "ids"
        )
        combined = partition_by(
            union_all([rows.where(f"kind <= {NEIGHBORS}").drop("shares"), neighbors]),
            "call_id",
        )
        return combined.sortWithinPartitions("call_id", "kind", "at").mapInArrow(
            advance_partition, ROW_COLUMNS
        )


def _to_adjacency_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group sorted edges into one adjacency list per key and batch, so that row size is bounded for any degree."""
    for batch in filter(len, batches):
        keys = batch.drop_columns("dst")
        key_changed = np.logical_or.reduce(
            [key[1:] != key[:-1] for key in map(np.asarray, keys.columns)]
        )
        offsets = np.flatnonzero(np.append(True, key_changed))
        adjacency_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(batch)), batch["dst"]
        )
        yield keys.take(offsets).append_column("ids", adjacency_lists)


def _searches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list[Level], list[Level], Level]]:
    """Yield each search's call id, the levels of its MOVING and WAITING sides, and its frontier's outgoing edges."""
    call_ids, kinds, at = (batch[name].to_numpy() for name in ("call_id", "kind", "at"))
    ids, tails = batch["ids"], batch["tails"]
    for start, end in pairwise(
        [*np.unique(call_ids, return_index=True)[1].tolist(), len(batch)]
    ):
        num_moving, num_levels = np.searchsorted(
            kinds[start:end], [WAITING, NEIGHBORS]
        ).tolist()
        levels = [
            Level(ids[row].values.to_numpy(), tails[row].values.to_numpy())
            for row in range(start, start + num_levels)
        ]
        parent_indices, heads = flatten_lists(ids[start + num_levels : end])
        yield int(call_ids[start]), levels[:num_moving], levels[num_moving:], Level(
            heads, at[start + num_levels : end][parent_indices]
        )


def _advance_search(
    hubs: Hubs,
    limit: int,
    moving: list[Level],
    waiting: list[Level],
    frontier_edges: Level,
) -> Iterator[tuple]:
    """Advance a search by one step and yield its `(kind, at, ids, tails, shares)` rows."""
    heads, tails = frontier_edges
    if (intersects := _isin_sorted(heads, waiting[-1].heads)).any():
        halves = [*moving[1:], Level(heads[intersects], tails[intersects])], waiting[1:]
        forward_levels, backward_levels = (
            _prune_levels(heads[intersects], half) for half in halves
        )
        ids, shares = _inner_vertex_shares(
            [*forward_levels, *_reverse_levels(backward_levels)]
        )
        yield SOLVED, len(forward_levels) + len(backward_levels), ids, None, shares
        return
    unvisited = np.arange(len(heads))
    for level in moving[-2:]:
        unvisited = unvisited[~_isin_sorted(heads[unvisited], level.heads)]
    if not len(unvisited):
        return
    unvisited = unvisited[np.argsort(heads[unvisited])]
    sides = [[*moving, Level(heads[unvisited], tails[unvisited])], waiting]
    frontiers = [
        ids[np.append(True, ids[1:] != ids[:-1])]
        for ids, _ in (side[-1] for side in sides)
    ]
    cost, cheaper_side = min(
        (hubs.most_edges_from(ids), side) for side, ids in enumerate(frontiers)
    )
    if cost + sum(len(level.heads) for side in sides for level in side) > limit:
        yield TOO_LARGE, 0, [], None, None
        return
    yield FRONTIER, 0, frontiers[cheaper_side], None, None
    for kind, side in (
        (MOVING, sides[cheaper_side]),
        (WAITING, sides[1 - cheaper_side]),
    ):
        yield from ((kind, depth, *level, None) for depth, level in enumerate(side))


def _isin_sorted(ids: np.ndarray, sorted_ids: np.ndarray) -> np.ndarray:
    return sorted_ids.take(np.searchsorted(sorted_ids, ids), mode="clip") == ids


def _prune_levels(ids: np.ndarray, levels: list[Level]) -> list[Level]:
    """Keep only the edges on paths to the given vertices of the last level."""
    pruned = []
    for heads, tails in reversed(levels):
        on_path = _isin_sorted(heads, np.sort(ids))
        ids = tails[on_path]
        pruned.append(Level(heads[on_path], ids))
    return pruned[::-1]


def _reverse_levels(levels: list[Level]) -> list[Level]:
    return [Level(tails, heads) for heads, tails in reversed(levels)]


def _path_counts(levels: list[Level]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vertices of each level and the number of paths to each vertex."""
    ids, counts = levels[0].tails[:1], np.ones(1)
    for heads, tails in levels:
        incoming_counts = counts[np.searchsorted(ids, tails)]
        ids, head_indices = np.unique(heads, return_inverse=True)
        counts = np.bincount(head_indices, incoming_counts)
        yield ids, counts


def _inner_vertex_shares(levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Return the inner vertices and the fraction of shortest paths through each.

    The number of paths through a vertex is the product of its path counts from the two endpoints.
    """
    ids, forward_counts = map(np.concatenate, zip(*_path_counts(levels), strict=True))
    backward_counts = np.concatenate(
        [counts for _, counts in _path_counts(_reverse_levels(levels))][::-1]
    )
    return ids[:-1], forward_counts[:-1] * backward_counts[1:] / forward_counts[-1]


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(dict(zip(schema.names, row, strict=True)))
        size += 1 + len(buffer[-1]["ids"])
        if size >= IDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
