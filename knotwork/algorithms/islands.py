"""Solving small connected components inside tasks.

An *island* is a component with few enough edges for one task. Its edges are shuffled there once, however many steps an
algorithm takes on them. All other components form the *mainland*, where each step is a join and a shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.algorithms.components import component_labels
from knotwork.plans.arrays import ranges, slice_by_weight, rebatch_by_key
from knotwork.plans.frames import partition_by
from knotwork.plans.workspace import materialize, materialize_counted
from knotwork.topology import Topology

MAX_ISLAND_EDGES = 2**16
# The searches that a task runs side by side cross about this many edges in all.
EDGES_PER_BATCH = 2**19


class ComponentBatch:
    """Some whole islands. Vertices are places in `ids`, island after island, and edges are in order of `src`."""

    def __init__(self, edges: pa.RecordBatch):
        labels, *ends = (edges[name].to_numpy() for name in ("label", "src", "dst"))
        ids, firsts, ends = np.unique(
            np.concatenate(ends), return_index=True, return_inverse=True
        )
        _, island = np.unique(labels[firsts % len(labels)], return_inverse=True)
        order = np.argsort(island, stable=True)
        self.ids, self.island = ids[order], island[order]
        src, dst = np.argsort(order)[ends].reshape(2, -1)
        self.src, self.dst = np.divmod(np.sort(src * len(ids) + dst), len(ids))
        self.degrees = np.bincount(self.src, minlength=len(ids))
        self._first_edges = np.cumsum(self.degrees) - self.degrees

    def edges_from(self, vertices: np.ndarray) -> np.ndarray:
        return ranges(self._first_edges[vertices], self.degrees[vertices])

    def waves(self) -> Iterator["Wave"]:
        """A search from every vertex, in bounded memory."""
        for part in slice_by_weight(
            np.bincount(self.island, self.degrees)[self.island], EDGES_PER_BATCH
        ):
            yield Wave(self, np.arange(part.start, part.stop))


class Wave:
    """Breadth-first searches side by side. A *cell* is the pair of a `source` and a `vertex` of its island."""

    def __init__(self, islands: ComponentBatch, sources: np.ndarray):
        firsts, ends = (
            np.searchsorted(islands.island, islands.island[sources], side)
            for side in ("left", "right")
        )
        self.source = np.repeat(sources, ends - firsts)
        self.vertex = ranges(firsts, ends - firsts)
        self._islands = islands

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each distance from 1, its cells, and the tails and heads of the shortest paths' edges into them."""
        strides = self._islands.dst - self._islands.src
        unseen = self.source != self.vertex
        cells = np.flatnonzero(~unseen)
        last_arrival = np.empty(len(unseen), np.int64)
        while len(cells):
            vertices = self.vertex[cells]
            tails = np.repeat(cells, self._islands.degrees[vertices])
            heads = tails + strides[self._islands.edges_from(vertices)]
            fresh = np.flatnonzero(unseen[heads])
            tails = tails[fresh]
            heads = heads[fresh]
            arrivals = np.arange(len(fresh))
            unseen[heads], last_arrival[heads] = False, arrivals
            cells = heads[last_arrival[heads] == arrivals]
            yield cells, tails, heads


class ComponentSplit:
    """A numbered topology, split into its islands and a `mainland`, which is None if all components are small.

    Vertices without edges belong to neither.
    """

    def __init__(self, topology: Topology):
        labels = component_labels(topology)
        edges = materialize(
            topology.edges.join(labels.toDF("src", "label"), "src").select(
                "label", "src", "dst"
            )
        )
        crowded = edges.groupBy("label").count().where(f"count > {MAX_ISLAND_EDGES}")
        large, large_count = materialize_counted(crowded.select("label"))
        self._edges = edges
        self.mainland = None
        self.mainland_labels = None
        if large_count:
            self._edges = edges.join(large, "label", "left_anti")
            self.mainland_labels = labels.join(large, "label", "left_semi").select(
                "id", "label"
            )
            inland = edges.join(large, "label", "left_semi").select("src", "dst")
            self.mainland = Topology(
                self.mainland_labels.select("id"), inland, topology.symmetric
            ).saved()

    def on_islands(
        self, solve: Callable[[ComponentBatch], dict[str, np.ndarray]], columns: str
    ) -> DataFrame:
        """The rows that `solve` gives, as arrays by column name, for all islands."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(solve(ComponentBatch(edges)))
                for edges in rebatch_by_key(batches, "label")
            )

        return (
            partition_by(self._edges, "label")
            .sortWithinPartitions("label")
            .mapInArrow(run, columns)
        )
